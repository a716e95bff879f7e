"""Input tables and feeds, output directories, scratch storage and incremental tables."""
