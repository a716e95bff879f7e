"""Column expressions for dates, safe arithmetic, accuracy metrics and deterministic sampling."""
