"""DataFrame operators that work on any panel of time series."""
