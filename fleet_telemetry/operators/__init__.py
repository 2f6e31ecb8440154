"""Generic DataFrame operators for regular time series, with no turbine-specific logic."""
