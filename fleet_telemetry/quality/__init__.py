"""Data quality checks for files, deliveries, sensors and gaps."""
