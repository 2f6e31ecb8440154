"""Data sources and sinks: Parquet datasets, CSV feeds, scratch storage and catalog tables."""
