"""Data sinks: Parquet tables, SQL databases and JSON Lines logs."""
