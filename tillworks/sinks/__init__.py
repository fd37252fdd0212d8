"""Sinks for job outputs and intermediate tables, all stored as plain Parquet."""
