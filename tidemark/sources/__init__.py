"""Readers: raw Parquet tables, CSV files by schema or position, JSON feeds, JDBC."""
