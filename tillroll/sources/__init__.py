"""Readers for the raw zones: typed Parquet records, comma-separated export
lines and JSON document dumps."""
