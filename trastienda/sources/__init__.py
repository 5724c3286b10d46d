"""Data sources: Parquet tables, text lists, remote services and user-supplied SQL."""
