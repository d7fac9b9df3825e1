"""Data sources: Parquet folders, relational databases and CSV dumps."""
