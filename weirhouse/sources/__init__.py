"""Batch data sources: Parquet directories, delimited files, databases and HTTP endpoints."""
