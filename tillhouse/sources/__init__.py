"""Readers and writers for Parquet directories, catalog tables, the raw sales feed and materialized results."""
