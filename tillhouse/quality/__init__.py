"""Data quality checks for a loaded warehouse. Parquet does not enforce constraints, so these jobs detect violations."""
