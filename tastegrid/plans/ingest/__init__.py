"""Ingestion of raw JSON lines into Parquet tables, and data quality checks on incoming exports."""
