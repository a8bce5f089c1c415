"""Readers for bar tables: Parquet files, registered tables or views, and CSV
export lines."""
