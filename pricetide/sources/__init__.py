"""Readers and writers for Parquet tables, input CSV files, databases and result files."""
