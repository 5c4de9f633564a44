"""Readers for Parquet tables, CSV files and storage zones."""
