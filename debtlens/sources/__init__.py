"""Readers and writers: Parquet tables, CSV and JSON files, the catalog and shared storage."""
