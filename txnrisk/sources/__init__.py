"""Readers and writers for CSV files, Parquet tables, topics and scratch storage."""
