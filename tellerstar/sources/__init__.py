"""Readers and writers for CSV exports, Parquet tables and the published warehouse."""
