"""Readers: Parquet tables, message topics, text and JSON files, CSV tables,
relational sources and recorded or live HTTP responses."""
