"""Readers and writers: raw tables (Parquet or CSV), the vector index, CSV interchange."""
