"""Readers and writers for delivered files, ZIP archives and Parquet tables."""
