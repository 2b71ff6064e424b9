"""Readers and writers: Parquet tables, CSV click files and score files."""
