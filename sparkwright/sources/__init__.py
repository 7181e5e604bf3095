"""Readers and writers: Parquet tables, delimited and multi-line CSV text, line files."""
