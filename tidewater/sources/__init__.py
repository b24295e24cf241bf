"""Readers: Parquet tables, landed binary files and message topics."""
