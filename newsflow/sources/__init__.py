"""Readers and writers: Parquet tables, collections, file-backed topics and feeds."""
