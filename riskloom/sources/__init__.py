"""Readers and writers: Parquet tables, landed CSV exports and result sinks."""
