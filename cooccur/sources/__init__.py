"""Readers and writers: Parquet tables and the plain-text formats of the jobs."""
