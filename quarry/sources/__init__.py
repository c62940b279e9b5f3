"""Readers and writers: input tables, XML row lines and files, Parquet staging."""
