"""Sinks that write batches to Parquet directories, search indexes, databases and the console."""
