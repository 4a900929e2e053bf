"""Data sources: topics, HTTP endpoints, search indexes and Parquet tables."""
