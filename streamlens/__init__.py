"""Streaming analytics and ETL for JSON event feeds, built on PySpark."""

__version__ = "0.1.0"
