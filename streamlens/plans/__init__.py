"""Predefined plans that run each job and report on a directory of captured tables.

Each plan is a function of ``(spark, data_dir)`` that returns its result as a DataFrame. Streaming
jobs replay all captured data into sinks in the shared scratch directory, and the result is read
back from there.
"""
