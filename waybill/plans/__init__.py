"""Batch jobs for the delivery model.

Each job is a function that takes a Spark session and a source: a directory of Parquet tables, a
configured database (``database:<name>``) or a mapping of table names to DataFrames.
"""
