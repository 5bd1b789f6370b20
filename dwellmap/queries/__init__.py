"""Predefined queries: each takes a session and a folder of Parquet tables and returns a DataFrame.

Queries that persist output write it to a new folder under ``spark.checkpoint.dir`` and return the
data read back from there. The ``*_sql`` modules hold equivalent DuckDB SQL queries for the tests.
"""
