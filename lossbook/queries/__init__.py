"""Predefined loan portfolio queries. Each takes a Spark session and the directory containing the input tables.

Queries that publish tables write to a new directory under ``spark.checkpoint.dir``. Most modules have a matching
``*_sql`` module with DuckDB reference queries, which the tests use to verify the Spark results.
"""
