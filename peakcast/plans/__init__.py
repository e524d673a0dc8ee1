"""Predefined queries. Each takes a SparkSession and the raw table directory, and returns a DataFrame.

Queries that persist their results write to a new directory under ``spark.checkpoint.dir`` and log its path. The
``*_sql`` modules contain equivalent DuckDB SQL, which the tests use as reference implementations.
"""
