"""Predefined jobs for analysing a classifier that detects damp in photos of rooms.

Every job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs write to
a new directory under ``spark.checkpoint.dir``, unless a batch job is given an ``out_dir``.

Most modules have a companion ``<module>_sql`` that computes the same results in plain DuckDB SQL.
The tests use these simple, unoptimised queries as reference implementations.
"""
