"""Batch jobs and reports, with one package per domain.

In each package, the topic modules take DataFrames and paths. ``queries`` wraps them as functions of
``(spark, data_dir)`` that run on a directory of tables. ``expected_sql`` holds the equivalent
DuckDB queries, which the tests use to compute expected results.
"""
