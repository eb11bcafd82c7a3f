"""Batch jobs and queries on the churn, car, tweet and prediction datasets.

A query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write tables or
models also take an ``output_dir``, and those that log intermediate results take a ``report``.
Each package's ``sql`` module provides DuckDB reference SQL for its queries with exactly specified results.
"""
