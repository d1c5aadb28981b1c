"""Runnable jobs and reports.

Each takes ``(spark, data_dir, store_dir=None, ...)``, reads the shop's tables, composes operators and
returns a DataFrame. Jobs write under ``store_dir``, which defaults to a new directory on shared storage.
A ``*_sql`` module next to a plan module provides DuckDB SQL reference queries for the tests.
"""
