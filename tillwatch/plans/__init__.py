"""Predefined queries that use the default settings, with one package per domain.

Each function in a ``queries`` module takes a SparkSession and a directory containing the input
tables as ``<table name>.parquet``, and returns a DataFrame. Queries that write output use a new
subdirectory of the session's shared directory; use :mod:`tillwatch.jobs` for custom paths and
settings.

A ``.sql`` file next to the queries defines the equivalent result in DuckDB SQL.
"""
