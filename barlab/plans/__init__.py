"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. A query depends only on those inputs:
if its job needs stored tables, it builds them in a scratch directory first. To persist the tables
and share them between queries, use :mod:`barlab.jobs` and :mod:`barlab.operators` directly.

Most queries have an accompanying ``.sql`` file with an unoptimized DuckDB reference implementation.
"""
