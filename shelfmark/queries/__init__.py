"""Predefined jobs and reports with default settings, each a function of ``(spark, data_dir)``.

``data_dir`` contains the tables defined in ``shelfmark.sources.schemas`` as ``<name>.parquet``. Queries write
any output to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module provides equivalent DuckDB
SQL, which the tests use as a reference.
"""
