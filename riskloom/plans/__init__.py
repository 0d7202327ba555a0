"""Batch jobs and reports.

Functions that take ``(spark, data_dir)`` run a job on the standard tables in ``data_dir`` and
return its result. Each ``*_sql`` module holds DuckDB reference queries that independently verify
the corresponding Spark module.
"""
