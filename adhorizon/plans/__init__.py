"""Batch jobs and reports: each reads its sources, chains operators and persists or returns the result.

Functions that take ``(spark, data_dir)`` read the raw tables in ``data_dir``. Those that persist
output write to a new folder under ``spark.checkpoint.dir`` unless a location is specified.
"""
