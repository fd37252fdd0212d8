"""Batch jobs.

Functions that take ``(spark, data_dir)`` are standalone queries over a directory of Parquet tables.
The others are composable transformations that take DataFrames or ``Feeds``.
"""
