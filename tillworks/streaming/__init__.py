"""Structured Streaming jobs.

Unless a job uses a watermark, its result is independent of micro-batch boundaries, file order and
restarts. Functions that take ``(spark, data_dir)`` run a job once over the tables in ``data_dir``
and return the contents of its output tables.
"""
