"""Predefined queries: functions that take ``(spark, data_dir)`` and use the default settings.

The data directory contains the tables in ``turnsmith.schemas.TABLES`` as ``<name>.parquet``. Queries
that run a job write its output to a scratch directory, which is kept until the application exits.
"""
