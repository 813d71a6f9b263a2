"""Composite jobs.  Each job function takes ``(spark, base_dir)`` where
``base_dir`` holds the landed tables as ``<name>.parquet``, and returns a
DataFrame."""
