"""Queries and jobs: each query function takes ``(spark, root)``, where ``root`` is the
folder holding the input tables as ``<name>.parquet``, and returns a DataFrame."""
