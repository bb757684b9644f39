"""Predefined jobs that run on a dataset directory. Each job takes ``(spark, data_dir)``.

Jobs that write output use a new directory under ``spark.checkpoint.dir`` and return the stored
data. The accompanying ``.sql`` files are independent DuckDB reference implementations.
"""
