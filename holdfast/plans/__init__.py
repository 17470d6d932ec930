"""Batch jobs, grouped by subject.

Every job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that
write output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

A ``.sql`` file next to a job holds the equivalent DuckDB query; see :mod:`holdfast.expected_sql`.
"""
