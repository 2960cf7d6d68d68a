"""Predefined queries and jobs that run on a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write files also take ``out_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``.
"""
