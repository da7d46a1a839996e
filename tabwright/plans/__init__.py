"""Predefined batch jobs over the tables in a data directory.

Every job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that also write
tables or models take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
