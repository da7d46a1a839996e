"""Incremental jobs that update output tables as new files arrive.

Every job takes ``(spark, data_dir, output_dir)``. Each call processes the files that have arrived
since the last call with the same ``output_dir``, then stops and returns the output table. A job
can be interrupted at any point and restarted without losing or duplicating rows.
"""
