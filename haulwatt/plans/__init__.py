"""Batch jobs that read warehouse tables, apply operators and optionally write output tables.

Every job is a function of ``(spark, data_dir)`` that returns its result as a DataFrame. Jobs that
write take an ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
