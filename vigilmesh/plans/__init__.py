"""Batch jobs, organized into one package per area.

A job takes a SparkSession and the input table directory, and returns its result as a DataFrame.
Jobs that write data also take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. The ``.sql`` files next to the jobs are DuckDB reference queries, and the
tests check that both produce the same results.
"""
