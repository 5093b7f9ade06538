"""Batch jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write files also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB reference queries for the tests.
"""
