"""Predefined queries: each takes a SparkSession and an input directory and returns a DataFrame.

They connect the library's operators and jobs to the input tables. Jobs that produce files write
to ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
