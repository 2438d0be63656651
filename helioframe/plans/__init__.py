"""Batch jobs. Each takes a SparkSession and the directory of the input tables, and returns a DataFrame.

Jobs that write data take their output paths as keyword arguments. An omitted path defaults to a new directory
under ``spark.checkpoint.dir``.
"""
