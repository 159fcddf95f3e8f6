"""Batch jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write output also accept an output directory, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""
