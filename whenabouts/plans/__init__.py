"""Predefined queries. Each takes a SparkSession, the input table directory and optional settings.

Numbers quoted in their docstrings assume the default settings. Queries that persist output write it
to a new directory under ``spark.checkpoint.dir`` and return the data read back from it. To retain
that output, call the underlying job directly.
"""
