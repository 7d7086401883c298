"""Predefined queries. Each takes a SparkSession and a directory of source extracts and returns a DataFrame.

By default, a query that writes tables uses an empty directory under ``spark.checkpoint.dir`` that exists for the
lifetime of the application. If ``store_dir`` is given, it works on the tables in that directory, and they persist.
"""
