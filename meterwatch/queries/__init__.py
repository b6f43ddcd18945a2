"""Predefined jobs and reports over a directory of the standard input tables.

Each query takes a SparkSession and that directory, and returns a DataFrame. Queries that write output create a new
directory under ``spark.checkpoint.dir`` and return the data read back from it. Each ``*_sql`` module provides
single-node reference SQL for the corresponding query module, which the tests run on DuckDB.
"""
