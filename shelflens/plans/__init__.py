"""Predefined queries over a directory of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write files use a new directory under ``spark.checkpoint.dir``. Where a query can be expressed
in SQL, the corresponding ``_sql`` module holds a reference query, and the tests compare the two results.
"""
