"""Predefined queries that run the jobs against a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries never modify
``data_dir``; any output is written to a new directory under ``spark.checkpoint.dir``.
Each module has a companion ``*_sql`` module with equivalent DuckDB SQL used by the tests.
"""
