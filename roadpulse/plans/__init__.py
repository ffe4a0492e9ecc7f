"""Predefined queries with the signature ``query(spark, data_dir)`` over a directory of input tables.

A query that runs a job writes to a new directory in the shared workspace and returns the job's output.
Most queries have a matching ``*_SQL`` constant: an equivalent DuckDB statement that the tests use as
the reference result.
"""
