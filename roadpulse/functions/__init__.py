"""Column expressions that run in the JVM and work on both batch and streaming DataFrames.

They take column names or SQL expressions as strings. Each is built in a single JVM call, which matters for
streaming jobs because they rebuild their query plan for every micro-batch.
"""
