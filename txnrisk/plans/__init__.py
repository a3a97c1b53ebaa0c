"""Named queries that run the jobs and reports against a data directory with default settings.

Each takes `(spark, data_dir)` and returns a DataFrame. Job output is written to scratch space, so a
query never modifies the data directory. Queries that can be expressed in plain SQL have an equivalent
DuckDB SQL constant alongside them, which the tests use as the reference result.
"""
