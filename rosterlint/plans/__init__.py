"""Named queries over a directory of tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that can be expressed in SQL have a matching constant with an `_SQL` suffix. It holds the
DuckDB reference query that the tests compare results against.
"""
