"""Reports: functions that take `(spark, source)` and return a DataFrame without publishing it.

`source` is a directory of tables or a `Tables` instance. Each module has a companion `_sql` module
with equivalent DuckDB queries, which the tests use as a reference for the Spark results.
"""
