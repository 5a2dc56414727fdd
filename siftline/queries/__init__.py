"""Predefined jobs and reports for a retail bank's raw tables.

Each is a function of `(spark, data_dir)` that returns a DataFrame, where `data_dir` contains one
`<table>.parquet` per table. Queries that write files use a new directory under
`spark.checkpoint.dir` and return the data read back from it.

Where a result can be specified exactly, a `..._SQL` constant next to the function gives the
equivalent DuckDB query. The tests compare each function's output against this reference query.
"""
