"""Runnable jobs. Each takes a Spark session and a `source` folder of tables, and returns a DataFrame.

Jobs that write output also take a `target` folder, which defaults to a new folder under
`spark.checkpoint.dir`. The files in `sql/` are reference implementations in plain DuckDB SQL. They are not
designed to scale; the tests compare job results against them.
"""
