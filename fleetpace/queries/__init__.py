"""Named queries. Each takes ``(spark, data_dir)``, runs over the full input tables and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``. This package's ``sql`` directory
defines each query's expected result in DuckDB SQL, wherever it can be expressed in SQL.
"""
