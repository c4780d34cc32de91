"""Predefined plans that run each job against a directory of exported tables.

Each plan takes ``(spark, tables_dir)`` and returns a DataFrame. Plans that write output use a new
directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide independent reference
implementations in DuckDB SQL, which the tests compare with the Spark results.
"""
