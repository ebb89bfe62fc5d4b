"""Predefined queries over a folder of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame and uses the default
history window, February to July 2016. Queries that persist data write to a new folder under
``spark.checkpoint.dir``; the jobs in :mod:`ledgercast.plans` take an output folder instead.

Queries that can be expressed in SQL have a DuckDB reference implementation in an adjacent
``<NAME>_SQL`` constant, and the tests check that both return the same result.
"""
