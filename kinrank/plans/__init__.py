"""Predefined queries over a directory of tables.

Each takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet`` and returns a DataFrame.
Queries that run a job write under the session's checkpoint directory and return the written data.

Where a result can be expressed in SQL, a ``<QUERY>_SQL`` constant next to the query holds a
brute-force reference implementation in DuckDB's dialect. It shares no optimizations with the Spark
plan, and the tests compare the two.
"""
