"""Ready-to-run queries: functions of ``(spark, data_dir)`` over a directory of Parquet tables.

Queries that persist data write to a new directory under ``spark.checkpoint.dir`` and never modify
``data_dir``. Each ``*_sql`` module holds DuckDB SQL reference queries for its sibling module, and
the tests check that both return the same results.
"""
