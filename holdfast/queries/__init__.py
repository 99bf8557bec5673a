"""Predefined queries over a directory of Parquet tables. Each query is a function that takes ``(spark, data_dir)``.

Queries write any output to the workspace at ``root``, which streams and multi-job pipelines also use to resume. If
``root`` is omitted, they use a new workspace under the session's shared directory. The ``*_sql`` modules contain
DuckDB SQL reference implementations that the tests compare the query results against.
"""
