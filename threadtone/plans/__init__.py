"""Named queries over an archive folder.

Each takes ``(spark, folder)`` and returns a DataFrame; see ``sources.archive`` for the tables.
Queries that run a write job use a new folder under ``spark.checkpoint.dir``.

A ``<NAME>_SQL`` constant next to a query is its reference implementation in plain DuckDB SQL, not
optimized for scale. It documents the query, and the tests compare the two results.
"""
