"""Sentiment analytics for large archives of forum comments, on Apache Spark.

The packages build on each other in this order:

- ``functions``: column expressions.
- ``operators``: DataFrame transformations.
- ``sources``: file formats and stored tables.
- ``learning``: fitting and evaluating the classifiers.
- ``jobs`` and ``streaming``: entry points that write their results to a directory.
- ``plans``: named queries over an archive directory.
"""
