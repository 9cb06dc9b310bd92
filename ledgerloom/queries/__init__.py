"""Named queries: each runs one job or report over a directory of extracts and returns its result.

All queries take ``(spark, data_dir)``. Those that write tables use a temporary lake under the
cluster's checkpoint directory. The ``.sql`` file next to a query contains the equivalent DuckDB
SQL; see the ``sql`` module.
"""
