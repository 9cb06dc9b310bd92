"""Deterministic deduplication to one row per key, using an explicit ordering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id, struct, when


def keep_latest(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` per key; ties go to the greatest other columns.

    Nulls sort lowest, and null keys form one group. Partial aggregation reduces each task's rows
    to one per key before the shuffle. Optional ``aggregates`` are computed over all of a key's rows.
    """
    latest = F.max(struct(*_get_ordering_columns(rows, keys, order_by))).alias(
        "_latest"
    )
    extra_aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    output_cols = (
        name if name in keys else f"_latest.`{name}`" for name in rows.columns
    )
    return (
        rows.groupBy(*keys).agg(latest, *extra_aggs).select(*output_cols, *aggregates)
    )


def flag_latest(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true on exactly one row per key: the one ``keep_latest`` would keep.

    Duplicates are first ranked within their input partition, then only the top rows are ranked
    across partitions. No window therefore holds more rows of a key than one input partition does.
    """
    newest_first = [
        col(name).desc_nulls_last()
        for name in _get_ordering_columns(rows, keys, order_by)
    ]
    is_top_ranked = (
        row_number().over(Window.partitionBy(*keys, "_heat").orderBy(*newest_first))
        == 1
    )
    return (
        rows.withColumn("_heat", spark_partition_id())
        .withColumn("_heat", when(~is_top_ranked, col("_heat")))
        .withColumn(flag_col, col("_heat").isNull() & is_top_ranked)
        .drop("_heat")
    )


def _get_ordering_columns(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    return [
        *order_by,
        *(name for name in rows.columns if name not in (*keys, *order_by)),
    ]
