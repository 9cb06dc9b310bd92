"""Compare two snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when


def join_snapshots(
    old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots by key, with ``columns`` in the structs ``old`` and ``new``.

    A struct is null if the key is missing from that side. Keys must be unique; the join is
    null-safe.
    """
    join_key = struct(*keys).alias("_key")
    values = struct(*columns)
    joined = old.select(join_key, values.alias("old")).join(
        new.select(join_key, values.alias("new")), "_key", "full"
    )
    return joined.select("_key.*", "old", "new")


def diff_values(
    old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per key and changed column, with the old and new values as strings.

    Rows with a null key cannot be matched across snapshots and are excluded.
    """
    has_key = col(key).isNotNull()
    joined = join_snapshots(old.filter(has_key), new.filter(has_key), [key], columns)
    change_type = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .otherwise("updated")
    )
    column_diffs = [
        struct(
            lit(name).alias("column_name"),
            change_type.alias("change_type"),
            col("old")[name].cast("string").alias("old_value"),
            col("new")[name].cast("string").alias("new_value"),
        )
        for name in columns
    ]
    return (
        joined.filter("old IS DISTINCT FROM new")
        .select(key, inline(array(*column_diffs)))
        .filter("old_value IS DISTINCT FROM new_value")
    )


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the snapshots, using one shuffle."""
    signed = old.withColumn("_sign", lit(-1)).unionByName(
        new.withColumn("_sign", lit(1)), allowMissingColumns=True
    )
    columns = [name for name in signed.columns if name != "_sign"]
    count_diffs = signed.groupBy(columns).agg(F.sum("_sign").alias("_surplus"))
    return count_diffs.filter(col("_surplus") != 0).drop("_surplus")
