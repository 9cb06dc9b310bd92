"""Per-column statistics of a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

_RANGE_TYPES = {"text": "string", "number": "double", "time": "timestamp_ntz"}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its row count, null count, min and max, in a single pass.

    The min and max go into the pair of columns for their type: ``min_text`` and ``max_text``,
    ``min_number`` and ``max_number``, or ``min_time`` and ``max_time``.
    """
    profiles = array(*map(_build_column_profile, df.schema)).alias("profiles")
    return df.agg(profiles).select(inline("profiles"))


def _build_column_profile(column: StructField) -> Column:
    quoted_name = f"`{column.name}`"
    stat_exprs = [
        "count(*) AS row_count",
        f"count(*) - count({quoted_name}) AS null_count",
    ]
    for category, data_type in _RANGE_TYPES.items():
        for agg_name in ("min", "max"):
            agg_expr = (
                f"{agg_name}({quoted_name})"
                if category == _get_type_category(column)
                else "NULL"
            )
            stat_exprs.append(
                f"CAST({agg_expr} AS {data_type}) AS {agg_name}_{category}"
            )
    return struct(lit(column.name).alias("column_name"), *map(expr, stat_exprs))


def _get_type_category(column: StructField) -> str:
    if isinstance(column.dataType, NumericType):
        return "number"
    if isinstance(column.dataType, (DateType, TimestampType, TimestampNTZType)):
        return "time"
    return "text"
