"""Skew-resistant window functions: running aggregates, row numbers, lag and lead.

A window partitioned by account sends all of an account's rows to one task. This module samples
the input to find oversized groups and splits them into consecutive *slices*. The window runs per
slice, and each slice then gets what it needs from the others (their sum, their last row) from a
summary table with one row per slice. Other groups are not split, the rows are shuffled once, and
the sample affects only load balancing, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerloom.operators.frames import with_column_once
from ledgerloom.operators.joins import lookup_join
from ledgerloom.session import get_shuffle_partitions

# Overrides the slice size, which defaults to a quarter of an average shuffle partition.
SLICE_ROWS_CONF_KEY = "spark.ledgerloom.sliceRows"
MIN_SLICE_ROWS = 20_000
# Bounds the sample, the list of slice boundaries and the summary table, regardless of input size.
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 20

_SLICE_COLUMN = "_slice"
_INLINED_STEPS = 4
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per slice and then merged.

    ``within`` computes its value over the row's own slice. ``summary`` aggregates a slice, given
    the rows' sort key. ``across`` derives each slice's carry-over value from the summaries, and
    ``combine`` merges that value, which may be null, with the result of ``within``.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> WindowMeasure:
    """Return the cumulative sum through the current row, or 0 if there is no value yet."""
    value = zeroifnull(value)
    return _running_measure(
        F.sum, value, lambda slice_sum, carry: slice_sum + zeroifnull(carry)
    )


def running_max(value: Column | str) -> WindowMeasure:
    """Return the cumulative maximum through the current row."""
    return _running_measure(F.max, value, greatest)


def running_min(value: Column | str) -> WindowMeasure:
    """Return the cumulative minimum through the current row."""
    return _running_measure(F.min, value, least)


def row_number() -> WindowMeasure:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def group_size() -> WindowMeasure:
    """Return the row count of the whole group."""
    return WindowMeasure(
        within=lambda rows: count("*").over(rows.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=lambda _: count("*"),
        across=lambda slice_count, window: F.sum(slice_count).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda slice_count, group_count: coalesce(group_count, slice_count),
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Return a struct of the previous row's columns, or null on the group's first row."""
    return _offset_measure(struct(*columns), lag, max_by)


def next_row(*columns: str) -> WindowMeasure:
    """Return a struct of the next row's columns, or null on the group's last row."""
    return _offset_measure(struct(*columns), lead, min_by)


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per measure, partitioned by ``keys`` and ordered by ``order_by``.

    The order is ascending with nulls first, and should be unique within a group. Without keys
    the whole DataFrame is one group. ``rows`` is read several times, so pass stored or
    materialized data rather than an expensive plan.
    """
    group_hash = xxhash64(*keys) if keys else lit(0)
    sliced_df, split_group_hashes = _slice_large_groups(
        rows, keys, order_by, group_hash
    )

    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order_by)
    windowed_df = sliced_df.withColumns(
        {name: m.within(slice_window) for name, m in measures.items()}
    )
    if not split_group_hashes:
        return windowed_df.drop(_SLICE_COLUMN)

    group_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    carry_cols = {name: f"_carried_{name}" for name in measures}
    carry_df = (
        sliced_df.filter(group_hash.isin(split_group_hashes))
        .groupBy(*keys, _SLICE_COLUMN)
        .agg(
            *(m.summary(struct(*order_by)).alias(name) for name, m in measures.items())
        )
        .select(
            *keys,
            _SLICE_COLUMN,
            *(
                m.across(col(name), group_window).alias(carry_cols[name])
                for name, m in measures.items()
            ),
        )
    )
    # At most two rows per slice boundary, so MAX_SLICES bounds this broadcast.
    joined_df = lookup_join(
        windowed_df,
        broadcast(carry_df),
        [*keys, _SLICE_COLUMN],
        "left",
        nulls_match=True,
    )
    combined_cols = {
        name: m.combine(col(name), col(carry_cols[name]))
        for name, m in measures.items()
    }
    return joined_df.withColumns(combined_cols).drop(
        _SLICE_COLUMN, *carry_cols.values()
    )


def _running_measure(
    agg_fn: Callable, value: Column | str, combine: Callable
) -> WindowMeasure:
    return WindowMeasure(
        within=lambda rows: agg_fn(value).over(rows.rowsBetween(*_CUMULATIVE_FRAME)),
        summary=lambda _: agg_fn(value),
        across=lambda summary, window: agg_fn(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=combine,
    )


def _offset_measure(
    row: Column, offset_fn: Callable, boundary_fn: Callable
) -> WindowMeasure:
    return WindowMeasure(
        within=lambda rows: offset_fn(row).over(rows),
        summary=lambda sort_key: boundary_fn(row, sort_key),
        across=lambda boundary_row, window: offset_fn(boundary_row).over(window),
        combine=coalesce,
    )


def _slice_large_groups(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], group_hash: Column
) -> tuple[DataFrame, list[int]]:
    """Return the rows with a slice ID that varies only in split groups, and those groups' hashes."""
    row_count = rows.count()
    slice_size = _get_slice_size(rows.sparkSession, row_count)
    single_slice_df = rows.withColumn(_SLICE_COLUMN, lit(0))
    if row_count <= slice_size:
        return single_slice_df, []

    sort_key = struct(*keys, *order_by)
    stride = min(SAMPLES_PER_SLICE, slice_size)
    boundaries_df = (
        rows.sample(stride / slice_size, seed=0)
        .withColumn(
            "_nth", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter(col("_nth") % stride == 0)
        .agg(
            sort_array(collect_list(sort_key)).alias("cuts"),
            collect_set(group_hash).alias("groups"),
        )
    )
    # Collect once, so that every later pass and every retried task sees the same boundaries.
    arrow_table = boundaries_df.toArrow()
    split_group_hashes = arrow_table["groups"][0].as_py()
    if not split_group_hashes:
        return single_slice_df, []
    boundaries = (
        rows.sparkSession.createDataFrame(arrow_table, boundaries_df.schema)
        .select("cuts")
        .scalar()
    )

    # A row's slice ID is the number of boundaries before it, found by binary search. Each step
    # references the previous one three times, so block optimizer inlining every few steps.
    sliced_df = rows.withColumn(
        _SLICE_COLUMN, when(group_hash.isin(split_group_hashes), 0)
    )
    slice_id = col(_SLICE_COLUMN)
    for bit in reversed(range(len(arrow_table["cuts"][0]).bit_length())):
        step = 1 << bit
        is_past_boundary = get(boundaries, slice_id + (step - 1)) < sort_key
        sliced_df = sliced_df.withColumn(
            _SLICE_COLUMN, when(is_past_boundary, slice_id + step).otherwise(slice_id)
        )
        if bit and bit % _INLINED_STEPS == 0:
            sliced_df = with_column_once(sliced_df, _SLICE_COLUMN, slice_id)
    return sliced_df, split_group_hashes


def _get_slice_size(spark: SparkSession, row_count: int) -> int:
    default_size = max(row_count // (4 * get_shuffle_partitions(spark)), MIN_SLICE_ROWS)
    return max(
        int(spark.conf.get(SLICE_ROWS_CONF_KEY, str(default_size))),
        row_count // MAX_SLICES,
        1,
    )
