"""As-of joins and time-window aggregates, computed in one ordered scan instead of a range join.

A range join builds the cross product of a key's rows before it filters. Here both sides are
unioned into one timeline per key, so the work stays linear even for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from ledgerloom.functions.times import epoch_micros
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.ordered import (
    running_max,
    running_min,
    running_sum,
    with_window_measures,
)

# Phase breaks timestamp ties. The hash lets many rows with one timestamp be split into slices.
_TIMELINE_COLUMNS = ["_at", "_phase", "_spread"]


def as_of_join(
    df: DataFrame,
    row_time: Column,
    states_df: DataFrame,
    state_time: Column,
    key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add the struct ``as_of``: the ``columns`` of the key's latest state at or before the row.

    It is null if there is no such state. Timestamp ties go to the greatest column values;
    states with a null key or timestamp are ignored.
    """
    state = struct(state_time.alias("time"), struct(*columns).alias("columns"))
    valid_states_df = states_df.filter(col(key).isNotNull() & state_time.isNotNull())
    timeline_df = union_all(
        [
            valid_states_df.select(
                key,
                state.alias("_state"),
                *_build_timeline_columns(valid_states_df, state_time, 0)
            ),
            df.select("*", *_build_timeline_columns(df, row_time, 1)),
        ]
    )
    windowed_df = with_window_measures(
        timeline_df, [key], _TIMELINE_COLUMNS, _latest=running_max("_state")
    )
    return windowed_df.filter("_phase = 1").select(
        *df.columns, expr("_latest.columns AS as_of")
    )


def with_trailing_totals(
    df: DataFrame, key: str, time_col: str, value_col: str, window_micros: int
) -> DataFrame:
    """Add ``trailing_count`` and ``trailing_sum`` per key over the last ``window_micros``.

    Both bounds are inclusive, and all rows with the same timestamp count. Each row is added to
    the total at its own timestamp and subtracted ``window_micros`` later. Spark's sliding frame
    would instead re-aggregate the whole frame for every row, which is quadratic for a hot key.
    """
    row_time = epoch_micros(time_col)

    def build_deltas(
        timestamp: Column, phase: int, count_delta: int, sum_delta: Column
    ) -> DataFrame:
        delta_cols = (lit(count_delta).alias("_count"), sum_delta.alias("_sum"))
        return df.select(
            key, *delta_cols, *_build_timeline_columns(df, timestamp, phase)
        )

    timeline_df = union_all(
        [
            build_deltas(row_time, 0, 1, col(value_col)),
            df.select("*", *_build_timeline_columns(df, row_time, 1)),
            build_deltas(row_time + window_micros, 2, -1, -col(value_col)),
        ]
    )
    measures = {
        "trailing_count": running_sum("_count"),
        "trailing_sum": running_sum("_sum"),
    }
    windowed_df = with_window_measures(
        timeline_df, [key], _TIMELINE_COLUMNS, **measures
    )
    return windowed_df.filter("_phase = 1").select(*df.columns, *measures)


def with_forward_totals(
    df: DataFrame,
    start_col: str,
    window_micros: int,
    events_df: DataFrame,
    time_col: str,
    key: str,
    value_col: str,
) -> DataFrame:
    """Add ``event_count``, ``event_sum`` and ``first_event_at`` to ``df``.

    The rows of ``df`` must be distinct. The columns cover the key's events from ``start_col`` up
    to, but excluding, ``window_micros`` later. The timeline is scanned in reverse, so a running
    total covers all events from its timestamp on, and a window's total is the running total at
    its start minus the one at its end.
    """
    row_struct = struct(*df.columns).alias("_row")
    event_cols = (
        col(time_col).alias("_time"),
        col(value_col).alias("_value"),
        lit(1).alias("_one"),
    )
    timeline_df = union_all(
        [
            events_df.select(
                key,
                *event_cols,
                *_build_timeline_columns(events_df, -epoch_micros(time_col), 0)
            ),
            df.select(
                key,
                row_struct,
                *_build_timeline_columns(df, -epoch_micros(start_col), 1)
            ),
            df.select(
                key,
                row_struct,
                *_build_timeline_columns(
                    df, -epoch_micros(start_col) - window_micros, 2
                )
            ),
        ]
    )
    measures = {
        "_count": running_sum("_one"),
        "_sum": running_sum("_value"),
        "_first": running_min("_time"),
    }
    boundary_totals_df = with_window_measures(
        timeline_df, [key], _TIMELINE_COLUMNS, **measures
    ).filter("_phase > 0")
    is_window_start = col("_phase") == 1

    def window_total(name: str) -> Column:
        return F.sum(when(is_window_start, col(name)).otherwise(-col(name)))

    first_event_at = when(window_total("_count") > 0, F.min("_first"))
    totals_df = boundary_totals_df.groupBy("_row").agg(
        window_total("_count").alias("event_count"),
        window_total("_sum").alias("event_sum"),
        first_event_at.alias("first_event_at"),
    )
    return totals_df.select("_row.*", "event_count", "event_sum", "first_event_at")


def _build_timeline_columns(
    df: DataFrame, timestamp: Column, phase: int
) -> list[Column]:
    sort_cols = (timestamp, lit(phase), F.hash(*df.columns))
    return [
        column.alias(name)
        for column, name in zip(sort_cols, _TIMELINE_COLUMNS, strict=True)
    ]
