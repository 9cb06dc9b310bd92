"""Date and time arithmetic on UTC timestamps stored as ``timestamp_ntz``.

Nothing here depends on the session time zone, so results are the same on every cluster.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    hour,
    lit,
    make_dt_interval,
    month,
    timestamp_micros,
    trunc,
    year,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def time_literal(value: date | datetime) -> Column:
    """Build a timestamp literal. Dates map to midnight; aware datetimes are converted to UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_day(column: str) -> Column:
    """Truncate a timestamp column to its date."""
    return col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return trunc(truncate_to_day(column), "month")


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp column to the start of the hour."""
    return truncate_to_day(column).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(column)
    )


def epoch_micros(column: str) -> Column:
    """Convert a timestamp column to epoch microseconds, the unit of ``MICROS_PER_*``."""
    return expr(
        f"(`{column}` - timestamp_ntz'1970-01-01') div interval '0.000001' second"
    )


def as_instant(column: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` column to Spark's timezone-aware ``timestamp``."""
    return timestamp_micros(epoch_micros(column))


def calendar_months_between(end_col: str, start_col: str) -> Column:
    """Return the difference between two date columns in calendar months."""
    return (year(end_col) - year(start_col)) * 12 + month(end_col) - month(start_col)
