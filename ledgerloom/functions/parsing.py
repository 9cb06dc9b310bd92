"""Strict parsers for raw strings. Unparseable values become null and never fail a job.

Spark's casts alone are too lenient for amounts and dates: they accept ``12d``, ``0x1p3``,
``2025-1`` and ``2025-01-01 anything``. Each parser therefore validates the format first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    StringType,
    TimestampNTZType,
)

INTEGER_PATTERN = r"^[+-]?\d{1,18}\z"
NUMBER_PATTERN = (
    r"(?i)^\s*+(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|infinity)|nan)\s*+\z"
)
DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def as_number(text: Column) -> Column:
    """Parse a number, NaN or Infinity as a double, ignoring case and surrounding whitespace."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def as_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def as_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp as ``timestamp_ntz``."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def as_type(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type`` with its strict parser, falling back to ``try_cast``."""
    match data_type:
        case StringType():
            return text
        case DoubleType():
            return as_number(text)
        case DateType():
            return as_date(text)
        case TimestampNTZType():
            return as_timestamp(text)
    return text.try_cast(data_type)
