"""CSV line parsing for checks that need a line's actual field count.

Spark's CSV reader pads or truncates each record to fit the declared schema. That suits loading,
but hides the mismatches these checks look for.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    nullif,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'


def is_well_quoted(line: Column) -> Column:
    """Return whether every quote encloses a field or is escaped (doubled) in a quoted field."""
    return ~line.contains('"') | line.rlike(
        rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted strings."""
    field_pattern = rf',(?:"({_QUOTED_CONTENT_PATTERN})"(?=,|\z)|([^,]*+))'
    # A line never contains a newline, so it is safe to use one as a temporary field delimiter.
    newline_delimited = regexp_replace(concat(lit(","), line), field_pattern, "\n$1$2")
    unquoted = replace(substr(newline_delimited, lit(2)), lit('""'), lit('"'))
    return when(line.contains('"'), split(unquoted, "\n")).otherwise(split(line, ","))


def field_at(fields: Column | str, index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or missing."""
    return nullif(get(fields, index), lit(""))
