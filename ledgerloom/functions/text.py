"""Text normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    trim,
)


def folded(text: Column | str) -> Column:
    """Lowercase the text and trim spaces. Tabs and other whitespace are preserved."""
    return lower(trim(text))


def single_line(text: Column | str) -> Column:
    """Replace each line break with a comma and a space, as in a one-line postal address."""
    return regexp_replace(text, r"\r\n|[\r\n]", ", ")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of spaces, tabs and line breaks to one space, and trim the result."""
    return trim(regexp_replace(text, r"[ \t\r\n]+", " "))


def trigrams(text: Column) -> Column:
    """Return the sorted, distinct character trigrams (three code points each).

    A regex lookahead extracts them in one pass; a substring per position would be quadratic.
    """
    matches = regexp_extract_all(text, lit("(?s)(?=(.{3}))."), 1)
    return sort_array(array_distinct(matches))
