"""Removing the lines that a site repeats on many of its pages, with built-in functions only.

A line is judged against its own host: a footer goes where it is on much of the site, and the same
words stay on a site that has them once. Only hashes of lines are shuffled to count them, and
counts are summed in each task first, so neither a large host nor a common line overloads a task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from ledgerloom.llm.columns import let, temp_column_names, with_struct_fields
from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.scratch import materialize

_PADDING = " \t\r"


def find_boilerplate_lines(
    pages: DataFrame, host: Column, max_ratio: float = 0.02, min_pages: int = 3
) -> DataFrame:
    """The lines on more than ``max_ratio`` of their host's pages, and on ``min_pages`` at least.

    Returns ``host``, ``line_hash``, ``pages`` and ``host_pages``. A page counts once for a line,
    however often it has it. Without ``min_pages`` a small site would lose all its text.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("the ratio must be above 0 and at most 1")
    pages = pages.select(host.alias("host"), "text")
    hashes = array_distinct(transform(_split_lines(), _line_hash))
    blank = _line_hash(lit(""))
    frequent = (
        pages.select("host", explode(array_remove(hashes, blank)).alias("line_hash"))
        .groupBy("host", "line_hash")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    totals = pages.groupBy("host").agg(count("*").alias("host_pages"))
    rated = lookup_join(frequent, totals, "host", nulls_match=True)
    return rated.filter(col("pages") / col("host_pages") > max_ratio)


def strip_boilerplate(
    pages: DataFrame, host: Column, max_ratio: float = 0.02, min_pages: int = 3
) -> DataFrame:
    """Take the ``boilerplate_lines`` out of each ``text``, and add ``n_lines`` and ``n_dropped``.

    Lines end at a line feed. They are compared by a 64-bit hash, without the spaces, tabs and
    carriage returns around them. Blank lines always stay, and kept lines are not changed.

    Every row comes back, with an empty text if it lost all its lines. A null text stays null and
    has no lines, but counts as a page; so does each repeated row. Rows with a null host form one
    host. A line exactly at the ratio stays. Columns with the new names are replaced. Texts of any
    length are read whole, and an empty table gives no rows.
    """
    site, unwanted = temp_column_names(pages, "host", "unwanted")
    # Each listed line is on over max_ratio of the pages, so however many pages a host has, its
    # list is shorter than the lines of its average page divided by max_ratio.
    lists = materialize(
        find_boilerplate_lines(pages, host, max_ratio, min_pages)
        .groupBy(col("host").alias(site))
        .agg(collect_list("line_hash").alias(unwanted))
    )
    listed = lookup_join(
        pages.withColumn(site, host), lists, site, "left", nulls_match=True
    )

    def stripped(lines: Column) -> Column:
        def without(found: Column) -> Column:
            return F.filter(
                lines, lambda line: ~array_contains(found, _line_hash(line))
            )

        def result(kept: Column) -> Column:
            return struct(
                array_join(kept, "\n").alias("text"),
                zeroifnull(array_size(lines)).cast("long").alias("n_lines"),
                zeroifnull(array_size(lines) - size(kept))
                .cast("long")
                .alias("n_dropped"),
            )

        found = array_intersect(unwanted, transform(lines, _line_hash))
        return let(let(coalesce(found, array()), without), result)

    return with_struct_fields(listed, let(_split_lines(), stripped)).drop(
        site, unwanted
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_PADDING)))
