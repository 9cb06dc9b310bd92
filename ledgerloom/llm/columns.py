"""Column helpers for operators that pass their input's other columns through."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    lit,
    transform,
    try_element_at,
)


def temp_column_names(rows: DataFrame, *names: str) -> list[str]:
    """Names for working columns that no column of ``rows`` has or ends in."""
    taken, suffix = [column.lower() for column in rows.columns], "_"
    while any(column.endswith(suffix) for column in taken):
        suffix += "_"
    return [name + suffix for name in names]


def with_struct_fields(rows: DataFrame, result: Column) -> DataFrame:
    """Add each field of a struct as a column, in place of any column with the same name."""
    (name,) = temp_column_names(rows, "result")
    # The output of a generator is computed once, however many fields and filters read it.
    rows = rows.withColumn(name, explode(array(result)))
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: col(name)[field] for field in fields}).drop(name)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once even where an array function refers to it."""
    return transform(array(value), lambda bound: use(bound))[0]


def map_lookup(key: Column, values: Mapping) -> Column:
    """What a small dictionary holds for ``key``, or null."""
    if not values:
        return lit(None)
    entries = create_map(*(lit(part) for entry in values.items() for part in entry))
    return try_element_at(entries, key)
