"""Row-level updates, inserts, deletes and merges, implemented as joins and projections.

Each operator returns the target's columns plus ``ACTION_COLUMN``, the action applied to the row.
Deleted rows remain in the output so that the job writing the result can count them too.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, first, isnull, lit, struct, when
from pyspark.sql.types import StructField, StructType

from ledgerloom.operators.joins import lookup_join

ACTION_COLUMN = "_action"
ACTIONS = UPDATED, INSERTED, DELETED, COPIED = (
    "updated",
    "inserted",
    "deleted",
    "copied",
)


def incoming(name: str) -> Column:
    """Reference a source column in a ``MergeSpec`` expression."""
    return col(f"incoming.`{name}`")


def stored(name: str) -> Column:
    """Reference a target column in a ``MergeSpec`` expression."""
    return col(f"stored.`{name}`")


def assign_from_source(*names: str) -> dict[str, Column]:
    """Build assignments that copy the named columns from the source row."""
    return {name: incoming(name) for name in names}


@dataclass(frozen=True)
class MergeSpec:
    """Join keys and the update, delete and insert clauses of a merge.

    A matched target row is deleted if ``delete_when`` is true; otherwise it takes the ``update``
    values if ``update_when`` is true. An unmatched source row is inserted with the ``insert``
    values if ``insert_when`` is true, leaving unassigned columns null. Updates and inserts without
    a condition always apply. ``adds_columns`` is the DDL for columns to add to the target table
    if they are missing (schema evolution).
    """

    keys: Sequence[str]
    update: Mapping[str, Column] = field(default_factory=dict)
    insert: Mapping[str, Column] = field(default_factory=dict)
    update_when: Column | None = None
    delete_when: Column | None = None
    insert_when: Column | None = None
    nulls_match: bool = False
    adds_columns: str = ""


def with_action(df: DataFrame, action: str) -> DataFrame:
    """Tag every row with the given action."""
    return df.withColumn(ACTION_COLUMN, lit(action))


def update_rows(
    target: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply ``assignments`` where ``condition`` is true. Both use the pre-update values."""
    updated_cols = {
        name: when(condition, value.cast(target.schema[name].dataType)).otherwise(
            col(name)
        )
        for name, value in assignments.items()
    }
    return target.withColumns(
        {**updated_cols, ACTION_COLUMN: when(condition, UPDATED).otherwise(COPIED)}
    )


def replace_rows(target: DataFrame, condition: Column, source: DataFrame) -> DataFrame:
    """Delete target rows where ``condition`` is true and insert the ``source`` rows."""
    existing = target.withColumn(
        ACTION_COLUMN, when(condition, DELETED).otherwise(COPIED)
    )
    return existing.unionByName(with_action(source, INSERTED))


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    spec: MergeSpec,
    existing_keys: DataFrame | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` by key according to ``spec``.

    If the target is only part of a table, ``existing_keys`` holds the source keys present anywhere
    in the table. Unlike a full outer join, these joins avoid shuffling the target whenever Spark
    can broadcast the source.
    """
    target_rows = target.selectExpr("struct(*) AS stored")
    source_rows = source.selectExpr("struct(*) AS incoming")
    join_conditions = _build_join_conditions(spec)
    matched = target_rows.join(source_rows, join_conditions, "semi")
    matched = (
        matched
        if existing_keys is None
        else existing_keys.selectExpr("struct(*) AS stored")
    )
    merged = _with_merge_action(
        target_rows.join(source_rows, join_conditions, "left"), spec
    )
    merged = merged.select(
        *(_merged_value(column, spec) for column in target.schema), ACTION_COLUMN
    )
    if not spec.insert:
        return merged
    unmatched = source_rows.join(matched, join_conditions, "anti").select("incoming.*")
    return merged.unionByName(insert_rows(unmatched, spec, target.schema))


def insert_rows(source: DataFrame, spec: MergeSpec, schema: StructType) -> DataFrame:
    """Apply the insert clause of ``spec`` to unmatched source rows, using the target ``schema``."""

    def build_insert_value(column: StructField) -> Column:
        return _cast_to_column_type(
            spec.insert.get(column.name, lit(None)), column
        ).alias(column.name)

    should_insert = _condition_or_true(spec.insert_when) if spec.insert else lit(False)
    new_rows = source.selectExpr("struct(*) AS incoming").filter(should_insert)
    return with_action(new_rows.select(*map(build_insert_value, schema)), INSERTED)


def preview_merge_matches(
    target: DataFrame,
    source: DataFrame,
    spec: MergeSpec,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Preview the effect of a merge on the target rows that match the source.

    Returns their keys, ``passthrough_cols``, the action, an ``is_changed`` flag and the number of
    matching ``source_rows``. The merge is ambiguous if more than one source row matches.
    """
    source_by_key = source.groupBy(*spec.keys).agg(
        first(struct(*source.columns)).alias("incoming"),
        count("*").alias("source_rows"),
    )
    matched = lookup_join(
        target, source_by_key, spec.keys, nulls_match=spec.nulls_match
    )
    matched = _with_merge_action(
        matched.withColumn("stored", struct(*target.columns)), spec
    )
    is_changed = col(ACTION_COLUMN) == DELETED
    for name in spec.update:
        is_changed |= ~_merged_value(target.schema[name], spec).eqNullSafe(stored(name))
    result_cols = [ACTION_COLUMN, is_changed.alias("is_changed"), "source_rows"]
    return matched.select(*spec.keys, *passthrough_cols, *result_cols)


def replace_groups(
    target: DataFrame, group_keys: DataFrame, source: DataFrame
) -> DataFrame:
    """Delete target rows matching ``group_keys``, which must be distinct, and insert ``source``."""
    existing = lookup_join(
        target,
        with_action(group_keys, DELETED),
        group_keys.columns,
        "left",
        nulls_match=True,
    )
    return existing.fillna({ACTION_COLUMN: COPIED}).unionByName(
        with_action(source, INSERTED)
    )


def _with_merge_action(joined: DataFrame, spec: MergeSpec) -> DataFrame:
    """Add the merge action for each ``stored`` row based on its ``incoming`` match, if any."""
    action = when(isnull("incoming"), COPIED)
    if spec.delete_when is not None:
        action = action.when(spec.delete_when, DELETED)
    if spec.update:
        action = action.when(_condition_or_true(spec.update_when), UPDATED)
    return joined.withColumn(ACTION_COLUMN, action.otherwise(COPIED))


def _merged_value(column: StructField, spec: MergeSpec) -> Column:
    value = stored(column.name)
    if column.name in spec.update:
        updated_value = _cast_to_column_type(spec.update[column.name], column)
        value = when(col(ACTION_COLUMN) == UPDATED, updated_value).otherwise(value)
    return value.alias(column.name)


def _cast_to_column_type(value: Column, column: StructField) -> Column:
    return value.cast(column.dataType.simpleString())


def _build_join_conditions(spec: MergeSpec) -> list[Column]:
    """Build the merge join conditions. Null keys that cannot match are salted to avoid skew."""
    equality_op = "<=>" if spec.nulls_match else "="
    conditions = [
        expr(f"stored.`{key}` {equality_op} incoming.`{key}`") for key in spec.keys
    ]

    def salt(side: str) -> Column:
        has_null_key = " OR ".join(f"{side}.`{key}` IS NULL" for key in spec.keys)
        return expr(f"if({has_null_key}, hash({side}), 0)")

    return (
        conditions
        if spec.nulls_match
        else [*conditions, salt("stored") == salt("incoming")]
    )


def _condition_or_true(condition: Column | None) -> Column:
    return lit(True) if condition is None else condition
