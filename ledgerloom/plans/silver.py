"""From bronze to silver: deduplicate first, then standardize, transform and validate.

The order is deliberate. A source system voids a record by sending it again with an invalid value,
so an older valid copy must not step in for a newer invalid one.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from ledgerloom.entities import LINEAGE_COLUMNS, Entity, ValidationRule
from ledgerloom.operators.changes import MergeSpec, incoming, stored, assign_from_source
from ledgerloom.operators.frames import union_all, with_column_once
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.sieves import Sieve
from ledgerloom.operators.survivors import keep_latest

# The first rule that a judged row breaks; null if it belongs in silver.
FAILED_RULE_COLUMN = "failed_rule"


def deduplicate(bronze: DataFrame, entity: Entity, **aggregates: Column) -> DataFrame:
    """The newest copy of each key, valid or not. Without lineage it is the greatest copy."""
    recency = [name for name in LINEAGE_COLUMNS if name in bronze.columns]
    return keep_latest(bronze, [entity.key], recency, **aggregates)


def deduplicate_for_write(bronze: DataFrame, entity: Entity) -> DataFrame:
    """``survivors`` on their way into a table.

    A dated table shuffles its new rows by month. So that they don't all travel twice, a job first
    finds the keys that repeat, and only their copies are shuffled by key.
    """
    if not entity.event_time:
        return deduplicate(bronze, entity)
    repeated = Sieve.repeated(bronze.select(entity.key))
    return deduplicate(repeated.near(bronze), entity).unionByName(
        repeated.others(bronze)
    )


def standardize_rows(rows: DataFrame, entity: Entity) -> DataFrame:
    """Delivered rows in their silver form: standardized by the rules, then transformed."""
    for column, rule in entity.standardizing_rules.items():
        rows = with_column_once(rows, column, rule.value())
    return rows.transform(entity.transform) if entity.transform else rows


def validate_rows(rows: DataFrame, entity: Entity) -> DataFrame:
    """Delivered rows in their silver form, with their ``failed_rule``."""
    failed = _describe_first_failed_rule(entity, lambda rule: lit(rule.name))
    return standardize_rows(rows, entity).withColumn(FAILED_RULE_COLUMN, failed)


def count_failed_rules(entity: Entity) -> Column:
    """How many of its entity's rules a judged row breaks."""
    return sum((rule.is_broken().cast("int") for rule in entity.rules), lit(0))


def with_reason(rows: DataFrame, entity: Entity) -> DataFrame:
    """Rows as delivered, with the ``reason`` why they break their first rule; null if none."""
    both = standardize_rows(rows.withColumn("_delivered", struct("*")), entity)
    reason = _describe_first_failed_rule(
        entity,
        lambda rule: rule.failure(col("_delivered")[rule.column], col(rule.column)),
    )
    return both.select("_delivered.*", reason.alias("reason"))


def filter_valid_rows(rows: DataFrame, entity: Entity) -> DataFrame:
    """The delivered rows that meet all of the entity's rules, in their silver form."""
    return (
        validate_rows(rows, entity)
        .filter(isnull(FAILED_RULE_COLUMN))
        .drop(FAILED_RULE_COLUMN)
    )


def build_silver_table(bronze: DataFrame, entity: Entity) -> DataFrame:
    """The silver table of an entity."""
    return filter_valid_rows(deduplicate(bronze, entity), entity)


def add_tombstones_for_missing_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Judged ``rows``, and an invalid one for each of the distinct ``keys`` that they lack."""
    absent = lookup_join(
        keys, rows.select(keys.columns), keys.columns, "anti", nulls_match=True
    )
    return union_all([rows, absent.withColumn(FAILED_RULE_COLUMN, lit("absent"))])


def any_column_changed(columns: Sequence[str]) -> Column:
    """In a merge: whether the incoming row has another value than the stored one."""
    return struct(*map(incoming, columns)) != struct(*map(stored, columns))


def build_replace_merge_spec(entity: Entity, columns: Sequence[str]) -> MergeSpec:
    """How judged survivors with these columns are merged if newer: they replace or void a row."""
    is_valid = incoming(FAILED_RULE_COLUMN).isNull()
    whole_row = assign_from_source(
        *(name for name in columns if name != FAILED_RULE_COLUMN)
    )
    return MergeSpec(
        keys=[entity.key],
        update=whole_row,
        insert=whole_row,
        delete_when=~is_valid,
        insert_when=is_valid,
        nulls_match=True,
    )


def build_merge_candidates(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Judged survivors that also keep, as delivered, the values that change. These break ties."""
    kept = {alias: col(name) for name, alias in _get_raw_column_aliases(entity).items()}
    return validate_rows(
        deduplicate_for_write(bronze, entity).withColumns(kept), entity
    )


def build_latest_wins_merge_spec(entity: Entity, columns: Sequence[str]) -> MergeSpec:
    """How ``contenders`` are merged, so that silver ends up the same in any order of arrival."""
    kept = _get_raw_column_aliases(entity)
    rules = build_replace_merge_spec(entity, columns)
    others = [
        kept.get(name, name) for name in entity.schema.names if name != entity.key
    ]
    sent, held = (
        struct(*map(side, [*LINEAGE_COLUMNS, *others])) for side in (incoming, stored)
    )
    added = (
        f"{kept[name]} {entity.schema[name].dataType.simpleString()}" for name in kept
    )
    return replace(
        rules,
        update_when=sent > held,
        delete_when=(sent > held) & rules.delete_when,
        adds_columns=", ".join(added),
    )


def _describe_first_failed_rule(
    entity: Entity, text: Callable[[ValidationRule], Column]
) -> Column:
    texts = (when(rule.is_broken(), text(rule)) for rule in entity.rules)
    return coalesce(*texts, lit(None).cast("string"))


def _get_raw_column_aliases(entity: Entity) -> dict[str, str]:
    changing = entity.schema.names if entity.transform else entity.standardizing_rules
    return {name: f"delivered_{name}" for name in changing if name != entity.key}
