"""Audit and repair tables using time travel or the history retained in bronze."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerloom.entities import Entity
from ledgerloom.jobs.gold import MARTS, Mart, refresh
from ledgerloom.jobs.silver import apply_recalls, recalled_table
from ledgerloom.operators.changes import MergeSpec, stored, assign_from_source
from ledgerloom.operators.compare import diff_values
from ledgerloom.operators.frames import union_with_label
from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.history import Commit
from ledgerloom.sources.lake import Lake
from ledgerloom.sources.scratch import materialize_with_count
from ledgerloom.sources.tables import VersionedTable


def read_all_versions(table: VersionedTable) -> DataFrame:
    """Return the union of all table versions, with a ``version`` column."""
    versions = union_with_label(
        {n: table.read(n) for n in table.history.versions()}, "version"
    )
    return versions.withColumn("version", col("version").cast("bigint"))


def diff_versions(
    table: VersionedTable,
    old_version: int,
    new_version: int,
    key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Return the values that differ between two versions, skipping directories they share."""
    return diff_values(*table.read_unshared(old_version, new_version), key, columns)


def with_change_flag(
    table: VersionedTable,
    base_version: int,
    key: str,
    columns: Sequence[str],
    flag_column: str,
) -> DataFrame:
    """Return the current rows, flagged where any of ``columns`` differs from ``base_version``."""
    current_version = table.current().version
    changed = diff_versions(table, base_version, current_version, key, columns).select(
        key, lit(True).alias(flag_column)
    )
    return lookup_join(
        table.read(current_version), changed.distinct(), key, "left"
    ).fillna({flag_column: False})


def compare_with_version(
    table: VersionedTable, version: int, key: str, column: str
) -> DataFrame:
    """Compare each row's current ``column`` value with an earlier version. Keys must be unique."""
    current_column = f"current_{column}"
    recovered_column = f"recovered_{column}"
    current_df = table.read().select(key, col(column).alias(current_column))
    previous_df = table.read(version).select(key, col(column).alias(recovered_column))
    joined_df = lookup_join(current_df, previous_df, key, "left", nulls_match=True)
    return joined_df.withColumn(
        "was_changed", ~col(current_column).eqNullSafe(col(recovered_column))
    )


def repair_column(
    table: VersionedTable, version: int, key: str, column: str, corrupt_value: object
) -> Commit:
    """Revert ``column`` to its value in an earlier version where it still equals ``corrupt_value``.

    Unlike a table restore, this preserves all valid changes made since the corruption.
    """
    corrupt_keys = (
        table.read().filter(col(column).eqNullSafe(corrupt_value)).select(key)
    )
    recovered = lookup_join(
        table.read(version).select(key, column), corrupt_keys, key, "semi"
    )
    is_corrupt = stored(column).eqNullSafe(corrupt_value)
    merge_spec = MergeSpec(
        [key], update=assign_from_source(column), update_when=is_corrupt
    )
    return table.merge(recovered, merge_spec, notes={"repaired_from_version": version})


def recall_source_files(
    lake: Lake, entity: Entity, source_files: DataFrame, marts: Sequence[Mart] = MARTS
) -> Commit | None:
    """Permanently remove the rows of each ``source_file`` from silver and the existing marts.

    Bronze is unchanged, and records that a recalled row had replaced or deleted are reinstated.
    The recall is recorded first, so the next recall or refresh completes an interrupted job.
    Returns the new silver commit, or None if all the files had already been recalled.
    """
    recalls = recalled_table(lake, entity)
    files = source_files.select("source_file").distinct()
    if recalls.exists():
        files = files.join(recalls.read(), "source_file", "anti")
    files, count = materialize_with_count(files.dropna())
    if count:
        recalls.append(files)
    commit = apply_recalls(lake, entity)
    for mart in marts:
        if entity.name in mart.sources and lake.gold(mart.name).exists():
            refresh(lake, mart)
    return commit
