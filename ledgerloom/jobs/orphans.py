"""Referential integrity for late-arriving data: quarantine orphans until their parent arrives.

Moving rows between silver and quarantine takes two commits. The quarantine table commits first,
then the silver commit records the matching quarantine version. This ensures no row is lost or
duplicated if a job fails between the two, or if silver is restored or rebuilt.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerloom.entities import CHILD_PARENT_PAIRS, Entity
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.sieves import KeySet, Sieve
from ledgerloom.plans import integrity
from ledgerloom.sources.history import Commit
from ledgerloom.sources.lake import Lake
from ledgerloom.sources.scratch import materialize_with_count, scratch_scope
from ledgerloom.sources.tables import VersionedTable

log = logging.getLogger(__name__)

ORPHANS_VERSION = "orphans_version"


class IntegrityReport(NamedTuple):
    """A silver table's row count after a run, with the counts of removed and reinserted rows."""

    table_name: str
    kept_rows: int
    removed_rows: int
    readmitted_rows: int


def orphan_table(lake: Lake, entity: Entity) -> VersionedTable:
    """Return the quarantine table for an entity's orphan rows."""
    return lake.quarantine(f"orphan_{entity.name}")


def enforce_integrity(lake: Lake) -> list[IntegrityReport]:
    """Enforce foreign keys in silver, first for accounts and then for transactions.

    Rows whose parent is missing or deleted are quarantined, and released once the parent arrives.
    """
    reports = [
        _enforce_foreign_key(lake, child, parent)
        for child, parent in CHILD_PARENT_PAIRS
    ]
    log.info("referential integrity: %s", reports)
    return reports


def release_resent_orphans(
    lake: Lake, entity: Entity, changes: DataFrame | None = None
) -> None:
    """Move quarantined rows whose keys appear in ``changes`` back to silver before a merge.

    The merge then updates or deletes them like any other row, and the next ``enforce_integrity``
    rechecks those that remain. Otherwise a quarantined row could reappear after a newer record had
    deleted it. Without ``changes``, all orphans are released, as a full extract covers every key.
    """
    lake = Lake(lake.spark, lake.root)
    if not orphan_table(lake, entity).exists():
        return
    quarantine = _sync_orphan_table(lake, entity)
    resent = (
        quarantine.read()
        if changes is None
        else quarantine.read_matching(changes.select(entity.key))
    )
    resent, count = materialize_with_count(resent)
    if count:
        quarantine_commit = quarantine.merge_groups(
            resent.select(entity.key).distinct(), resent.limit(0)
        )
        lake.silver(entity.name).append(
            resent.drop("reason"), notes=_orphans_version_metadata(quarantine_commit)
        )


@scratch_scope()
def _enforce_foreign_key(lake: Lake, child: Entity, parent: Entity) -> IntegrityReport:
    table = lake.silver(child.name)
    quarantine = _sync_orphan_table(lake, child)
    children = table.read()
    quarantined = quarantine.read()
    parents = lake.silver(parent.name).read()
    keys, count = materialize_with_count(
        integrity.find_missing_parents(children, quarantined, parents, parent.key)
    )
    missing_keys = keys.filter("NOT has_arrived").select(parent.key)
    arrived_keys = keys.filter("has_arrived").select(parent.key)
    quarantined = Sieve.of(KeySet(arrived_keys, count)).near(quarantined)

    orphans = table.read_matching(missing_keys).withColumn(
        "reason", lit(f"not_in_{parent.name}")
    )
    quarantine_commit = quarantine.merge_groups(arrived_keys, orphans)
    released = lookup_join(quarantined, arrived_keys, parent.key, "semi").drop("reason")
    commit = table.merge_groups(
        missing_keys, released, notes=_orphans_version_metadata(quarantine_commit)
    )
    return IntegrityReport(
        child.name, commit.output_rows, commit.deleted_rows, commit.inserted_rows
    )


def _sync_orphan_table(lake: Lake, entity: Entity) -> VersionedTable:
    """Sync the quarantine table's rows and schema with the current silver version and return it."""
    table = lake.silver(entity.name)
    quarantine = orphan_table(lake, entity)
    empty_df = table.read().limit(0).withColumn("reason", lit(""))
    layout = table.current().layout
    version = table.history.last_note(ORPHANS_VERSION)
    if not quarantine.exists():
        return quarantine.ensure(empty_df.schema, layout)
    if version is None:
        quarantine.overwrite(empty_df, replace_schema=True, layout=layout)
    elif quarantine.history.at(version).schema.names != empty_df.columns:
        quarantine.overwrite(
            union_all([empty_df, quarantine.read(version)]),
            replace_schema=True,
            layout=layout,
        )
    elif quarantine.history.at(version).paths != quarantine.current().paths:
        quarantine.restore(version)
    return quarantine


def _orphans_version_metadata(quarantine_commit: Commit) -> dict[str, int]:
    return {ORPHANS_VERSION: quarantine_commit.version}
