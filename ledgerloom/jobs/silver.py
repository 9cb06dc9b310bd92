"""Bronze to silver: full rebuilds and incremental merges of new or recalled data."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when

from ledgerloom.entities import ENTITIES, LINEAGE_COLUMNS, Entity
from ledgerloom.jobs.orphans import release_resent_orphans
from ledgerloom.operators.changes import MergeSpec, assign_from_source
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.sieves import KeySet, Sieve
from ledgerloom.plans import silver
from ledgerloom.plans.silver import FAILED_RULE_COLUMN
from ledgerloom.session import run_in_parallel
from ledgerloom.sources import landing
from ledgerloom.sources.history import Commit, TableLayout
from ledgerloom.sources.lake import Lake
from ledgerloom.sources.scratch import (
    materialize,
    materialize_with_count,
    scratch_scope,
)
from ledgerloom.sources.tables import CommitMetadata, VersionedTable

log = logging.getLogger(__name__)

# Commit metadata keys for the last bronze and recall table versions that silver has processed.
BRONZE_VERSION = "bronze_version"
RECALLS_VERSION = "recalls_version"


class CleaningReport(NamedTuple):
    """Status (``written`` or ``skipped``) and row counts for one table in a silver run."""

    table_name: str
    status: str
    bronze_rows: int = 0
    duplicate_rows: int = 0
    invalid_rows: int = 0
    silver_rows: int = 0


def failed_table(lake: Lake, entity: Entity) -> VersionedTable:
    """Return the quarantine table for deduplicated rows that failed validation in a rebuild.

    Each row includes its ``failed_rule`` and ``broken_rules``.
    """
    return lake.quarantine(f"failed_{entity.name}")


def recalled_table(lake: Lake, entity: Entity) -> VersionedTable:
    """Return the table of recalled ``source_file`` values that jobs must exclude from silver."""
    return lake.quarantine(f"recalled_{entity.name}")


def run_silver(
    lake: Lake, entities: Sequence[Entity] = ENTITIES, *, keep_failed: bool = False
) -> list[CleaningReport]:
    """Rebuild each entity's silver table from bronze. A missing bronze table is skipped.

    With ``keep_failed``, deduplicated rows that fail validation are written to ``failed_table``.
    """
    jobs = (partial(_clean_table, lake, entity, keep_failed) for entity in entities)
    return run_in_parallel(lake.spark, jobs)


def refresh_silver(lake: Lake, entity: Entity) -> Commit | None:
    """Merge the loads appended to bronze since silver last read it; no-op if nothing is new.

    Earlier loads are reprocessed only if bronze was overwritten or silver does not exist yet. A
    missing bronze table is skipped.
    """
    bronze = lake.bronze(entity.name)
    if _is_missing(bronze, entity):
        return None
    latest_version = bronze.current().version
    processed_version = lake.silver(entity.name).history.last_note(BRONZE_VERSION)
    appended = (
        None
        if processed_version is None
        else bronze.read_appended(processed_version, latest_version)
    )
    if appended is None:
        return write_silver(
            lake, entity, bronze.read(latest_version), {BRONZE_VERSION: latest_version}
        )
    recall_commit = apply_recalls(lake, entity)
    if processed_version == latest_version:
        return recall_commit
    return merge_newer_rows(lake, entity, appended, {BRONZE_VERSION: latest_version})


@scratch_scope()
def write_silver(
    lake: Lake,
    entity: Entity,
    bronze: DataFrame,
    notes: CommitMetadata = None,
    keep_failed: bool = False,
) -> Commit:
    """Overwrite an entity's silver table with the deduplicated, valid rows of ``bronze``."""
    notes = {**(notes or {}), "keys": F.count("*")}
    if latest_recall := recalled_table(lake, entity).history.latest():
        notes[RECALLS_VERSION] = latest_recall.version
    validated = _deduplicate_and_validate(lake, entity, bronze)
    if keep_failed:
        validated = materialize(validated)
        with_failure_counts = validated.withColumn(
            "broken_rules", silver.count_failed_rules(entity)
        )
        failed = with_failure_counts.filter(isnotnull(FAILED_RULE_COLUMN))
        failed_table(lake, entity).overwrite(failed, replace_schema=True)
    return lake.silver(entity.name).overwrite(
        validated,
        where=isnull(FAILED_RULE_COLUMN),
        hidden=[FAILED_RULE_COLUMN],
        replace_schema=True,
        layout=TableLayout(entity.event_time),
        notes=notes,
    )


@scratch_scope()
def merge_newer_rows(
    lake: Lake, entity: Entity, bronze: DataFrame, notes: CommitMetadata = None
) -> Commit:
    """Merge bronze rows, all of which must have been ingested after those already processed."""
    release_resent_orphans(lake, entity, bronze)
    source = _deduplicate_and_validate(lake, entity, bronze)
    merge_spec = silver.build_replace_merge_spec(entity, source.columns)
    return lake.silver(entity.name).merge(source, merge_spec, notes=notes)


@scratch_scope()
def merge_bronze_rows(lake: Lake, entity: Entity, bronze: DataFrame) -> Commit:
    """Merge resent, corrected and invalidated records into silver, in any arrival order.

    Invalid rows are quarantined and act as tombstones: they are deduplicated together with later
    arrivals, so an older row cannot reinsert a record that a newer one has deleted. After a full
    rebuild, only merge rows ingested since that rebuild.
    """
    release_resent_orphans(lake, entity, bronze)
    quarantine = lake.quarantine(f"invalid_{entity.name}")
    candidates = bronze
    if quarantine.exists():
        tombstones = quarantine.read_matching(bronze.select(entity.key)).drop("reason")
        candidates = bronze.unionByName(materialize(tombstones))
    rejected = silver.with_reason(bronze, entity).filter("reason IS NOT NULL")
    source = silver.build_merge_candidates(
        _exclude_recalled(lake, entity, candidates), entity
    )
    layout = TableLayout(entity.event_time)
    table = lake.silver(entity.name).ensure(
        source.drop(FAILED_RULE_COLUMN).schema, layout
    )
    writes = [
        partial(
            table.merge,
            source,
            silver.build_latest_wins_merge_spec(entity, source.columns),
        ),
        partial(quarantine.append, rejected, layout=layout),
    ]
    return run_in_parallel(lake.spark, writes)[0]


def merge_landed_files(lake: Lake, landing_root: str, entity: Entity) -> Commit | None:
    """Upsert records from landing files directly into silver.

    This never deletes rows: records with a missing key or an invalid value are quarantined and
    leave the table unchanged.
    """
    landed = _read_landed_rows(lake, landing_root, entity)
    if landed is None:
        return None
    has_key = col(entity.key).isNotNull()
    reason = when(has_key, col("reason")).otherwise("missing_key")
    validated = silver.with_reason(landed, entity).withColumn("reason", reason)
    compare_columns = landed.drop("ingestion_timestamp").columns
    quarantine = lake.quarantine(f"landed_{entity.name}")

    release_resent_orphans(lake, entity, landed)
    source = silver.build_silver_table(landed.filter(has_key), entity)
    assignments = assign_from_source(*source.columns)
    merge_spec = MergeSpec(
        [entity.key],
        update=assignments,
        insert=assignments,
        update_when=silver.any_column_changed(compare_columns),
    )
    writes = [
        partial(lake.silver(entity.name).merge, source, merge_spec),
        partial(
            quarantine.insert_new,
            validated.filter("reason IS NOT NULL"),
            compare_columns,
        ),
    ]
    return run_in_parallel(lake.spark, writes)[0]


def sync_with_extract(lake: Lake, landing_root: str, entity: Entity) -> Commit | None:
    """Sync silver with a full extract (a snapshot without change markers) in a single commit.

    Keys missing from the cleaned extract are deleted. Unchanged rows keep their existing lineage.
    An empty extract is skipped rather than treated as a deletion of every row.
    """
    landed = _read_landed_rows(lake, landing_root, entity)
    table = lake.silver(entity.name)
    count = 0
    if landed is not None:
        deduplicated = silver.deduplicate(landed, entity)
        extract, count = materialize_with_count(
            silver.validate_rows(deduplicated, entity)
        )
    if not count:
        log.warning("%s: the extract is missing or empty; skipped", entity.name)
        return None
    release_resent_orphans(lake, entity)
    compare_columns = extract.drop(*LINEAGE_COLUMNS, FAILED_RULE_COLUMN).columns
    merge_spec = silver.build_replace_merge_spec(entity, extract.columns)
    source = silver.add_tombstones_for_missing_keys(
        extract, table.read().select(entity.key).distinct()
    )
    return table.merge(
        source,
        replace(merge_spec, update_when=silver.any_column_changed(compare_columns)),
    )


@scratch_scope()
def apply_recalls(lake: Lake, entity: Entity) -> Commit | None:
    """Reprocess each key in a newly recalled file using its remaining bronze records."""
    table = lake.silver(entity.name)
    recalls = recalled_table(lake, entity)
    if not recalls.exists():
        return None
    processed_version = table.history.last_note(RECALLS_VERSION)
    latest_version = recalls.current().version
    if processed_version == latest_version:
        return None
    files = recalls.read(latest_version)
    if processed_version is not None:
        files = union_all(recalls.read_unshared(processed_version, latest_version))
    bronze = lake.bronze(entity.name).read(table.history.last_note(BRONZE_VERSION))
    recalled_rows = Sieve.of(KeySet(files, files.count())).near(bronze)
    recalled_rows = lookup_join(recalled_rows, files, "source_file", "semi")
    keys, count = materialize_with_count(recalled_rows.select(entity.key).distinct())
    release_resent_orphans(lake, entity, keys)
    prefiltered = Sieve.of(KeySet(keys, count)).near(bronze)
    candidates = materialize(
        lookup_join(prefiltered, keys, entity.key, "semi", nulls_match=True)
    )
    source = silver.add_tombstones_for_missing_keys(
        materialize(_deduplicate_and_validate(lake, entity, candidates)), keys
    )
    merge_spec = silver.build_replace_merge_spec(entity, source.columns)
    return table.merge(source, merge_spec, notes={RECALLS_VERSION: latest_version})


def _exclude_recalled(lake: Lake, entity: Entity, bronze: DataFrame) -> DataFrame:
    recalls = recalled_table(lake, entity)
    return (
        lookup_join(bronze, recalls.read(), "source_file", "anti")
        if recalls.exists()
        else bronze
    )


def _deduplicate_and_validate(
    lake: Lake, entity: Entity, bronze: DataFrame
) -> DataFrame:
    deduplicated = silver.deduplicate_for_write(
        _exclude_recalled(lake, entity, bronze), entity
    )
    return silver.validate_rows(deduplicated, entity)


def _read_landed_rows(
    lake: Lake, landing_root: str, entity: Entity
) -> DataFrame | None:
    path = landing.find_source(lake.spark, landing_root, entity.name)
    if path is None:
        return None
    records = landing.read_records(lake.spark, path, entity.schema)
    return _exclude_recalled(
        lake, entity, landing.with_load_time(records, datetime.now(UTC))
    )


def _is_missing(bronze: VersionedTable, entity: Entity) -> bool:
    if is_missing := not bronze.exists():
        log.warning("%s: there is no bronze table; skipped", entity.name)
    return is_missing


def _clean_table(lake: Lake, entity: Entity, keep_failed: bool) -> CleaningReport:
    bronze = lake.bronze(entity.name)
    if _is_missing(bronze, entity):
        return CleaningReport(entity.name, "skipped")
    bronze_commit = bronze.current()
    notes = {BRONZE_VERSION: bronze_commit.version}
    silver_commit = write_silver(
        lake, entity, bronze.read(bronze_commit.version), notes, keep_failed
    )
    row_count = bronze_commit.output_rows
    key_count = silver_commit.notes["keys"]
    valid_count = silver_commit.output_rows
    return CleaningReport(
        entity.name,
        "written",
        row_count,
        row_count - key_count,
        key_count - valid_count,
        valid_count,
    )
