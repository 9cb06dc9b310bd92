"""Ingest every landing zone record into bronze, with its ingestion timestamp and source file."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnotnull
from pyspark.sql.types import StructType

from ledgerloom.entities import ENTITIES, Entity
from ledgerloom.operators.frames import union_all
from ledgerloom.plans.deliveries import (
    parse_records_with_added_fields,
    validate_records,
)
from ledgerloom.session import run_in_parallel
from ledgerloom.sources import landing
from ledgerloom.sources.history import Commit
from ledgerloom.sources.lake import Lake
from ledgerloom.sources.landing import FILE_KEY_COLUMNS, Deliveries
from ledgerloom.sources.tables import VersionedTable, written_in_version

log = logging.getLogger(__name__)

MALFORMED_RECORDS = "malformed_records"
# Caps the number of file names in each append's ``isin`` filter.
FILES_PER_VERSION = 10_000


class Source(NamedTuple):
    """A landing zone folder or file and its bronze table. The schema is inferred if omitted.

    Lineage stores paths relative to the source folder, so they stay valid if the landing zone
    moves. Set ``full_paths`` to store full paths instead.
    """

    name: str
    schema: StructType | None = None
    full_paths: bool = False

    @classmethod
    def of(cls, entity: Entity) -> "Source":
        return cls(entity.name, entity.schema)


class IngestReport(NamedTuple):
    """Bronze ingestion result for one source, with status ``loaded`` or ``skipped``."""

    table_name: str
    status: str
    row_count: int = 0
    file_count: int = 0


class ValidationReport(NamedTuple):
    """Accepted and quarantined row counts for one folder in a validated load."""

    folder: str
    accepted_rows: int
    quarantined_rows: int


SOURCES = tuple(map(Source.of, ENTITIES))


def run_bronze(
    lake: Lake, landing_root: str, sources: Sequence[Source] = SOURCES
) -> list[IngestReport]:
    """Overwrite each source's bronze table from its files, skipping missing sources."""
    load_time = datetime.now(UTC)
    jobs = (
        partial(_ingest_source, lake, landing_root, source, load_time)
        for source in sources
    )
    return run_in_parallel(lake.spark, jobs)


def load_source(
    lake: Lake, landing_root: str, source: Source, load_time: datetime | None = None
) -> Commit | None:
    """Overwrite one source's bronze table from its files; no-op if the source is missing."""
    path = landing.find_source(lake.spark, landing_root, source.name)
    if path is None:
        log.warning("%s: nothing has arrived in %s; skipped", source.name, landing_root)
        return None
    records = landing.read_records(lake.spark, path, source.schema, source.full_paths)
    bronze_df = landing.with_load_time(records, load_time or datetime.now(UTC))
    return lake.bronze(source.name).overwrite(bronze_df, replace_schema=True)


def append_new_files(
    lake: Lake,
    landing_root: str,
    source: Source,
    files_per_version: int = FILES_PER_VERSION,
) -> Commit | None:
    """Append files not yet ingested into the bronze table; no-op if there are none.

    New files are detected by path, so previously loaded files and rows are not read again.
    A backlog is processed in path order, in batches of ``files_per_version``, and the last
    commit is returned.
    """
    spark = lake.spark
    table = lake.bronze(source.name)
    path = landing.find_source(spark, landing_root, source.name)
    if path is None:
        return None
    pending_files = landing.list_deliveries(spark, path, source.full_paths)
    if table.exists():
        pending_files = pending_files.join(
            get_loaded_files(lake, source.name), "source_file", "anti"
        )
    records = landing.read_records(spark, path, source.schema, source.full_paths)
    records = landing.with_load_time(records, datetime.now(UTC))

    file_names = pending_files.orderBy("source_file").toLocalIterator()
    commit = None
    while batch_files := [name for (name,) in islice(file_names, files_per_version)]:
        batch_df = records.filter(col("source_file").isin(batch_files))
        commit = commit if batch_df.isEmpty() else table.append(batch_df)
    log.info("%s: %s", source.name, commit or "no new records")
    return commit


def get_loaded_files(lake: Lake, name: str) -> DataFrame:
    """Return a bronze table's ``source_file`` values from a small tracking table.

    The tracking table records the bronze version it reflects and is synced with bronze first,
    so it stays correct after a failure, restore or reload.
    """
    table = lake.bronze(name)
    tracking_table = Lake(lake.spark, lake.root).table("deliveries", name)
    latest_version = table.current().version
    synced_version = tracking_table.history.last_note("bronze_version")
    if synced_version != latest_version:
        appended_df = (
            None
            if synced_version is None
            else table.read_appended(synced_version, latest_version)
        )
        bronze_df = table.read(latest_version) if appended_df is None else appended_df
        write = (
            tracking_table.overwrite if appended_df is None else tracking_table.append
        )
        write(
            bronze_df.select("source_file").distinct(),
            notes={"bronze_version": latest_version},
        )
    return tracking_table.read()


def get_file_load_stats(table: VersionedTable, key: str) -> DataFrame:
    """Return the first version, row count and distinct key count per file in append-only bronze."""
    df = table.read().select("source_file", key, written_in_version().alias("version"))
    return df.groupBy("source_file").agg(
        F.min("version").alias("added_in_version"),
        count("*").alias("row_count"),
        count_distinct(key).alias("id_count"),
    )


def reload_with_added_fields(
    lake: Lake, landing_root: str, entity: Entity, added_fields: Sequence[str]
) -> Commit:
    """Reload a bronze table, evolving its schema to include new source fields.

    Earlier versions keep their original schema.
    """
    deliveries = Deliveries.from_files(lake.spark, landing_root, [entity.name])
    records = parse_records_with_added_fields(deliveries, entity, added_fields)
    bronze_df = landing.with_load_time(records, datetime.now(UTC))
    return lake.bronze(entity.name).overwrite(bronze_df, replace_schema=True)


def load_with_validation(
    lake: Lake, deliveries: Deliveries, entities: Sequence[Entity] = ENTITIES
) -> list[ValidationReport]:
    """Write valid records to ``bronze/<entity>_typed`` and quarantine the rest with a reason."""
    load_time = datetime.now(UTC)
    validated = {
        entity.name: validate_records(deliveries, entity) for entity in entities
    }

    def write_valid_records(entity: Entity) -> Commit:
        valid_df = validated[entity.name].filter("reason IS NULL")
        typed_df = valid_df.select(
            *entity.schema.names, col("file_name").alias("source_file")
        )
        table = lake.bronze(f"{entity.name}_typed")
        return table.overwrite(landing.with_load_time(typed_df, load_time))

    def quarantine_invalid_records() -> Commit:
        lines = union_all(
            df.select(*FILE_KEY_COLUMNS, "line_text", "reason")
            for df in validated.values()
        )
        is_invalid = isnotnull("reason")
        counts = {
            name: count_if(is_invalid & (col("folder") == name)) for name in validated
        }
        return lake.quarantine(MALFORMED_RECORDS).overwrite(
            lines, where=is_invalid, notes=counts
        )

    jobs = [
        quarantine_invalid_records,
        *(partial(write_valid_records, entity) for entity in entities),
    ]
    quarantine_commit, *valid_commits = run_in_parallel(lake.spark, jobs)
    reports = [
        ValidationReport(name, commit.output_rows, quarantine_commit.notes[name])
        for name, commit in zip(validated, valid_commits, strict=True)
    ]
    log.info("strict load: %s", reports)
    return reports


def _ingest_source(
    lake: Lake, landing_root: str, source: Source, load_time: datetime
) -> IngestReport:
    commit = load_source(lake, landing_root, source, load_time)
    if commit is None:
        return IngestReport(source.name, "skipped")
    files_df = (
        lake.bronze(source.name).read(commit.version).select("source_file").distinct()
    )
    return IngestReport(source.name, "loaded", commit.output_rows, files_df.count())
