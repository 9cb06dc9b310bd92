"""A table's commit log: one small JSON file per version, which Spark can also read as a table."""

import json
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import StructType

from ledgerloom.errors import (
    ConcurrentCommitError,
    MissingTableError,
    UnknownVersionError,
)
from ledgerloom.sources.files import Location

RESTORED_VERSION = "restored_version"

_HISTORY_SCHEMA = (
    "version bigint, operation string, updated_rows bigint, inserted_rows bigint, "
    "deleted_rows bigint, copied_rows bigint, output_rows bigint, committed_at timestamp, "
    "notes map<string, bigint>, progress map<string, bigint>"
)


class Batch(NamedTuple):
    """A batch of a feed or stream, identified by a monotonically increasing number."""

    feed: str
    number: int


class TableLayout(NamedTuple):
    """The partitioning and sort order of a table's data files.

    Setting ``dated_by`` to a date or timestamp column enables reads and updates by day. The table
    is partitioned by month and sorted by day. Setting ``sorted_by``, intended for small reports,
    keeps the table unpartitioned instead, and every change rewrites it in that sort order.
    """

    dated_by: str | None = None
    sorted_by: Sequence[str] = ()

    @property
    def is_monthly(self) -> bool:
        return bool(self.dated_by) and not self.sorted_by


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version.

    ``paths`` lists its data directories or files registered in place. ``notes`` holds numeric job
    metadata, such as the source versions read. ``progress`` holds the last applied batch of each
    feed or stream. ``changed_days`` lists the dates on which rows were removed, added or updated;
    it is None if the table has no ``dated_by`` column or was fully overwritten.
    """

    version: int
    operation: str
    committed_at: datetime
    schema: StructType
    paths: list[str]
    updated_rows: int
    inserted_rows: int
    deleted_rows: int
    copied_rows: int
    output_rows: int
    notes: dict[str, int]
    progress: dict[str, int]
    layout: TableLayout = TableLayout()
    changed_days: list[str] | None = None

    def __str__(self) -> str:
        return (
            f"version {self.version} ({self.operation}) has {self.output_rows} rows: "
            f"{self.inserted_rows} inserted, {self.updated_rows} updated, "
            f"{self.deleted_rows} deleted, {self.copied_rows} copied"
        )

    def holds(self, batch: Batch) -> bool:
        """Return whether this version includes the batch or a later one from the same feed."""
        return batch.feed in self.progress and self.progress[batch.feed] >= batch.number


class CommitLog:
    """The commit log of one table. A version is visible as soon as its commit file exists."""

    def __init__(self, spark: SparkSession, table_path: str):
        self._table_path = table_path
        self._folder = Location(spark, f"{table_path}/history")

    def versions(self) -> range:
        """Return all versions. They are contiguous from 0, so exponential search finds the last."""

        def is_missing(version: int) -> bool:
            return not (self._folder / _commit_file_name(version)).exists()

        bound = 1
        while not is_missing(bound - 1):
            bound *= 2
        return range(
            bisect_right(range(bound - 1), False, lo=bound // 2, key=is_missing)
        )

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if the table does not exist."""
        versions = self.versions()
        return self.at(versions[-1]) if versions else None

    def at(self, version: int) -> Commit:
        commit_file = self._folder / _commit_file_name(version)
        if not commit_file.exists():
            raise UnknownVersionError(
                f"{self._table_path} has no version {version}; "
                f"it has {len(self.versions())}, numbered from 0"
            )
        payload = json.loads(commit_file.read_text())
        payload["committed_at"] = datetime.fromisoformat(payload["committed_at"])
        payload["schema"] = StructType.fromJson(payload["schema"])
        payload["layout"] = TableLayout(*payload.get("layout", ()))
        return Commit(**payload)

    def between(self, start_version: int, end_version: int) -> list[Commit]:
        """Return the commits after ``start_version``, up to and including ``end_version``."""
        return [
            self.at(version) for version in range(start_version + 1, end_version + 1)
        ]

    def as_of(self, timestamp: datetime) -> Commit:
        """Return the latest commit at or before ``timestamp``, treating naive timestamps as UTC."""
        timestamp = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
        num_commits = bisect_right(
            self.versions(), timestamp, key=lambda v: self.at(v).committed_at
        )
        if not num_commits:
            raise UnknownVersionError(
                f"{self._table_path} had no version at {timestamp}"
            )
        return self.at(num_commits - 1)

    def ancestry(self) -> Iterator[Commit]:
        """Yield the commits in the current version's lineage, newest first.

        Skip versions rolled back by a restore, and stop at the most recent full write.
        """
        version = len(self.versions()) - 1
        while version >= 0:
            commit = self.at(version)
            yield commit
            if commit.operation in ("WRITE", "ADOPT"):
                return
            version = commit.notes.get(RESTORED_VERSION, version - 1)

    def first_holding(self, batch: Batch) -> Commit:
        """Return the commit that applied ``batch``. The table must already include the batch."""
        *_, first_commit = takewhile(
            lambda commit: commit.holds(batch), self.ancestry()
        )
        return first_commit

    def last_note(self, key: str) -> int | None:
        """Return the latest commit metadata value for ``key`` in the current version's lineage."""
        return next(
            (commit.notes[key] for commit in self.ancestry() if key in commit.notes),
            None,
        )

    def add(self, commit: Commit) -> None:
        """Publish a commit, failing if a concurrent writer has already committed that version."""
        payload = asdict(commit)
        payload["committed_at"] = commit.committed_at.isoformat()
        payload["schema"] = commit.schema.jsonValue()
        try:
            self._folder.publish(
                _commit_file_name(commit.version), json.dumps(payload) + "\n"
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"another writer committed version {commit.version} of {self._table_path}"
            ) from error

    def read(self) -> DataFrame:
        """Return one row per version, with its operation, row counts and previous version."""
        if not self.versions():
            raise MissingTableError(f"there is no table at {self._table_path}")
        commits_df = self._folder.spark.read.schema(_HISTORY_SCHEMA).json(
            self._folder.path
        )
        return commits_df.withColumn(
            "read_version", nullif(col("version") - 1, lit(-1))
        )


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
