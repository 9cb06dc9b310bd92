"""Versioned, copy-on-write Parquet tables.

Data files are immutable and never deleted. A write is a regular Spark job into a new folder, or one
folder per month, followed by a single commit log entry listing the new version's folders. Failed
writes are therefore invisible and old versions remain readable. A change rewrites only the folders
that contain changed rows and shares the rest with the previous version, regardless of table size.
A table supports only one writer at a time.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import cached_property, wraps
from math import ceil
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    input_file_name,
    lit,
    regexp_extract,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, StructField, StructType

from ledgerloom.errors import (
    AmbiguousMergeError,
    MissingTableError,
    SchemaMismatchError,
)
from ledgerloom.functions.times import truncate_to_day
from ledgerloom.operators import changes
from ledgerloom.operators.changes import (
    ACTION_COLUMN,
    ACTIONS,
    COPIED,
    DELETED,
    INSERTED,
    UPDATED,
    MergeSpec,
)
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.sieves import KeySet, Sieve
from ledgerloom.sources.files import Location
from ledgerloom.sources.history import (
    RESTORED_VERSION,
    Batch,
    Commit,
    CommitLog,
    TableLayout,
)
from ledgerloom.sources.scratch import (
    HIGH_COMPRESSION_CODEC,
    materialize,
    materialize_with_count,
    scratch_scope,
)

log = logging.getLogger(__name__)

# Placeholder day and month for rows with a null timestamp.
NULL_DATE_PARTITION = "none"
# A month with at least this fraction of a merge's source yields large enough files without a shuffle.
DOMINANT_MONTH_SHARE = 1 / 8
# Target number of source rows per task when writing dominant months.
ROWS_PER_WRITER = 500_000
# A smaller month also counts as dominant if it gives each of those tasks at least this many rows.
MIN_FILE_ROWS = 10_000

# Metrics to store with a commit: literal values, or aggregates computed during the write.
CommitMetadata = Mapping[str, int | Column] | None

# Internal columns, hidden from readers. Parquet data skipping works on dates but not timestamp_ntz.
_DAY, _MONTH = "stored_day", "stored_month"
_FILE_COLUMN = "_file"
_DATA_FOLDER_PATTERN = r"data/(?:(\d+)-)?[0-9a-f]{32}/(?:[^/]+/)?(?=[^/]*$)"


class _Places(NamedTuple):
    """The data folders and days that contain a given set of rows."""

    folders: Collection[str] = ()
    days: Collection[str] = ()

    @classmethod
    def of(cls, df: DataFrame) -> "_Places":
        return cls(*df.agg(*cls.aggregates(lit(True))).first())

    @staticmethod
    def aggregates(condition: Column) -> list[Column]:
        folder = regexp_extract(_FILE_COLUMN, _DATA_FOLDER_PATTERN, 0)
        return [
            collect_set(when(condition, folder)).alias("folders"),
            _collect_days(condition).alias("days"),
        ]

    def paths(self, commit: Commit) -> list[str]:
        folders = set(self.folders)
        matches = (
            (path, re.search(_DATA_FOLDER_PATTERN, path)) for path in commit.paths
        )
        return [
            path for path, match in matches if (match[0] if match else "") in folders
        ]


def _idempotent_per_batch(method):
    """Skip the write if its batch was already applied, and return the commit that applied it."""

    @wraps(method)
    def wrapper(table: "VersionedTable", *args, **kwargs) -> Commit:
        if table.batch and table.holds(table.batch):
            return table.history.first_holding(table.batch)
        return method(table, *args, **kwargs)

    return wrapper


@dataclass(frozen=True)
class VersionedTable:
    """A table identified by its path. Each write creates one version and returns its commit.

    If ``batch`` is set, it is recorded in the commit and retries of that batch are skipped.
    ``audit`` is called with each new commit and its rows after they are written but before they
    become visible to readers (write-audit-publish). If it raises, the version is not committed.
    """

    spark: SparkSession
    path: str
    batch: Batch | None = None
    audit: Callable[[Commit, DataFrame], None] | None = None

    @cached_property
    def history(self) -> CommitLog:
        return CommitLog(self.spark, self.path)

    def exists(self) -> bool:
        return bool(self.history.versions())

    def current(self) -> Commit:
        """Return the latest commit."""
        commit = self.history.latest()
        if commit is None:
            raise MissingTableError(f"there is no table at {self.path}")
        return commit

    def holds(self, batch: Batch) -> bool:
        """Return whether the current version includes this batch or a later one from its feed."""
        commit = self.history.latest()
        return commit is not None and commit.holds(batch)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of a version, by default the latest. Later commits don't affect it."""
        commit = self.current() if version is None else self.history.at(version)
        return self._scan(commit.paths, commit.schema)

    def read_as_of(self, timestamp: datetime) -> DataFrame:
        """Read the latest version committed at or before ``timestamp``."""
        return self.read(self.history.as_of(timestamp).version)

    def read_days(self, days: Collection[str], version: int) -> DataFrame:
        """Read the given days (yyyy-MM-dd) of a ``dated_by`` table, pruning other month partitions."""
        return self._on_days(self.history.at(version), days).drop(_DAY, _FILE_COLUMN)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows that match ``keys_df`` on all its columns, with null-safe equality."""
        commit = self.current()
        target_keys = self._stored_keys(commit, keys_df.columns)
        keys_df = Sieve.covering(target_keys, KeySet(keys_df, keys_df.count())).near(
            keys_df
        )
        keys_df, key_count = materialize_with_count(keys_df.distinct())
        key_filter = Sieve.covering(KeySet(keys_df, key_count), target_keys)
        candidates_df = self._around_keys(commit, key_filter).drop(_DAY, _FILE_COLUMN)
        return lookup_join(
            candidates_df, keys_df, keys_df.columns, "semi", nulls_match=True
        )

    def read_unshared(
        self, old_version: int, new_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Read the folders unique to each version, which contain all differences between the two."""
        old_commit = self.history.at(old_version)
        new_commit = self.history.at(new_version)
        return (
            self._scan(
                sorted(set(old_commit.paths) - set(new_commit.paths)), old_commit.schema
            ),
            self._scan(
                sorted(set(new_commit.paths) - set(old_commit.paths)), new_commit.schema
            ),
        )

    def read_shared(self, old_version: int, new_version: int) -> DataFrame:
        """Read the folders shared by two versions, whose rows are identical in both."""
        old_commit = self.history.at(old_version)
        new_commit = self.history.at(new_version)
        return self._scan(
            sorted(set(old_commit.paths) & set(new_commit.paths)), new_commit.schema
        )

    def read_appended(self, old_version: int, new_version: int) -> DataFrame | None:
        """Return the rows added between two versions, or None if the range is not append-only."""
        if old_version > new_version or any(
            commit.operation != "APPEND"
            for commit in self.history.between(old_version, new_version)
        ):
            return None
        return self.read_unshared(old_version, new_version)[1]

    def ensure(
        self, schema: StructType, layout: TableLayout = TableLayout()
    ) -> "VersionedTable":
        """Create an empty table if it does not exist, and return ``self``."""
        if not self.exists():
            replace(self, batch=None)._commit(
                None, "CREATE", schema, layout, [], {}, {}
            )
        return self

    @_idempotent_per_batch
    def overwrite(
        self,
        df: DataFrame,
        *,
        where: Column | None = None,
        hidden: Sequence[str] = (),
        replace_schema: bool = False,
        layout: TableLayout = TableLayout(),
        notes: CommitMetadata = None,
    ) -> Commit:
        """Create or overwrite the table. Changing its schema or layout requires ``replace_schema``.

        ``where`` filters the rows after the aggregates in ``notes`` are computed. Both can reference
        ``hidden`` columns, which are not written. Overwriting also resets the recorded batch
        progress, so that feeds can be reapplied.
        """
        base = self.history.latest()
        schema = df.drop(*hidden).schema
        if base and not replace_schema:
            schema = self._conformed(df.drop(*hidden), base).schema
            layout = base.layout
        action = (
            lit(INSERTED) if where is None else when(where, INSERTED).otherwise(DELETED)
        )
        df = df.withColumn(ACTION_COLUMN, action)
        paths, metrics = self._write(base, df, schema, layout, notes)
        metrics[DELETED] = base.output_rows if base else 0
        return self._commit(base, "WRITE", schema, layout, paths, metrics, {})

    @_idempotent_per_batch
    def append(
        self,
        df: DataFrame,
        *,
        layout: TableLayout = TableLayout(),
        notes: CommitMetadata = None,
    ) -> Commit:
        """Append rows without reading existing data. A missing table is created with ``layout``."""
        base = self.history.latest()
        if base is None:
            return self.overwrite(df, layout=layout, notes=notes)
        df, delete_condition = self._conformed(df, base), lit(False)
        return self._rewrite(
            base,
            "APPEND",
            _Places(),
            lambda target_df: changes.replace_rows(target_df, delete_condition, df),
            notes,
        )

    def adopt(self, file_uris: Sequence[str], schema: StructType) -> Commit:
        """Register existing Parquet files in place as the table's contents. They must never change."""
        base = self.history.latest()
        paths = sorted(map(unquote, file_uris))
        metrics = {
            INSERTED: self._scan(paths, schema).count(),
            DELETED: base.output_rows if base else 0,
        }
        return self._commit(base, "ADOPT", schema, TableLayout(), paths, metrics, {})

    @_idempotent_per_batch
    def update(self, condition: Column, assignments: Mapping[str, Column]) -> Commit:
        """Apply column assignments to the rows that match ``condition``."""
        base = self.current()
        self._require_columns(assignments, base.schema)
        locations = _Places.of(self._located(base.paths, base.schema).filter(condition))
        return self._rewrite(
            base,
            "UPDATE",
            locations,
            lambda target_df: changes.update_rows(target_df, condition, assignments),
        )

    @_idempotent_per_batch
    @scratch_scope()
    def merge(
        self, source_df: DataFrame, spec: MergeSpec, *, notes: CommitMetadata = None
    ) -> Commit:
        """Update, delete and insert by key. At most one source row may match each target row.

        Inserts and no-op updates do not rewrite existing files. Only rows whose key may exist in
        both source and target are joined.
        """
        base = self.current()
        added_fields = (
            StructType.fromDDL(spec.adds_columns) if spec.adds_columns else []
        )
        fields = [
            *base.schema,
            *(field for field in added_fields if field.name not in base.schema.names),
        ]
        base = replace(base, schema=StructType(fields))
        self._require_columns({**spec.update, **spec.insert}, base.schema)

        (source_df, source_count), observation = (
            materialize_with_count(source_df, HIGH_COMPRESSION_CODEC),
            Observation(),
        )
        source_keys = KeySet(source_df.select(*spec.keys), source_count)
        key_filter = Sieve.shared(source_keys, self._stored_keys(base, spec.keys))
        target_candidates_df = self._around_keys(base, key_filter)
        source_candidates_df = key_filter.near(source_df)
        key_json = to_json(struct(*spec.keys), {"ignoreNullFields": "false"})
        matches_df = changes.preview_merge_matches(
            target_candidates_df, source_candidates_df, spec, [_FILE_COLUMN, _DAY]
        ).observe(
            observation,
            *_Places.aggregates(col("is_changed")),
            count_if(col(ACTION_COLUMN) == UPDATED).alias(UPDATED),
            F.min(when(col("source_rows") > 1, key_json)).alias("ambiguous"),
        )
        matched_keys_df = materialize(matches_df.select(*spec.keys))
        if ambiguous_key := observation.get["ambiguous"]:
            raise AmbiguousMergeError(
                f"several source rows match one row of {self.path}, such as {json.loads(ambiguous_key)}"
            )
        inserts_df = changes.insert_rows(
            key_filter.others(source_df), spec, base.schema
        )
        dominant_month_dfs, other_months_df = _split_dominant_months(
            inserts_df, source_count, base.layout
        )
        return self._rewrite(
            base,
            "MERGE",
            _Places(observation.get["folders"], observation.get["days"]),
            lambda target_df: changes.merge_rows(
                target_df, source_candidates_df, spec, matched_keys_df
            ).unionByName(other_months_df),
            {**(notes or {}), UPDATED: observation.get[UPDATED]},
            key_filter,
            dominant_month_dfs,
        )

    def insert_new(self, df: DataFrame, key_cols: Sequence[str]) -> Commit:
        """Append only rows whose key is not already in the table, making retries idempotent."""
        if self.exists():
            existing_keys_df = self.read().select(*key_cols).distinct()
            df = lookup_join(df, existing_keys_df, key_cols, "anti", nulls_match=True)
        return self.append(df)

    @_idempotent_per_batch
    def merge_groups(
        self, groups_df: DataFrame, df: DataFrame, *, notes: CommitMetadata = None
    ) -> Commit:
        """Delete all rows in the given groups and insert ``df``.

        ``groups_df`` contains only the key columns, with one row per group. Keys are compared with
        null-safe equality. The table is created if it does not exist.
        """
        base = self.history.latest()
        if base is None:
            return self.overwrite(df, notes=notes)
        df, existing_df = self._conformed(df, base), self._located(
            base.paths, base.schema
        )
        group_keys = KeySet(groups_df, groups_df.count())
        key_filter = Sieve.covering(
            group_keys, self._stored_keys(base, groups_df.columns)
        )
        groups_df = key_filter.near(groups_df)
        matched_df = lookup_join(
            key_filter.near(existing_df),
            groups_df,
            groups_df.columns,
            "semi",
            nulls_match=True,
        )
        return self._rewrite(
            base,
            "MERGE",
            _Places.of(matched_df) if key_filter.count else _Places(),
            lambda target_df: changes.replace_groups(target_df, groups_df, df),
            notes,
            key_filter,
        )

    @_idempotent_per_batch
    def merge_days(
        self, days: Collection[str], df: DataFrame, *, notes: CommitMetadata = None
    ) -> Commit:
        """Replace all rows for the given days of a ``dated_by`` table with ``df``."""
        base = self.current()
        df, delete_condition = self._conformed(df, base), _is_on_days(
            base.layout.dated_by, days
        )
        locations = _Places.of(self._on_days(base, days))
        return self._rewrite(
            base,
            "MERGE",
            locations,
            lambda target_df: changes.replace_rows(target_df, delete_condition, df),
            notes,
        )

    def restore(self, version: int) -> Commit:
        """Restore an earlier version as a new commit, without reading or copying data.

        Batch progress is also reset to that of the restored version.
        """
        base = self.current()
        old_commit = self.history.at(version)
        metrics = {
            INSERTED: old_commit.output_rows,
            DELETED: base.output_rows,
            RESTORED_VERSION: version,
        }
        return self._commit(
            base,
            "RESTORE",
            old_commit.schema,
            old_commit.layout,
            old_commit.paths,
            metrics,
            old_commit.progress,
        )

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        return self.spark.read.schema(schema).parquet(*map(self._absolute, paths))

    def _absolute(self, path: str) -> str:
        """Resolve a data path. The table's own paths are relative so it can be moved or copied."""
        return f"{self.path}/{path}" if path.startswith("data/") else path

    def _located(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        """Read rows with their file path and day. The day is null unless ``dated_by`` is set."""
        df = self._scan(paths, StructType([*schema, StructField(_DAY, DateType())]))
        return df.withColumn(
            _FILE_COLUMN, col("_metadata.file_path") if paths else lit("")
        )

    def _on_days(self, commit: Commit, days: Collection[str]) -> DataFrame:
        month_suffixes = tuple({f"/{_MONTH}={day[:7]}/" for day in days})
        paths = [
            path
            for path in commit.paths
            if _MONTH not in path or path.endswith(month_suffixes)
        ]
        return self._located(paths, commit.schema).filter(_is_on_days(_DAY, days))

    def _stored_keys(self, commit: Commit, key_cols: Sequence[str]) -> KeySet:
        return KeySet(
            self._scan(commit.paths, commit.schema).select(*key_cols),
            commit.output_rows,
        )

    def _around_keys(self, commit: Commit, key_filter: Sieve) -> DataFrame:
        """Return a superset of the rows matching the filter's keys, with their file path and day.

        For a ``dated_by`` table, only the key and day columns are scanned first. Full rows are then
        read just for the days that contain a candidate key.
        """
        df = self._located(commit.paths, commit.schema)
        if commit.layout.dated_by and key_filter.count:
            locations = _Places.of(key_filter.caught(df))
            df = self._located(locations.paths(commit), commit.schema)
            df = df.filter(_is_on_days(_DAY, locations.days))
        return key_filter.near(df)

    def _rewrite(
        self,
        base: Commit,
        operation: str,
        locations: _Places,
        transform: Callable[[DataFrame], DataFrame],
        notes: CommitMetadata = None,
        key_filter: Sieve | None = None,
        prepartitioned_dfs: Sequence[DataFrame] = (),
    ) -> Commit:
        """Rewrite the folders in ``locations`` with ``transform`` and commit, reusing all others.

        If ``key_filter`` is given, the rows it excludes bypass the transform and are copied as is.
        They are already partitioned by month and need no shuffle. The same applies to
        ``prepartitioned_dfs``, whose rows must already be tagged with an action.
        """
        affected_paths = base.paths if base.layout.sorted_by else locations.paths(base)
        target_df = self._scan(affected_paths, base.schema)
        if key_filter:
            target_df, prepartitioned_dfs = key_filter.near(target_df), [
                *prepartitioned_dfs,
                changes.with_action(key_filter.others(target_df), COPIED),
            ]
        result_df = transform(target_df)
        if base.layout.dated_by:
            notes = {
                **(notes or {}),
                "days": _collect_days(col(ACTION_COLUMN) != COPIED),
            }
        new_paths, metrics = self._write(
            base, result_df, base.schema, base.layout, notes, prepartitioned_dfs
        )
        paths = [*sorted(set(base.paths) - set(affected_paths)), *new_paths]
        changed_days = (
            sorted({*locations.days, *metrics.pop("days")})
            if base.layout.dated_by
            else None
        )
        return self._commit(
            base,
            operation,
            base.schema,
            base.layout,
            paths,
            metrics,
            base.progress,
            changed_days,
        )

    def _write(
        self,
        base: Commit | None,
        df: DataFrame,
        schema: StructType,
        layout: TableLayout,
        notes: CommitMetadata,
        prepartitioned_dfs: Sequence[DataFrame] = (),
    ) -> tuple[list[str], dict]:
        """Write action-tagged rows and return the new folders and the write metrics.

        The metrics are the row count per action plus ``notes``. They are observed in the write
        stage, where Spark counts each task only once even if it is retried.
        """
        notes, output_cols, is_monthly = notes or {}, schema.names, layout.is_monthly
        metric_exprs = [
            expr(f"count_if({ACTION_COLUMN} = '{action}') AS {action}")
            for action in ACTIONS
        ]
        metric_exprs += [
            value.alias(name)
            for name, value in notes.items()
            if isinstance(value, Column)
        ]
        df = _with_partition_columns(df, layout)
        if layout.dated_by:
            output_cols = [*output_cols, _DAY]
        if is_monthly:
            df = df.hint("rebalance", _MONTH)
        for prepartitioned_df in prepartitioned_dfs:
            df = df.unionByName(_with_partition_columns(prepartitioned_df, layout))
        if layout.sorted_by:
            df = df.orderBy(*layout.sorted_by)

        folder = f"data/{base.version + 1 if base else 0}-{uuid.uuid4().hex}/"
        observation = Observation()
        output_df = df.observe(observation, *metric_exprs).filter(
            f"{ACTION_COLUMN} != '{DELETED}'"
        )
        output_df = output_df.drop(*set(output_df.columns) - {*output_cols, _MONTH})
        output_dir = Location(self.spark, self._absolute(folder))
        if is_monthly:
            writer = output_df.sortWithinPartitions(_MONTH, _DAY).write.partitionBy(
                _MONTH
            )
        else:
            writer = output_df.write
        writer.parquet(output_dir.path, compression=HIGH_COMPRESSION_CODEC)

        metrics = dict(observation.get)
        paths = (
            [f"{folder}{month}/" for month in output_dir.names()]
            if is_monthly
            else [folder]
        )
        paths = paths if metrics[UPDATED] + metrics[INSERTED] + metrics[COPIED] else []
        metrics |= {
            name: value
            for name, value in notes.items()
            if not isinstance(value, Column)
        }
        return paths, metrics

    def _commit(
        self,
        base: Commit | None,
        operation: str,
        schema: StructType,
        layout: TableLayout,
        paths: list[str],
        metrics: Mapping[str, int],
        progress: Mapping[str, int],
        changed_days: list[str] | None = None,
    ) -> Commit:
        updated, inserted, deleted = (
            metrics.get(name, 0) for name in (UPDATED, INSERTED, DELETED)
        )
        copied = (base.output_rows if base else 0) - updated - deleted
        now = datetime.now(UTC)
        commit = Commit(
            version=base.version + 1 if base else 0,
            operation=operation,
            committed_at=max(now, base.committed_at) if base else now,
            schema=schema,
            paths=paths,
            updated_rows=updated,
            inserted_rows=inserted,
            deleted_rows=deleted,
            copied_rows=copied,
            output_rows=updated + inserted + copied,
            notes={
                name: value for name, value in metrics.items() if name not in ACTIONS
            },
            progress={**progress, **dict([self.batch] if self.batch else [])},
            layout=layout,
            changed_days=changed_days,
        )
        if self.audit:
            self.audit(commit, self._scan(paths, schema))
        self.history.add(commit)
        log.info("%s: %s", self.path, commit)
        return commit

    def _conformed(self, df: DataFrame, base: Commit) -> DataFrame:
        expected = {
            (field.name, field.dataType.simpleString()) for field in base.schema
        }
        actual = set(df.dtypes)
        if actual != expected:
            raise SchemaMismatchError(
                f"{self.path} has the columns {sorted(expected - actual)} "
                f"where the new rows have {sorted(actual - expected)}"
            )
        return df.select(base.schema.names)

    def _require_columns(self, columns: Collection[str], schema: StructType) -> None:
        if missing_cols := sorted(set(columns) - set(schema.names)):
            raise SchemaMismatchError(f"{self.path} has no columns {missing_cols}")


def written_in_version() -> Column:
    """Return the version that wrote each table row's data file, or 0 for files added by ``adopt``."""
    return zeroifnull(
        regexp_extract(input_file_name(), _DATA_FOLDER_PATTERN, 1).try_cast("bigint")
    )


def _with_partition_columns(df: DataFrame, layout: TableLayout) -> DataFrame:
    """Add the day and month columns that the layout requires, if any."""
    if layout.dated_by:
        df = df.withColumn(_DAY, truncate_to_day(layout.dated_by))
    return (
        df.withColumn(_MONTH, _format_day().substr(1, 7)) if layout.is_monthly else df
    )


def _split_dominant_months(
    df: DataFrame, max_rows: int, layout: TableLayout
) -> tuple[list[DataFrame], DataFrame]:
    """Split new rows into any dominant months, which need no shuffle, and the remaining rows.

    ``max_rows`` is an upper bound on the row count of ``df``.
    """
    if not (layout.is_monthly and max_rows):
        return [], df
    month = _format_day(layout.dated_by).substr(1, 7)
    num_writers = ceil(max_rows / ROWS_PER_WRITER)
    threshold = min(max_rows * DOMINANT_MONTH_SHARE, num_writers * MIN_FILE_ROWS)
    month_counts_df = df.groupBy(month.alias(_MONTH)).count()
    dominant_counts = dict(month_counts_df.filter(col("count") >= threshold).collect())
    if not dominant_counts:
        return [], df
    # Each task sorts its rows, so coalesce only as far as the minimum file size requires.
    num_writers = max(num_writers, min(dominant_counts.values()) // MIN_FILE_ROWS)
    is_dominant = month.isin(*dominant_counts)
    return [df.filter(is_dominant).coalesce(num_writers)], df.filter(~is_dominant)


def _format_day(time_col: str = _DAY) -> Column:
    return expr(f"nvl(string(date(`{time_col}`)), '{NULL_DATE_PARTITION}')")


def _collect_days(condition: Column) -> Column:
    return collect_set(when(condition, _format_day()))


def _is_on_days(time_col: str, days: Collection[str]) -> Column:
    conditions = [f"`{time_col}` IS NULL"] if NULL_DATE_PARTITION in days else []
    if date_literals := ", ".join(
        f"date'{day}'" for day in days if day != NULL_DATE_PARTITION
    ):
        conditions.append(f"date(`{time_col}`) IN ({date_literals})")
    return expr(" OR ".join(conditions) or "false")
