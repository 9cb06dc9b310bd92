"""Test versioned tables: each write commits one version, and a failed write commits nothing."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, current_timestamp, lit, raise_error, when

from ledgerloom.errors import (
    AmbiguousMergeError,
    ConcurrentCommitError,
    IntegrityError,
    MissingTableError,
    SchemaMismatchError,
    UnknownVersionError,
)
from ledgerloom.jobs import recovery
from ledgerloom.jobs.storage_check import overwrite_verified
from ledgerloom.operators.changes import MergeSpec, incoming, stored, assign_from_source
from ledgerloom.sources.history import Batch, Commit
from ledgerloom.sources.tables import VersionedTable
from tests.comparison import assert_same_rows

SCHEMA = "id string, name string, score int"
ROWS = [("a", "Ann", 1), ("b", "Bo", None), (None, "Nobody", 3)]


@pytest.fixture
def table(lake, frame) -> VersionedTable:
    people = lake.silver("people")
    people.overwrite(frame(SCHEMA, *ROWS))
    return people


def upsert() -> MergeSpec:
    return MergeSpec(
        ["id"],
        update=assign_from_source("name"),
        insert=assign_from_source("id", "name"),
    )


def counts(commit: Commit) -> tuple[int, int, int, int]:
    return (
        commit.updated_rows,
        commit.inserted_rows,
        commit.deleted_rows,
        commit.copied_rows,
    )


def assert_table_unchanged(table: VersionedTable) -> None:
    assert table.history.versions() == range(1)
    assert_same_rows(table.read().collect(), ROWS)


def test_reading_missing_table_or_version_raises(lake, table):
    with pytest.raises(MissingTableError):
        lake.silver("absent").read()
    for version in (-1, 1):
        with pytest.raises(UnknownVersionError, match=f"no version {version}"):
            table.read(version)


def test_time_travel_by_version_and_timestamp(table, frame):
    first_commit = table.current()
    second_commit = table.overwrite(frame(SCHEMA))
    one_microsecond = timedelta(microseconds=1)
    assert (
        table.read().isEmpty()
        and table.read_as_of(second_commit.committed_at).isEmpty()
    )
    assert_same_rows(table.read(0).collect(), ROWS)
    assert_same_rows(
        table.read_as_of(second_commit.committed_at - one_microsecond).collect(), ROWS
    )
    with pytest.raises(UnknownVersionError):
        table.read_as_of(first_commit.committed_at - one_microsecond)


def test_schema_mismatch_raises_unless_replace_schema_is_set(table, frame):
    mismatched_df = frame("id string, name string, score string", ("a", "Ann", "high"))
    for write in (table.overwrite, table.append):
        with pytest.raises(SchemaMismatchError, match="score"):
            write(mismatched_df)
    with pytest.raises(SchemaMismatchError, match="rank"):
        table.update(lit(True), {"rank": lit(1)})
    assert_table_unchanged(table)
    table.overwrite(mismatched_df, replace_schema=True)
    assert [dict(table.read(n).dtypes)["score"] for n in (0, 1)] == ["int", "string"]


def test_append_matches_columns_by_name_and_reuses_existing_files(table, frame):
    commit = table.append(frame("score int, id string, name string", (9, "z", "Zed")))
    assert counts(commit) == (0, 1, 0, 3)
    assert_same_rows(table.read().collect(), [*ROWS, ("z", "Zed", 9)])
    assert set(table.read(0).inputFiles()) < set(table.read().inputFiles())


def test_insert_new_skips_existing_keys(table, frame):
    source_df = frame(SCHEMA, ("a", "Again", 0), (None, "Again", 0), ("c", "Cy", 0))
    assert [table.insert_new(source_df, ["id"]).inserted_rows for _ in range(2)] == [
        1,
        0,
    ]


class TestRowChanges:
    def test_update_skips_rows_where_condition_is_null(self, table):
        commit = table.update(
            col("score") < 3, {"score": lit("7"), "name": col("score")}
        )
        assert counts(commit) == (1, 0, 0, 2)
        assert_same_rows(table.read().collect(), [("a", "1", 7), *ROWS[1:]])

    def test_noop_change_still_commits_new_version(self, table, frame):
        update_commit = table.update(col("id") == "z", {"score": lit(0)})
        merge_commit = table.merge(frame(SCHEMA), upsert())
        assert (update_commit.version, merge_commit.version) == (1, 2)
        assert counts(update_commit) == counts(merge_commit) == (0, 0, 0, 3)
        assert_same_rows(table.read().collect(), ROWS)

    def test_merge_sets_only_mapped_columns_and_does_not_match_null_keys(
        self, table, frame
    ):
        source = [("a", "Anna", 8), ("c", "Cy", 8), ("c", "Cy", 8), (None, "Nobody", 3)]
        assert counts(table.merge(frame(SCHEMA, *source), upsert())) == (1, 3, 0, 2)
        inserted = [("c", "Cy", None), ("c", "Cy", None), (None, "Nobody", None)]
        assert_same_rows(
            table.read().collect(), [("a", "Anna", 1), *ROWS[1:], *inserted]
        )

    def test_merge_applies_update_delete_and_insert_conditions(self, table, frame):
        spec = MergeSpec(
            ["id"],
            update={"score": incoming("score"), "was": stored("score")},
            insert=assign_from_source("id"),
            update_when=incoming("score") > stored("score"),
            delete_when=incoming("score") < 0,
            insert_when=incoming("score") > 0,
            nulls_match=True,
            adds_columns="was int",
        )
        changes = [("a", -1), ("b", 5), (None, 5), ("c", 5), ("d", -1), ("e", None)]
        commit = table.merge(frame("id string, score int", *changes), spec)
        assert counts(commit) == (1, 1, 1, 1)
        expected = [
            ("b", "Bo", None, None),
            (None, "Nobody", 5, 3),
            ("c", None, None, None),
        ]
        assert_same_rows(table.read().collect(), expected)

    def test_merge_rejects_multiple_source_rows_for_one_target_row(self, table, frame):
        with pytest.raises(AmbiguousMergeError, match="'id': 'a'"):
            table.merge(frame(SCHEMA, ("a", "One", 1), ("a", "Two", 2)), upsert())
        assert_table_unchanged(table)

    def test_merge_groups_can_expand_or_delete_groups(self, table, frame):
        rows = [("a", "One", 1), ("a", "Two", 2)]
        commit = table.merge_groups(
            frame("id string", ["a"], [None]), frame(SCHEMA, *rows)
        )
        assert counts(commit) == (0, 2, 2, 1)
        assert_same_rows(table.read().collect(), [*rows, ROWS[1]])


def test_merge_rewrites_only_folders_with_changed_rows(table, frame):
    table.append(frame(SCHEMA, ("c", "Cy", 5)))
    commit = table.merge(frame(SCHEMA, ("c", "Cyril", 5), ("a", "Ann", 9)), upsert())
    assert counts(commit) == (2, 0, 0, 2)
    assert set(table.read(0).inputFiles()) < set(table.read().inputFiles())
    before_df, after_df = table.read_unshared(1, 2)
    assert (before_df.collect(), after_df.collect()) == (
        [("c", "Cy", 5)],
        [("c", "Cyril", 5)],
    )


def test_failed_write_leaves_table_unchanged(table):
    failing_expr = when(col("id") == "b", raise_error("disk full")).otherwise("changed")
    with pytest.raises(SparkRuntimeException, match="disk full"):
        table.update(lit(True), {"name": failing_expr})
    assert_table_unchanged(table)


def test_read_back_mismatch_aborts_commit(table):
    nondeterministic_df = table.read().withColumn(
        "name", current_timestamp().cast("string")
    )
    with pytest.raises(IntegrityError):
        overwrite_verified(table, nondeterministic_df)
    assert_table_unchanged(table)


def test_concurrent_commit_rejects_slower_writer(table, frame):
    stale_writer = replace(
        table, audit=lambda *_: table.overwrite(frame(SCHEMA, ROWS[0]))
    )
    with pytest.raises(ConcurrentCommitError):
        stale_writer.overwrite(frame(SCHEMA, ROWS[1]))
    assert table.read().collect() == [ROWS[0]]


def test_batch_writes_are_idempotent(table, frame):
    batch_df = frame(SCHEMA, ("c", "Cy", 5))
    batches = [
        Batch("x", 0),
        Batch("x", 0),
        Batch("y", 0),
        Batch("x", 1),
        Batch("x", 0),
    ]
    versions = [
        replace(table, batch=batch).append(batch_df).version for batch in batches
    ]
    assert versions == [1, 1, 2, 3, 1]
    assert table.read().count() == len(ROWS) + 3


def test_restore_commits_new_version(table):
    table.update(col("id") == "a", {"name": lit("damaged")})
    table.restore(0)
    assert_same_rows(table.read().collect(), ROWS)
    assert recovery.diff_versions(table, 1, 2, "id", ["name"]).collect() == [
        ("a", "name", "updated", "damaged", "Ann")
    ]
    history_df = table.history.read().orderBy("version")
    assert history_df.select(
        "operation", "read_version", "notes.restored_version"
    ).collect() == [
        ("WRITE", None, None),
        ("UPDATE", 0, None),
        ("RESTORE", 1, 0),
    ]


def test_repair_reverts_corrupted_values_and_keeps_later_changes(table, frame):
    table.update(lit(True), {"name": lit("damaged")})
    comparison_rows = recovery.compare_with_version(table, 0, "id", "name").collect()
    assert_same_rows(
        comparison_rows, [(key, "damaged", name, True) for key, name, _ in ROWS]
    )
    table.merge(frame(SCHEMA, ("b", "Bodil", 0), ("c", "damaged", 0)), upsert())
    assert recovery.repair_column(table, 0, "id", "name", "damaged").updated_rows == 1
    flagged_df = recovery.with_change_flag(table, 2, "id", ["name"], "repaired").drop(
        "score"
    )
    unrecoverable_rows = [("c", "damaged", False), (None, "damaged", False)]
    assert_same_rows(
        flagged_df.collect(),
        [("a", "Ann", True), ("b", "Bodil", False), *unrecoverable_rows],
    )
