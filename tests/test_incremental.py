"""Tests for incremental loads, restores and file recalls against hand-computed results."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import upper

from ledgerloom.entities import (
    ACCOUNTS,
    CUSTOMERS,
    TRANSACTIONS,
    VALID_BALANCE,
    Entity,
    ValidationRule,
)
from ledgerloom.jobs.feeds import load_customer_batches
from ledgerloom.jobs.gold import DAILY_MOVEMENTS, refresh
from ledgerloom.jobs.orphans import enforce_integrity, orphan_table
from ledgerloom.jobs.recovery import recall_source_files
from ledgerloom.jobs.silver import (
    failed_table,
    merge_bronze_rows,
    refresh_silver,
    run_silver,
    sync_with_extract,
)
from ledgerloom.sources.extracts import CUSTOMER_FEED_SCHEMA
from tests.comparison import assert_same_rows, assert_table_rows
from tests.rows import (
    BRONZE_ACCOUNT_SCHEMA,
    BRONZE_CUSTOMER_SCHEMA,
    BRONZE_TRANSACTION_SCHEMA,
    CUSTOMER_HEADER,
    make_account,
    after_noon,
    make_customer,
    make_customer_change,
    make_transaction,
)

SCHEMAS = {
    "customers": BRONZE_CUSTOMER_SCHEMA,
    "accounts": BRONZE_ACCOUNT_SCHEMA,
    "transactions": BRONZE_TRANSACTION_SCHEMA,
}


@pytest.fixture
def load(lake, frame):
    """Return a helper that appends rows to an entity's bronze table and refreshes silver."""

    def append_and_refresh(entity: Entity, *rows):
        lake.bronze(entity.name).append(frame(SCHEMAS[entity.name], *rows))
        return refresh_silver(lake, entity)

    return append_and_refresh


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows output by its Parquet scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_correction_rewrites_month_partition_and_recomputes_affected_days(lake, load):
    base_rows = (
        make_transaction(f"t{n}", "a", "1", at=after_noon(days=n % 300))
        for n in range(900)
    )
    edge_cases = [
        make_transaction("nan", "a", "NaN", kind="Credit"),
        make_transaction("u", "a", "1", at=None),
    ]
    first_commit = load(TRANSACTIONS, *edge_cases, *base_rows)
    refresh(lake, DAILY_MOVEMENTS)

    correction = make_transaction("t0", "a", "2", at=after_noon(days=1), load=2)
    second_commit = load(
        TRANSACTIONS, make_transaction("nan", "a", "0", load=2), correction
    )
    (rewritten_path,) = set(first_commit.paths) - set(second_commit.paths)
    assert rewritten_path.endswith("=2025-03/") and len(second_commit.paths) == 11
    assert second_commit.changed_days == ["2025-03-01", "2025-03-02"]

    build_inputs = []

    def build_spy(df: DataFrame) -> DataFrame:
        build_inputs.append(df)
        return DAILY_MOVEMENTS.build(df)

    gold_commit = refresh(lake, replace(DAILY_MOVEMENTS, build=build_spy))
    assert (
        gold_commit.deleted_rows,
        gold_commit.inserted_rows,
        gold_commit.copied_rows,
    ) == (3, 2, 299)
    assert count_scanned_rows(build_inputs[-1]) == 3 * 31

    mart_df = lake.gold(DAILY_MOVEMENTS.name).read()
    silver_df = lake.silver("transactions").read()
    assert (
        mart_df.collect()
        == DAILY_MOVEMENTS.build(silver_df).orderBy("movement_date").collect()
    )
    assert silver_df.columns == TRANSACTIONS.bronze_schema.names


def test_merging_new_and_unchanged_rows_does_not_rewrite_files(lake, frame):
    existing_rows = [make_transaction(key, "a", "1") for key in "abc"]
    table = lake.silver("transactions")
    merge_bronze_rows(
        lake, TRANSACTIONS, frame(BRONZE_TRANSACTION_SCHEMA, *existing_rows)
    )
    original_files = set(table.read().inputFiles())
    batch_df = frame(
        BRONZE_TRANSACTION_SCHEMA,
        *existing_rows,
        make_transaction("d", "a", "1", load=2),
    )
    assert merge_bronze_rows(lake, TRANSACTIONS, batch_df).inserted_rows == 1
    assert original_files < set(table.read().inputFiles()) and table.read().count() == 4


def test_feed_is_replayed_after_restore_and_rebuild(lake, load, frame):
    load(CUSTOMERS, make_customer("ann", "ann@bank.example"))
    changes = (
        make_customer_change(n, None, f"{n}@bank.example", batch=n) for n in (1, 2)
    )
    table = lake.silver("customers")
    feed_df = frame(CUSTOMER_FEED_SCHEMA, *changes)

    def replay_feed() -> list[int]:
        batch_numbers = [
            commit.notes["batch_no"] for commit in load_customer_batches(table, feed_df)
        ]
        assert_table_rows(
            table, "email", ["ann@bank.example"], ["1@bank.example"], ["2@bank.example"]
        )
        return batch_numbers

    assert replay_feed() == [1, 2]
    table.restore(1)
    assert replay_feed() == [2]
    run_silver(lake, [CUSTOMERS])
    assert replay_feed() == [1, 2] and replay_feed() == []


def test_orphans_are_restored_when_parent_arrives_unless_voided(lake, load):
    def assert_state(entity: Entity, silver_keys: str, orphan_keys: str) -> None:
        assert_table_rows(
            lake.silver(entity.name), entity.key, *zip(silver_keys.split())
        )
        assert_table_rows(
            orphan_table(lake, entity), entity.key, *zip(orphan_keys.split())
        )

    load(CUSTOMERS, make_customer("ann", "ann@bank.example"))
    load(
        ACCOUNTS, make_account("early", "ann", "1"), make_account("unowned", "bo", "1")
    )
    account_ids = {
        "t1": "early",
        "t2": "late",
        "t3": "unowned",
        "t4": "late",
        "t5": "never",
    }
    load(
        TRANSACTIONS,
        *(
            make_transaction(key, account_id, "1")
            for key, account_id in account_ids.items()
        ),
    )
    assert enforce_integrity(lake) == [("accounts", 1, 1, 0), ("transactions", 1, 4, 0)]
    first_load_version = lake.silver("transactions").current().version

    load(ACCOUNTS, make_account("late", "ann", "1", load=2))
    load(TRANSACTIONS, make_transaction("t4", "late", "0", load=2))
    assert enforce_integrity(lake) == [("accounts", 2, 0, 0), ("transactions", 2, 0, 1)]
    assert_state(TRANSACTIONS, "t1 t2", "t3 t5")

    def restore_and_refresh() -> None:
        lake.silver("transactions").restore(first_load_version)
        refresh_silver(lake, TRANSACTIONS)

    for step in (
        lambda: load(CUSTOMERS, make_customer("bo", "bo@bank.example", load=3)),
        restore_and_refresh,
        lambda: run_silver(lake),
    ):
        step()
        enforce_integrity(lake)
        assert_state(ACCOUNTS, "early late unowned", "")
        assert_state(TRANSACTIONS, "t1 t2 t3", "t5")


def test_recall_restores_previous_records_and_keeps_file_excluded(lake, load, frame):
    good_rows = [make_transaction(key, "a", "1") for key in ("changed", "voided")]
    bad_amounts = {"changed": "5", "voided": "0", "added": "7"}
    load(
        TRANSACTIONS,
        *good_rows,
        *(
            make_transaction(key, "a", amount, load=2)
            for key, amount in bad_amounts.items()
        ),
    )
    refresh(lake, DAILY_MOVEMENTS)
    table = lake.silver("transactions")
    files_df = frame("source_file string", ["load-2.csv"])

    assert recall_source_files(lake, TRANSACTIONS, files_df).version == 1
    assert recall_source_files(lake, TRANSACTIONS, files_df) is None
    assert_table_rows(table, "transaction_id amount", ("changed", 1.0), ("voided", 1.0))
    assert_table_rows(
        lake.gold(DAILY_MOVEMENTS.name), "*", ("2025-03-01", "Debit", 2.0, 2)
    )
    assert lake.bronze("transactions").read().count() == 5

    table.restore(0)
    refresh_silver(lake, TRANSACTIONS)
    assert_same_rows(table.read().collect(), table.read(1).collect())
    run_silver(lake, [TRANSACTIONS])
    assert_same_rows(table.read().collect(), table.read(1).collect())


def test_full_extract_sync_applies_only_differences(lake, load, landing, deliver):
    load(
        CUSTOMERS,
        *(
            make_customer(key, "a@bank.example")
            for key in ("same", "edited", "gone", "bad")
        ),
    )
    assert sync_with_extract(lake, landing, CUSTOMERS) is None
    deliver("customers/all.csv", CUSTOMER_HEADER)
    assert sync_with_extract(lake, landing, CUSTOMERS) is None

    emails = {
        "same": " A@bank.example",
        "edited": "b@bank.example",
        "bad": "x",
        "new": "n@bank.x",
    }
    lines = (f"{key},Ann,Ash,{email},,2025-01-01" for key, email in emails.items())
    deliver("customers/all.csv", CUSTOMER_HEADER, *lines)
    commits = [sync_with_extract(lake, landing, CUSTOMERS) for _ in range(2)]
    counts = [
        (commit.inserted_rows, commit.updated_rows, commit.deleted_rows)
        for commit in commits
    ]
    assert counts == [(1, 1, 2), (0, 0, 0)] and commits[0].paths == commits[1].paths
    expected_files = {"same": "load-1.csv", "edited": "all.csv", "new": "all.csv"}
    assert_table_rows(
        lake.silver("customers"), "customer_id source_file", *expected_files.items()
    )


def test_entity_applies_custom_transform_and_reports_first_failed_rule(lake, load):
    entity = replace(
        ACCOUNTS,
        rules=(
            ValidationRule("is_savings", "code", lambda code: code == "S"),
            VALID_BALANCE,
        ),
        transform=lambda df: df.withColumn("code", upper("account_type").substr(1, 1)),
    )
    assert refresh_silver(lake, entity) is None
    cases = {"good": ("1", "savings"), "both": ("x", None), "second": ("-1", "S")}
    load(entity, *(make_account(key, "c", *values) for key, values in cases.items()))
    run_silver(lake, [entity], keep_failed=True)
    failures = [("both", "is_savings", 2), ("second", "negative_balance", 1)]
    assert_table_rows(
        failed_table(lake, entity), "account_id failed_rule broken_rules", *failures
    )

    load(
        entity,
        make_account("good", "c", "1", "Checking", load=2),
        make_account("new", "c", "2", load=2),
    )
    assert_table_rows(
        lake.silver("accounts"), "account_id current_balance code", ("new", 2.0, "S")
    )
