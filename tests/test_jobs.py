"""Tests for the data lake batch jobs against hand-computed results."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.entities import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerloom.errors import IntegrityError, MissingTableError
from ledgerloom.jobs import feeds, star
from ledgerloom.jobs.gold import (
    CUSTOMER_360,
    DAILY_MOVEMENTS,
    refresh,
    run_gold,
    find_stale_sources,
)
from ledgerloom.jobs.load import run_load
from ledgerloom.jobs.orphans import enforce_integrity
from ledgerloom.jobs.quality import quarantine_rejections
from ledgerloom.jobs.silver import merge_landed_files, refresh_silver, run_silver
from ledgerloom.plans import dimensions, ledger
from ledgerloom.plans.silver import build_silver_table
from ledgerloom.sources.extracts import ACCOUNT_FEED_SCHEMA, CUSTOMER_FEED_SCHEMA
from ledgerloom.sources.lake import Lake
from tests.comparison import assert_same_rows, assert_table_rows
from tests.rows import (
    ACCOUNT_HEADER,
    BRONZE_ACCOUNT_SCHEMA,
    BRONZE_CUSTOMER_SCHEMA,
    BRONZE_TRANSACTION_SCHEMA,
    CUSTOMER_HEADER,
    TRANSACTION_HEADER,
    make_account,
    make_account_change,
    make_customer,
    make_customer_change,
    make_transaction,
)

HOLDINGS_COLUMNS = "customer_id total_balance number_of_accounts"


@pytest.fixture
def loaded(lake, frame) -> Lake:
    """Return a lake with three small bronze tables."""
    customers = [
        make_customer("ann", " Ann@Bank.example "),
        make_customer("bo", "bo@bank.example"),
        make_customer("cy", "cy@bank.example"),
        make_customer("cy", "void", load=2),
    ]
    accounts = [
        make_account("a1", "ann", "1"),
        make_account("a1", "ann", "10", load=2),
        make_account("a2", "ann", "0"),
        make_account("a3", "cy", "5"),
        make_account("a4", "bo", "-5"),
    ]
    transactions = [
        make_transaction("t1", "a1", "2"),
        make_transaction("t2", "a3", "3"),
        make_transaction("t3", None, "4", kind="Credit"),
        make_transaction("t4", "a1", "n/a"),
    ]
    lake.bronze("customers").overwrite(frame(BRONZE_CUSTOMER_SCHEMA, *customers))
    lake.bronze("accounts").overwrite(frame(BRONZE_ACCOUNT_SCHEMA, *accounts))
    lake.bronze("transactions").overwrite(
        frame(BRONZE_TRANSACTION_SCHEMA, *transactions)
    )
    return lake


@pytest.fixture
def cleaned(loaded) -> Lake:
    run_silver(loaded)
    return loaded


def test_every_bronze_row_is_either_in_silver_or_rejected(loaded):
    assert run_silver(loaded) == [
        ("customers", "written", 4, 1, 1, 2),
        ("accounts", "written", 5, 1, 1, 3),
        ("transactions", "written", 4, 0, 1, 3),
    ]
    assert quarantine_rejections(loaded) == {
        ("customers", "duplicate"): 1,
        ("customers", "no_at_sign"): 1,
        ("accounts", "duplicate"): 1,
        ("accounts", "negative_balance"): 1,
        ("transactions", "unreadable_number"): 1,
    }
    assert_table_rows(
        loaded.silver("customers"), "email", ["ann@bank.example"], ["bo@bank.example"]
    )


def test_gold_writes_nothing_until_all_silver_tables_exist(loaded):
    run_silver(loaded, [CUSTOMERS, ACCOUNTS])
    with pytest.raises(MissingTableError, match="transactions"):
        run_gold(loaded)
    assert not loaded.gold(CUSTOMER_360.name).exists()

    run_silver(loaded, [ACCOUNTS, TRANSACTIONS])
    assert run_gold(loaded)[CUSTOMER_360.name].notes == {"customers": 0, "accounts": 1}
    assert_table_rows(
        loaded.gold(CUSTOMER_360.name),
        HOLDINGS_COLUMNS,
        ("ann", 10.0, 2),
        ("bo", 0.0, 0),
    )
    daily_rows = loaded.gold(DAILY_MOVEMENTS.name).read().collect()
    assert daily_rows == [
        ("2025-03-01", "Credit", 4.0, 1),
        ("2025-03-01", "Debit", 5.0, 2),
    ]


def test_resumed_load_skips_completed_tables(lake, landing, deliver):
    deliver("customers.csv", CUSTOMER_HEADER, "c,,,c@bank.example")
    deliver("accounts.csv", ACCOUNT_HEADER, "a,c,,7", "a,c,,7")
    deliver("transactions.csv", TRANSACTION_HEADER, "t,a,1")
    tables = (
        lake.bronze("accounts"),
        lake.silver("accounts"),
        lake.gold(CUSTOMER_360.name),
    )

    run_load(lake, landing, 1, through="bronze")
    assert not lake.silver("accounts").exists()
    row_counts = run_load(lake, landing, 1)
    assert (row_counts["bronze/accounts"], row_counts["silver/accounts"]) == (2, 1)
    assert [table.current().version for table in tables] == [0, 0, 0]
    assert run_load(lake, landing, 2) == row_counts
    assert [table.current().version for table in tables] == [1, 1, 1]


def test_incremental_silver_refresh_matches_full_rebuild(cleaned, frame):
    bronze_table = cleaned.bronze("accounts")
    silver_table = cleaned.silver("accounts")
    assert refresh_silver(cleaned, ACCOUNTS) is None
    for load_number, balances in (
        (3, {"a1": "void", "a4": "4", None: "1"}),
        (4, {"a2": "2", None: "3"}),
    ):
        rows = (
            make_account(key, "bo", balance, load=load_number)
            for key, balance in balances.items()
        )
        bronze_table.append(frame(BRONZE_ACCOUNT_SCHEMA, *rows))
        assert refresh_silver(cleaned, ACCOUNTS).operation == "MERGE"
    rebuilt_rows = build_silver_table(bronze_table.read(), ACCOUNTS).collect()
    assert_same_rows(silver_table.read().collect(), rebuilt_rows)

    silver_table.restore(0)
    assert refresh_silver(cleaned, ACCOUNTS).operation == "MERGE"
    assert_same_rows(silver_table.read().collect(), rebuilt_rows)
    bronze_table.restore(0)
    assert refresh_silver(cleaned, ACCOUNTS).operation == "WRITE"
    assert_same_rows(silver_table.read().collect(), silver_table.read(0).collect())


def test_orphan_removal_cascades_from_missing_customer_to_transactions(cleaned):
    assert enforce_integrity(cleaned) == [
        ("accounts", 2, 1, 0),
        ("transactions", 1, 2, 0),
    ]
    assert enforce_integrity(cleaned) == [
        ("accounts", 2, 0, 0),
        ("transactions", 1, 0, 0),
    ]
    assert_table_rows(
        cleaned.quarantine("orphan_transactions"), "transaction_id", ["t2"], ["t3"]
    )


def test_feed_resumes_from_first_uncommitted_batch(cleaned, frame):
    changes = (
        make_customer_change(n, None, f"{n}@bank.example", batch=n * 10)
        for n in (1, 2, 3)
    )
    table = cleaned.silver("customers")
    feed_df = frame(CUSTOMER_FEED_SCHEMA, *changes)

    def fail_on_second_batch(commit, _written_df):
        if commit.version == 2:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        feeds.load_customer_batches(replace(table, audit=fail_on_second_batch), feed_df)
    assert table.read().count() == 3
    commits = feeds.load_customer_batches(table, feed_df)
    assert [(commit.version, commit.notes["batch_no"]) for commit in commits] == [
        (2, 20),
        (3, 30),
    ]
    assert feeds.load_customer_batches(table, feed_df) == []
    assert table.read().count() == 5


def test_invalid_change_does_not_supersede_valid_change(cleaned, frame):
    feed_df = frame(
        CUSTOMER_FEED_SCHEMA,
        make_customer_change(1, "ann", " NEW@bank.example"),
        make_customer_change(2, "ann", "broken"),
        make_customer_change(3, None, "nobody@bank.example"),
        make_customer_change(4, "dee", "dee@bank.example"),
    )
    merge_commit = feeds.load_validated_customer_feed(cleaned, feed_df)
    feeds.load_validated_customer_feed(cleaned, feed_df)
    assert_table_rows(
        cleaned.silver("customers"),
        "email first_name last_name",
        ("new@bank.example", "Bea", "Ash"),
        ("bo@bank.example", "Ann", "Ash"),
        ("dee@bank.example", "Bea", "Birch"),
    )
    quarantine_table = cleaned.quarantine(feeds.CUSTOMER_CHANGES)
    assert_table_rows(
        quarantine_table, "change_id reason", (2, "no_at_sign"), (3, "missing_key")
    )
    spot_check_df = feeds.spot_check(cleaned.silver("customers"), merge_commit, feed_df)
    assert dict(spot_check_df.select("outcome", "customer_id").collect()) == {
        "updated": "ann",
        "inserted": "dee",
    }


def test_account_changes_report_row_counts_and_are_idempotent(cleaned, frame):
    feed_df = frame(
        ACCOUNT_FEED_SCHEMA,
        make_account_change(1, "U", "a1", "bo", "20"),
        make_account_change(2, "D", "a2"),
        make_account_change(3, "U", "a3", "cy", "-1"),
        make_account_change(4, "U", "a5", "bo", "1"),
        make_account_change(5, "X", "a5"),
    )
    commits = [feeds.apply_account_changes(cleaned, feed_df) for _ in range(2)]
    counts = [
        (commit.inserted_rows, commit.updated_rows, commit.deleted_rows)
        for commit in commits
    ]
    assert counts == [(1, 1, 2), (0, 0, 0)]
    assert_table_rows(
        cleaned.silver("accounts"), "account_id last_change_id", ("a1", 1), ("a5", 4)
    )
    assert_table_rows(
        cleaned.quarantine(feeds.ACCOUNT_CHANGES), "change_id reason", (5, "unknown_op")
    )


def test_redelivered_files_upsert_rows_without_deleting(cleaned, landing, deliver):
    deliver(
        "transactions/1.csv",
        TRANSACTION_HEADER,
        "t1,a1,8",
        "t2,a3,0",
        "t9,a1,9",
        ",a1,9",
    )
    commits = [merge_landed_files(cleaned, landing, TRANSACTIONS) for _ in range(2)]
    assert [(commit.inserted_rows, commit.updated_rows) for commit in commits] == [
        (1, 1),
        (0, 0),
    ]
    amounts = {"t1": 8.0, "t2": 3.0, "t3": 4.0, "t9": 9.0}
    assert_table_rows(
        cleaned.silver("transactions"), "transaction_id amount", *amounts.items()
    )
    quarantine_table = cleaned.quarantine("landed_transactions")
    assert_table_rows(
        quarantine_table, "reason", ["missing_key"], ["non_positive_amount"]
    )


def test_mart_is_refreshed_only_when_silver_has_changed(cleaned):
    refresh(cleaned, CUSTOMER_360)
    assert refresh(cleaned, CUSTOMER_360) is None
    cleaned.silver("accounts").update(
        col("account_id") == "a1", {"customer_id": lit("bo")}
    )
    assert find_stale_sources(cleaned, CUSTOMER_360) == {"accounts": (0, 1)}
    assert refresh(cleaned, CUSTOMER_360).version == 1
    assert_table_rows(
        cleaned.gold(CUSTOMER_360.name),
        HOLDINGS_COLUMNS,
        ("ann", 0.0, 1),
        ("bo", 10.0, 1),
    )


def test_mart_refreshes_incrementally_until_silver_schema_evolves(cleaned, frame):
    refresh(cleaned, CUSTOMER_360)
    feed_dfs = [
        frame(CUSTOMER_FEED_SCHEMA, make_customer_change(1, key, "x@bank.example"))
        for key in "de"
    ]
    feeds.load_customer_feed(cleaned.silver("customers"), feed_dfs[0])
    merge_commit = refresh(cleaned, CUSTOMER_360)
    assert (
        merge_commit.operation,
        merge_commit.inserted_rows,
        merge_commit.copied_rows,
    ) == ("MERGE", 1, 2)
    feeds.apply_customer_changes(cleaned, feed_dfs[1])
    rebuild_commit = refresh(cleaned, CUSTOMER_360)
    assert (rebuild_commit.operation, rebuild_commit.output_rows) == ("WRITE", 4)


def test_facts_with_dangling_foreign_key_are_not_published(cleaned, monkeypatch):
    original_calendar = dimensions.calendar
    monkeypatch.setattr(
        dimensions, "calendar", lambda facts_df: original_calendar(facts_df).limit(0)
    )
    customers_df = cleaned.silver("customers").read()
    accounts_df = cleaned.silver("accounts").read()
    postings_df = ledger.to_postings(cleaned.silver("transactions").read())
    with pytest.raises(IntegrityError, match="date_key 20250301"):
        star.run_star(cleaned, customers_df, accounts_df, postings_df)
    assert not cleaned.gold(star.FACTS).exists()
