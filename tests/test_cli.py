"""End-to-end tests for the CLI commands."""

from pathlib import Path

import pytest

from ledgerloom.cli import main
from ledgerloom.jobs.gold import CUSTOMER_360, DAILY_MOVEMENTS
from ledgerloom.jobs.reports import GOLD_TABLES
from ledgerloom.jobs.scoring import FRAUD_SCORES, RISK_SCORES
from ledgerloom.queries.catalog import discover_queries
from ledgerloom.sources.extracts import ACCOUNT_FEED_SCHEMA, CUSTOMER_FEED_SCHEMA
from ledgerloom.sources.lake import Lake
from tests.comparison import assert_same_rows, assert_table_rows
from tests.rows import (
    BRONZE_ACCOUNT_SCHEMA,
    BRONZE_TRANSACTION_SCHEMA,
    TRANSACTION_HEADER,
    make_account,
    make_account_change,
    make_customer_change,
    make_transaction,
)
from tests.small_bank import write_small_bank


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command, asserts success and returns its stdout."""

    def run_command(*args: object) -> str:
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def stocked(run, lake, landing):
    write_small_bank(landing, 12)
    assert "gold/gold_customer_360: 12 rows" in run("load", lake.root, landing, 1)
    return lake


def test_pipeline_steps_from_landing_zone_to_audit_report(run, lake, landing, tmp_path):
    assert "has 2 rows" in run("check", lake.root)
    write_small_bank(landing, 12)
    assert "timestamp" in run("inspect", landing, "--rows", 500)
    assert "accepted_rows=12, quarantined_rows=0" in run("validate", lake.root, landing)
    assert "row_count=12" in run("bronze", lake.root, landing, "--infer")
    assert "customers: nothing new" in run("bronze", lake.root, landing, "--append")
    assert "removed_rows=0" in run("silver", lake.root, "--rejections", "--integrity")
    assert "accounts: up to date" in run("silver", lake.root, "--refresh")
    assert "has 12 rows" in run("gold", lake.root)
    assert "gold_customer_360: up to date" in run("gold", lake.root, "--refresh")
    assert "daily_total_amount" in run("audit", lake.root)
    assert f"has {lake.silver('transactions').current().output_rows} rows" in run(
        "star", lake.root
    )
    assert "credit_total" in run("export", lake.root, "postings", tmp_path / "postings")
    assert "@bank.example" in run(
        "export", lake.root, "customers", tmp_path / "customers"
    )


def test_bad_update_can_be_inspected_and_reverted(run, stocked):
    table = stocked.silver("customers")
    assert "12 updated" in run(
        "update", table.path, "--where", "true", "--set", "email='oops'"
    )
    assert "oops" in run("show", table.path)
    assert "oops" not in run("show", table.path, "--version", 0)
    assert "oops" in run("diff", table.path, 0, 1, "--key", "customer_id")
    assert "12 updated" in run(
        "repair", table.path, 0, "email", "oops", "--key", "customer_id"
    )
    assert_same_rows(table.read().collect(), table.read(0).collect())
    run("restore", table.path, 1)
    assert "RESTORE" in run("history", table.path)
    assert "oops" in run("show", table.path, "--profile")


@pytest.fixture
def inboxes(frame, tmp_path) -> dict[str, Path]:
    """Create input directories with a new customer, their new account and three debits on it."""
    inputs = {
        "customers": frame(
            CUSTOMER_FEED_SCHEMA, make_customer_change(1, "new", "new@bank.example")
        ),
        "accounts": frame(
            ACCOUNT_FEED_SCHEMA, make_account_change(1, "I", "a", "new", "5")
        ),
        "openings": frame(BRONZE_ACCOUNT_SCHEMA, make_account("a", "new", "5")),
        "ledger": frame(
            BRONZE_TRANSACTION_SCHEMA,
            *(make_transaction(key, "a", "5") for key in "xyz"),
        ),
    }
    for name, df in inputs.items():
        df.write.parquet(str(tmp_path / name))
    return {name: tmp_path / name for name in inputs}


def test_merges_change_feeds_and_files(run, stocked, landing, deliver, inboxes):
    assert "1 inserted" in run("merge-customers", stocked.root, inboxes["customers"])
    for mode in ("validated", "batches"):
        output = run(
            "merge-customers", stocked.root, inboxes["customers"], "--mode", mode
        )
        assert "1 updated" in output
    assert "1 inserted" in run("merge-accounts", stocked.root, inboxes["accounts"])
    deliver("transactions/late.csv", TRANSACTION_HEADER, "t,a,5")
    assert "1 inserted, 0 updated" in run(
        "merge-files", stocked.root, landing, "transactions"
    )


def test_unchanged_sync_is_noop_and_recall_rolls_back_file(run, stocked, landing):
    assert "0 inserted, 0 updated, 0 deleted" in run(
        "sync", stocked.root, landing, "customers"
    )
    assert "has 0 rows" in run("recall", stocked.root, "transactions", "all.csv")
    assert stocked.gold(DAILY_MOVEMENTS.name).read().isEmpty()


def test_refresh_skips_tables_missing_from_bronze(run, lake, frame):
    lake.bronze("accounts").overwrite(
        frame(BRONZE_ACCOUNT_SCHEMA, make_account("a", "c", "1"))
    )
    output = run("silver", lake.root, "--refresh", "--strict", "--rejections")
    assert "customers: skipped" in output and "accounts: version 0" in output


def test_streams_process_available_input_and_stop(
    run, stocked, landing, inboxes, tmp_path
):
    run("stream-customers", stocked.root, inboxes["customers"])
    run("stream-accounts", stocked.root, inboxes["accounts"])
    new_customer = (
        stocked.gold(CUSTOMER_360.name).read().filter("customer_id = 'new'").first()
    )
    assert new_customer.total_balance == 5

    stream_lake = Lake(stocked.spark, str(tmp_path / "live"))
    run("stream-bronze", stream_lake.root, landing, "customers")
    assert stream_lake.bronze("customers").read().count() == 12
    run("stream-ledger", stream_lake.root, inboxes["ledger"], "--batch-bytes", 10**6)
    assert_table_rows(
        stream_lake.gold(DAILY_MOVEMENTS.name), "*", ("2025-03-01", "Debit", 15.0, 3)
    )
    run("stream-alerts", stream_lake.root, inboxes["ledger"])
    assert_table_rows(
        stream_lake.gold("hourly_debit_alerts"), "account_id debit_count", ("a", 3)
    )
    run("stream-arrivals", stream_lake.root, inboxes["ledger"], inboxes["openings"])
    assert_table_rows(
        stream_lake.silver("matched_transactions"),
        "transaction_id",
        ["x"],
        ["y"],
        ["z"],
    )


def test_every_report_can_be_stored_in_gold(run, stocked):
    run("gold", stocked.root, "--tables", *GOLD_TABLES)
    for name in GOLD_TABLES:
        assert (
            stocked.gold(name).read().count()
            == stocked.gold(name).current().output_rows
        )


def test_score_trains_model_on_labels_and_writes_scores(run, stocked, tmp_path):
    transactions_df = stocked.silver("transactions").read()
    labels_path = tmp_path / "labels"
    transactions_df.selectExpr(
        "transaction_id",
        "amount > 2500 AS is_fraud",
        "date(transaction_date) AS reviewed_on",
    ).write.parquet(str(labels_path))
    holdout_args = ("--test-from", "2025-10-01")
    output = run(
        "score", stocked.root, "fraud", labels_path, tmp_path / "model", *holdout_args
    )
    assert float(output.split()[-1]) > 0.9
    assert stocked.gold(FRAUD_SCORES).read().count() == transactions_df.count()

    stocked.gold(CUSTOMER_360.name).read().selectExpr(
        "customer_id",
        "number_of_accounts > 1 AS is_high_risk",
        "created_at AS reviewed_on",
    ).write.parquet(str(tmp_path / "verdicts"))
    run(
        "score",
        stocked.root,
        "risk",
        tmp_path / "verdicts",
        tmp_path / "risk-model",
        *holdout_args,
    )
    assert stocked.gold(RISK_SCORES).read().count() == 12


def test_named_query_does_not_modify_source_lake(run, stocked):
    assert "written" in run("query", "silver_run", stocked.root)
    assert stocked.silver("customers").current().version == 0


def test_every_named_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name for name in discover_queries() if f"| `{name}` |" not in query_docs
    ] == []


def test_named_query_writes_parquet_output(spark, run, extracts, tmp_path):
    run("query", "audit_top_customers", extracts, "--output", tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 5


@pytest.mark.parametrize("command", ["gold", "show", "history"])
def test_missing_table_logs_error_and_exits_nonzero(lake, caplog, command):
    assert main([command, lake.root]) == 1
    assert "there is no table at" in caplog.text
