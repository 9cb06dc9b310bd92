"""Test streaming jobs with out-of-order input, restarts and injected failures."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.entities import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerloom.jobs.gold import CUSTOMER_360, DAILY_MOVEMENTS
from ledgerloom.jobs.silver import write_silver
from ledgerloom.queries.sql import build_sql_query
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.extracts import (
    ACCOUNT_FEED_SCHEMA,
    CUSTOMER_FEED_SCHEMA,
    Extracts,
)
from ledgerloom.sources.files import Location
from ledgerloom.sources.scratch import scratch_folder
from ledgerloom.streaming import arrivals, feeds, ledger, runner
from ledgerloom.streaming.inbox import StreamReplay, read_inbox, replay
from ledgerloom.streaming.ingest import stream_bronze
from tests.comparison import assert_matches_sql, assert_table_rows
from tests.rows import (
    BRONZE_ACCOUNT_SCHEMA,
    BRONZE_CUSTOMER_SCHEMA,
    BRONZE_TRANSACTION_SCHEMA,
    NOON,
    TRANSACTION_HEADER,
    make_account,
    make_account_change,
    make_customer,
    make_customer_change,
    make_transaction,
)


@pytest.fixture
def inbox(spark, frame, tmp_path_factory):
    """Return a factory that creates a file stream and a function to send rows to it."""

    def create_inbox(schema: str):
        folder = str(tmp_path_factory.mktemp("inbox"))

        def send(*rows) -> None:
            frame(schema, *rows).write.mode("append").parquet(folder)

        return read_inbox(spark, folder, schema), send

    return create_inbox


def test_partially_committed_batch_is_written_exactly_once_per_table(lake, inbox):
    stream, send = inbox("n int")

    def process_batch(lake, batch_df, fail=False):
        lake.bronze("first").append(batch_df)
        if fail:
            raise InterruptedError("lost between two commits")
        lake.bronze("second").append(batch_df)

    send([1], [1])
    with pytest.raises(StreamingQueryException, match="lost between two commits"):
        runner.start(
            lake, "copy", stream, partial(process_batch, fail=True)
        ).awaitTermination()
    send([2])
    runner.start(lake, "copy", stream, process_batch).awaitTermination()
    for name in ("first", "second"):
        assert_table_rows(lake.bronze(name), "n", [1], [1], [2])


def test_backlog_is_processed_in_bounded_batches(spark, lake, tmp_path):
    folder = str(tmp_path / "backlog")
    spark.range(0, 30, 1, 3).write.parquet(folder)
    stream = read_inbox(spark, folder, "id bigint", batch_bytes=1)

    def append_batch(lake, batch_df):
        lake.bronze("ids").append(batch_df)

    runner.start(lake, "backlog", stream, append_batch).awaitTermination()
    latest_commit = lake.bronze("ids").current()
    assert (latest_commit.version, latest_commit.output_rows) == (2, 30)


def test_batch_cleans_up_only_its_own_scratch_folders(spark, lake, inbox):
    stream, send = inbox("n int")
    folders = [scratch_folder(spark)]

    def process_batch(_lake, _batch_df):
        folders.extend(run_in_parallel(spark, [partial(scratch_folder, spark)] * 2))

    send([1])
    runner.start(lake, "scratch", stream, process_batch).awaitTermination()
    assert [Location(spark, folder).exists() for folder in folders] == [
        True,
        False,
        False,
    ]


def test_restart_ingests_only_new_files(lake, landing, deliver):
    table = lake.bronze("transactions")
    for name in ("1.csv", "2.csv"):
        deliver(f"transactions/{name}", TRANSACTION_HEADER, "t,a,1")
        stream_bronze(lake, landing, TRANSACTIONS).awaitTermination()
    version = table.current().version
    stream_bronze(lake, landing, TRANSACTIONS).awaitTermination()
    assert table.current().version == version
    assert_table_rows(
        table, "transaction_id source_file", ("t", "1.csv"), ("t", "2.csv")
    )


def test_voided_transaction_is_retracted_from_mart_and_not_restored_by_stale_record(
    lake, inbox
):
    stream, send = inbox(BRONZE_TRANSACTION_SCHEMA)
    # Each record is (transaction ID, amount, load number).
    batches = [
        [("x", "NaN", 2), ("y", "9", 1), (None, "1", 1)],
        [("x", "0", 3), ("z", "5", 1)],
        [("x", "7", 1), ("y", "10", 1), ("z", "x", 1)],
    ]
    type_by_id = {"x": "Debit", "y": "Debit", "z": "Credit", None: "Debit"}
    for batch in batches:
        send(
            *(
                make_transaction(key, "a", amount, type_by_id[key], load=load)
                for key, amount, load in batch
            )
        )
        ledger.stream_transactions(lake, stream, [DAILY_MOVEMENTS]).awaitTermination()
    # Duplicates within a load are compared as raw strings, so "9" is greater than "10".
    assert_table_rows(
        lake.silver("transactions"), "transaction_id amount", ("y", 9.0), (None, 1.0)
    )
    assert_table_rows(lake.quarantine("invalid_transactions"), "amount", ["0"], ["x"])
    assert_table_rows(
        lake.gold(DAILY_MOVEMENTS.name), "*", ("2025-03-01", "Debit", 10.0, 1)
    )


def test_customer_changes_are_applied_in_sequence_order(lake, frame, inbox):
    write_silver(
        lake,
        CUSTOMERS,
        frame(BRONZE_CUSTOMER_SCHEMA, make_customer("old", "old@bank.example")),
    )
    stream, send = inbox(CUSTOMER_FEED_SCHEMA)
    for change_id in (2, 3, 1):
        email = f"{change_id}@bank.example"
        name = f"Name {change_id}"
        send(
            make_customer_change(change_id, "old", email, last=name),
            make_customer_change(change_id + 10, "new", email, last=name),
            make_customer_change(99, None, "nobody@bank.example"),
        )
        feeds.stream_customer_feed(lake, stream).awaitTermination()
    assert_table_rows(
        lake.silver("customers"),
        "customer_id email last_name last_change_id",
        ("old", "3@bank.example", "Ash", 3),
        ("new", "3@bank.example", "Name 1", 13),
    )
    assert_table_rows(lake.quarantine("customer_changes"), "change_id", [99])


def test_balances_are_attributed_to_latest_account_owner(lake, frame, inbox):
    customers = (make_customer(key, f"{key}@bank.example") for key in ("ann", "bo"))
    write_silver(lake, CUSTOMERS, frame(BRONZE_CUSTOMER_SCHEMA, *customers))
    write_silver(
        lake, ACCOUNTS, frame(BRONZE_ACCOUNT_SCHEMA, make_account("kept", "bo", "1"))
    )
    stream, send = inbox(ACCOUNT_FEED_SCHEMA)
    batches = [
        [
            make_account_change(2, "D", "gone"),
            make_account_change(3, "I", "moved", "ann", "NaN"),
        ],
        [
            make_account_change(1, "I", "gone", "ann", "7"),
            make_account_change(4, "U", "moved", "bo", "5"),
        ],
    ]
    for batch in batches:
        send(*batch)
        feeds.stream_account_feed(lake, stream).awaitTermination()
    columns = "customer_id total_balance number_of_accounts"
    assert_table_rows(
        lake.gold(CUSTOMER_360.name), columns, ("ann", 0.0, 0), ("bo", 6.0, 2)
    )


def test_arrival_join_matches_accounts_up_to_exactly_one_week_late(lake, inbox):
    accounts, send_accounts = inbox(BRONZE_ACCOUNT_SCHEMA)
    transactions, send_transactions = inbox(BRONZE_TRANSACTION_SCHEMA)
    matched = lake.silver(arrivals.MATCHED_TRANSACTIONS)
    unmatched = lake.quarantine(arrivals.UNMATCHED_TRANSACTIONS)

    send_accounts(
        make_account("ancient", "c", "1", load=-900),
        make_account("late", "c", "1", load=8.001),
    )
    send_transactions(
        make_transaction("t1", "in-time", "1"),
        make_transaction("t2", "late", "1", load=9),
    )
    arrivals.stream_arrival_join(lake, accounts, transactions).awaitTermination()
    assert_table_rows(matched, "transaction_id status", ("t2", "known"))

    send_accounts(make_account("in-time", "c", "1", load=8))
    send_transactions(
        make_transaction("t2", "late", "1"), make_transaction("t3", "ancient", "1")
    )
    arrivals.stream_arrival_join(lake, accounts, transactions).awaitTermination()
    assert_table_rows(
        matched, "transaction_id status", ("t1", "waited"), ("t3", "known")
    )
    assert_table_rows(unmatched, "transaction_id account_arrived_at", ("t2", None))


def test_arrival_join_matches_sql_when_both_streams_are_out_of_order(
    spark, lake, extracts
):
    streams = (
        StreamReplay(Extracts(spark, extracts).bronze(entity))
        for entity in (ACCOUNTS, TRANSACTIONS)
    )
    replay(partial(arrivals.stream_arrival_join, lake), *streams)
    expected = build_sql_query("stream_account_arrival_join")
    assert_matches_sql(arrivals.read_arrival_statuses(lake), expected, extracts)


@pytest.mark.parametrize(
    "failing", [arrivals.MATCHED_TRANSACTIONS, arrivals.UNMATCHED_TRANSACTIONS]
)
def test_commit_failure_during_quarantine_release_does_not_lose_match(
    lake, inbox, monkeypatch, failing
):
    accounts, send_accounts = inbox(BRONZE_ACCOUNT_SCHEMA)
    transactions, send_transactions = inbox(BRONZE_TRANSACTION_SCHEMA)
    send_transactions(make_transaction("t", "a", "1"))
    arrivals.stream_arrival_join(lake, accounts, transactions).awaitTermination()
    send_accounts(make_account("a", "c", "1", load=2))
    original_publish = Location.publish

    def publish_or_fail(folder, name, text):
        if folder.path.endswith(f"/{failing}/history"):
            raise OSError("storage unreachable")
        original_publish(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "publish", publish_or_fail)
        arrivals.stream_arrival_join(lake, accounts, transactions).awaitTermination()
    arrivals.stream_arrival_join(lake, accounts, transactions).awaitTermination()
    assert [row.status for row in arrivals.read_arrival_statuses(lake).collect()] == [
        "waited"
    ]


def test_only_on_time_correction_clears_alert(lake, inbox):
    stream, send = inbox(BRONZE_TRANSACTION_SCHEMA)
    alerts = lake.gold(ledger.DEBIT_ALERTS.name)
    send(*(make_transaction(f"{key}{n}", key, "2") for key in "ab" for n in range(3)))
    ledger.stream_debit_alerts(lake, stream).awaitTermination()
    assert_table_rows(alerts, "account_id", ["a"], ["b"])

    send(
        make_transaction("a0", "a", "0", load=3),
        make_transaction("b0", "b", "0", load=3.001),
    )
    ledger.stream_debit_alerts(lake, stream).awaitTermination()
    assert_table_rows(alerts, "account_id hour_start debit_count", ("b", NOON, 3))
    assert_table_rows(
        lake.quarantine(ledger.LATE_TRANSACTIONS), "transaction_id", ["b0"]
    )
