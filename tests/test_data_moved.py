"""Test the shuffle volume of the ledger jobs. All rows are synthetic."""

import json
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    make_dt_interval,
    pmod,
    sha2,
    xxhash64,
)

from ledgerloom.entities import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerloom.functions.times import time_literal
from ledgerloom.jobs.gold import DAILY_MOVEMENTS, refresh
from ledgerloom.jobs.orphans import enforce_integrity
from ledgerloom.jobs.silver import merge_newer_rows, write_silver
from ledgerloom.operators import sieves
from ledgerloom.operators.changes import MergeSpec, assign_from_source
from ledgerloom.queries.incremental import delivery_recall
from ledgerloom.streaming import arrivals, ledger
from ledgerloom.streaming.inbox import StreamReplay, replay
from tests.comparison import assert_same_rows, assert_table_rows
from tests.rows import (
    BRONZE_ACCOUNT_SCHEMA,
    BRONZE_CUSTOMER_SCHEMA,
    BRONZE_TRANSACTION_SCHEMA,
    NOON,
    make_account,
    make_customer,
    make_lineage,
    make_transaction,
)

ROWS = 2400
# IDs have 512 random characters, so one shuffle of ``ROWS`` rows writes about this many bytes.
SINGLE_SHUFFLE_BYTES = ROWS * 512


@pytest.fixture
def debits(spark):
    """Provide a factory that builds bronze debits for an ID range, over ``days`` from ``NOON``."""

    def build(
        id_range: range, amount="1", load=1, days=360, account_id="a"
    ) -> DataFrame:
        id_parts = (sha2(concat_ws("/", "id", lit(part)), 512) for part in range(4))
        ingested_at, source_file = make_lineage(load)
        return spark.range(id_range.start, id_range.stop, id_range.step, 2).select(
            concat(*id_parts).alias("transaction_id"),
            lit(account_id).alias("account_id"),
            lit(amount).alias("amount"),
            lit("Debit").alias("transaction_type"),
            (time_literal(NOON) + make_dt_interval(col("id") % days)).alias(
                "transaction_date"
            ),
            time_literal(ingested_at).alias("ingestion_timestamp"),
            lit(source_file).alias("source_file"),
        )

    return build


@pytest.fixture
def task_metrics(spark, configure, tmp_path_factory):
    """Provide a function that runs a job with auto-broadcast off and returns its task metrics."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")

    def measure(job) -> list[dict]:
        log_dir = tmp_path_factory.mktemp("events")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            job()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "job").read_text().splitlines())
        tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
        assert tasks
        return tasks

    return measure


@pytest.fixture
def shuffles(task_metrics):
    """Provide a function that runs a job with auto-broadcast off and measures its shuffle writes.

    The result is in units of ``SINGLE_SHUFFLE_BYTES``.
    """

    def measure(job) -> float:
        tasks = task_metrics(job)
        bytes_written = sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
        )
        return bytes_written / SINGLE_SHUFFLE_BYTES

    return measure


def test_load_and_integrity_check_shuffle_only_changed_rows(
    lake, frame, debits, shuffles
):
    write_silver(
        lake,
        CUSTOMERS,
        frame(BRONZE_CUSTOMER_SCHEMA, make_customer("ann", "ann@bank.example")),
    )
    write_silver(
        lake, ACCOUNTS, frame(BRONZE_ACCOUNT_SCHEMA, make_account("a", "ann", "1"))
    )
    write_silver(lake, TRANSACTIONS, debits(range(ROWS)))
    orphaned_df = debits(range(0, 360, 30), load=2, account_id="unknown")
    incoming_df = debits(range(ROWS, 2 * ROWS), load=2, days=90).union(orphaned_df)

    def run_job() -> None:
        merge_newer_rows(lake, TRANSACTIONS, incoming_df)
        assert enforce_integrity(lake)[1] == ("transactions", 2 * ROWS - 12, 12, 0)

    assert shuffles(run_job) < 0.5


@pytest.mark.parametrize(
    "name, value",
    [
        ("BROADCAST_KEYS", 0),
        ("_hash_of", lambda keys: pmod(xxhash64(*keys.columns), lit(2))),
    ],
    ids=["too many keys to broadcast", "colliding hashes"],
)
def test_merges_are_correct_when_hash_prefilter_is_ineffective(
    lake, frame, monkeypatch, name, value
):
    monkeypatch.setattr(sieves, name, value)
    initial_rows = (make_transaction(key, "a", "1") for key in [*"abcdd", None])
    amounts = {"a": "2", "b": "0", "e": "3", "f": "0", None: "4"}
    incoming_rows = (
        make_transaction(key, "a", amount, load=2) for key, amount in amounts.items()
    )
    write_silver(lake, TRANSACTIONS, frame(BRONZE_TRANSACTION_SCHEMA, *initial_rows))
    merge_newer_rows(
        lake, TRANSACTIONS, frame(BRONZE_TRANSACTION_SCHEMA, *incoming_rows)
    )

    table = lake.silver("transactions")
    keys_df = frame("transaction_id string", ["c"], ["z"], [None])
    assert_same_rows(
        table.read_matching(keys_df).select("amount").collect(), [(1.0,), (4.0,)]
    )
    table.merge_groups(keys_df, table.read().limit(0))
    assert_table_rows(
        table, "transaction_id amount", ("a", 2.0), ("d", 1.0), ("e", 3.0)
    )


def test_merge_matches_keys_of_narrower_type(lake, frame):
    table = lake.silver("numbered")
    assignments = assign_from_source("id", "name")
    table.overwrite(frame("id bigint, name string", (1, "old"), (2, "old")))
    table.merge(
        frame("id int, name string", (1, "new")),
        MergeSpec(["id"], update=assignments, insert=assignments),
    )
    assert_table_rows(table, "id name", (1, "new"), (2, "old"))


def load_by_load(rows: DataFrame) -> StreamReplay:
    return StreamReplay(
        rows, waves=2, wave_of=(col("source_file") == make_lineage(2)[1]).cast("int")
    )


@pytest.fixture
def two_batches(debits):
    """Provide a factory for two batches of ``ROWS`` new debits.

    The second batch also corrects 12 earlier debits and voids another 12.
    """

    def build(days: int) -> StreamReplay:
        first_batch_df = debits(range(ROWS), days=days).union(
            debits(range(-1, 0), "0", days=1)
        )
        corrected_ids = range(0, 360, 30)
        voided_ids = range(1, 360, 30)
        changes_df = debits(corrected_ids, "5", 2, days).union(
            debits(voided_ids, "0", 2, days)
        )
        return load_by_load(
            first_batch_df.union(debits(range(ROWS, 2 * ROWS), "1", 2, days)).union(
                changes_df
            )
        )

    return build


def test_ledger_stream_shuffles_each_new_row_once(lake, two_batches, shuffles):
    run_job = partial(
        replay, partial(ledger.stream_transactions, lake), two_batches(days=360)
    )
    assert shuffles(run_job) < 3
    amount_counts_df = lake.silver("transactions").read().groupBy("amount").count()
    assert_same_rows(amount_counts_df.collect(), [(1.0, 2 * ROWS - 24), (5.0, 12)])


def test_alert_stream_does_not_shuffle_on_time_transactions(
    lake, two_batches, shuffles
):
    run_job = partial(
        replay, partial(ledger.stream_debit_alerts, lake), two_batches(days=1)
    )
    assert shuffles(run_job) < 1
    expected_alert = ("a", NOON, 2 * ROWS - 12)
    assert_table_rows(
        lake.gold(ledger.DEBIT_ALERTS.name),
        "account_id hour_start debit_count",
        expected_alert,
    )


def test_stream_replay_splits_batches_without_spillable_sort(debits, task_metrics):
    tasks = task_metrics(partial(StreamReplay, debits(range(ROWS))))
    assert sum(task["Output Metrics"]["Records Written"] for task in tasks) == ROWS
    assert max(task["Peak Execution Memory"] for task in tasks) == 0


def test_alerts_do_not_shuffle_debits_in_hours_below_threshold(lake, debits, shuffles):
    single_debits_df = debits(range(ROWS)).withColumn(
        "account_id", col("transaction_id")
    )
    two_debits_df = debits(range(-2, 0), days=1, account_id="b")
    three_debits_df = debits(range(-5, -2), days=1)
    write_silver(
        lake,
        ledger.TIMELY_TRANSACTIONS,
        single_debits_df.union(two_debits_df).union(three_debits_df),
    )
    assert shuffles(partial(refresh, lake, ledger.DEBIT_ALERTS)) < 0.2
    alerts = lake.gold(ledger.DEBIT_ALERTS.name)
    assert_table_rows(alerts, "account_id hour_start debit_count", ("a", NOON, 3))


@pytest.mark.parametrize(
    "name, value",
    [
        ("BROADCAST_KEYS", 0),
        ("_hash_of", lambda keys: pmod(xxhash64(*keys.columns), lit(2))),
    ],
    ids=["too many keys to broadcast", "colliding hashes"],
)
def test_alerts_are_correct_when_hash_prefilter_is_ineffective(
    lake, debits, monkeypatch, name, value
):
    monkeypatch.setattr(sieves, name, value)
    write_silver(lake, ledger.TIMELY_TRANSACTIONS, debits(range(21), days=10))
    refresh(lake, ledger.DEBIT_ALERTS)
    alerts = lake.gold(ledger.DEBIT_ALERTS.name)
    assert_table_rows(alerts, "account_id hour_start debit_count", ("a", NOON, 3))


def test_streaming_daily_mart_adds_no_ledger_shuffle(lake, two_batches, shuffles):
    start_stream = partial(ledger.stream_transactions, lake, marts=[DAILY_MOVEMENTS])
    assert shuffles(partial(replay, start_stream, two_batches(days=360))) < 3
    totals = F.sum("daily_total_amount"), F.sum("transaction_count")
    mart_df = lake.gold(DAILY_MOVEMENTS.name).read()
    assert mart_df.agg(*totals).first() == (2 * ROWS + 36, 2 * ROWS - 12)


def test_monthly_partitions_meeting_min_file_rows_are_not_shuffled(
    lake, two_batches, shuffles, monkeypatch
):
    monkeypatch.setattr("ledgerloom.sources.tables.MIN_FILE_ROWS", ROWS // 50)
    start_stream = partial(ledger.stream_transactions, lake, marts=[DAILY_MOVEMENTS])
    assert shuffles(partial(replay, start_stream, two_batches(days=360))) < 0.5
    totals = F.sum("daily_total_amount"), F.sum("transaction_count")
    mart_df = lake.gold(DAILY_MOVEMENTS.name).read()
    assert mart_df.agg(*totals).first() == (2 * ROWS + 36, 2 * ROWS - 12)


def test_arrival_join_shuffles_new_pairs_only_for_grouping_and_account_join(
    lake, frame, debits, shuffles
):
    accounts_df = frame(BRONZE_ACCOUNT_SCHEMA, make_account("a", "c", "1"))
    unmatched_dfs = [
        debits(range(-3, 0), load=load, account_id="unknown") for load in (1, 2)
    ]
    first_batch_df = debits(range(ROWS))
    second_batch_df = debits(range(ROWS, 2 * ROWS), load=2)
    streams = map(
        load_by_load,
        [
            accounts_df,
            first_batch_df.union(second_batch_df)
            .union(unmatched_dfs[0])
            .union(unmatched_dfs[1]),
        ],
    )
    assert (
        shuffles(partial(replay, partial(arrivals.stream_arrival_join, lake), *streams))
        < 4.8
    )
    status_counts_df = arrivals.read_arrival_statuses(lake).groupBy("status").count()
    assert_same_rows(status_counts_df.collect(), [("known", 2 * ROWS), ("orphan", 3)])


def test_recall_shuffles_only_affected_keys_and_monthly_partitions(
    spark, frame, debits, shuffles, tmp_path
):
    good_load_df = debits(range(ROWS), load=-5)
    voided_df = debits(range(3, 5), "0")
    bad_load_df = (
        debits(range(3), "5").union(voided_df).union(debits(range(-1, 0), days=1))
    )
    tables = {
        "customers": frame(BRONZE_CUSTOMER_SCHEMA),
        "accounts": frame(BRONZE_ACCOUNT_SCHEMA),
        "transactions": good_load_df.union(bad_load_df),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/raw_{name}.parquet")

    def run_job() -> None:
        effect_counts = (
            delivery_recall(spark, str(tmp_path)).groupBy("effect").count().collect()
        )
        assert dict(effect_counts) == {
            "kept": ROWS - 5,
            "reverted": 3,
            "revived": 2,
            "removed": 1,
        }

    assert shuffles(run_job) < 2
