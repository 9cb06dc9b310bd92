"""Streaming jobs run by replaying the extracts in batches, with a restart between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from ledgerloom.entities import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerloom.functions.times import as_instant
from ledgerloom.jobs.gold import CUSTOMER_360, DAILY_MOVEMENTS, refresh
from ledgerloom.queries.inputs import QueryInputs
from ledgerloom.sources.lake import Lake
from ledgerloom.sources.landing import unpack_lines
from ledgerloom.sources.scratch import scratch_folder
from ledgerloom.streaming import arrivals, feeds, ingest, ledger
from ledgerloom.streaming.inbox import StreamReplay, batch_by_time, replay

NUM_FILE_BATCHES = 2


def stream_bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze transactions after exactly-once streaming ingestion of the landing files."""
    lake = Lake.temporary(spark)
    landing_root = scratch_folder(spark)
    lines_df = QueryInputs(spark, data_dir).landing_lines()
    batch_id_col = pmod(xxhash64("file_name"), lit(NUM_FILE_BATCHES))
    for batch_id in range(NUM_FILE_BATCHES):
        unpack_lines(
            lines_df.filter(batch_id_col == batch_id), landing_root, [TRANSACTIONS.name]
        )
        ingest.stream_bronze(lake, landing_root, TRANSACTIONS).awaitTermination()
    bronze_df = lake.bronze(TRANSACTIONS.name).read()
    return bronze_df.withColumn(
        "ingestion_timestamp", as_instant("ingestion_timestamp")
    )


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver customers after streaming upserts from the out-of-order customer feed."""
    inputs = QueryInputs(spark, data_dir)
    lake = inputs.lake_with_silver(CUSTOMERS)
    replay(
        partial(feeds.stream_customer_feed, lake), StreamReplay(inputs.customer_feed())
    )
    return lake.silver(CUSTOMERS.name).read().drop("first_change_id")


def stream_silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver transactions from a stream of out-of-order bronze rows."""
    lake = Lake.temporary(spark)
    bronze_df = QueryInputs(spark, data_dir).bronze(TRANSACTIONS)
    replay(partial(ledger.stream_transactions, lake), StreamReplay(bronze_df))
    return lake.silver(TRANSACTIONS.name).read().select(bronze_df.columns)


def stream_daily_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mart, refreshed after each micro-batch of the transaction stream."""
    lake = Lake.temporary(spark)
    bronze_df = QueryInputs(spark, data_dir).bronze(TRANSACTIONS)
    replay(
        partial(ledger.stream_transactions, lake, marts=[DAILY_MOVEMENTS]),
        StreamReplay(bronze_df),
    )
    return lake.gold(DAILY_MOVEMENTS.name).read()


def stream_customer_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer balances and account counts after streaming the account feed out of order."""
    inputs = QueryInputs(spark, data_dir)
    lake = inputs.lake_with_silver(CUSTOMERS, ACCOUNTS)
    refresh(lake, CUSTOMER_360)
    replay(
        partial(feeds.stream_account_feed, lake), StreamReplay(inputs.account_feed())
    )
    mart_df = lake.gold(CUSTOMER_360.name).read()
    return mart_df.select("customer_id", "total_balance", "number_of_accounts")


def stream_account_arrival_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each transaction's account already existed, arrived within a week, or neither."""
    inputs = QueryInputs(spark, data_dir)
    lake = Lake.temporary(spark)
    ingestion_batching = batch_by_time(
        inputs.bronze(TRANSACTIONS), "ingestion_timestamp"
    )
    replay(
        partial(arrivals.stream_arrival_join, lake),
        StreamReplay(inputs.bronze(ACCOUNTS), wave_of=ingestion_batching),
        StreamReplay(inputs.bronze(TRANSACTIONS), wave_of=ingestion_batching),
    )
    return arrivals.read_arrival_statuses(lake)


def stream_hourly_debit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with three or more debits in a one-hour tumbling window, ignoring late data."""
    lake = Lake.temporary(spark)
    bronze_df = QueryInputs(spark, data_dir).bronze(TRANSACTIONS)
    replay(partial(ledger.stream_debit_alerts, lake), StreamReplay(bronze_df))
    return lake.gold(ledger.DEBIT_ALERTS.name).read()
