"""Streaming jobs on bronze transactions: the silver ledger, the daily mart and real-time alerts."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.entities import TRANSACTIONS
from ledgerloom.jobs.gold import Mart, refresh
from ledgerloom.jobs.silver import merge_bronze_rows
from ledgerloom.plans import ledger, risk
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.history import TableLayout
from ledgerloom.sources.lake import Lake
from ledgerloom.streaming.runner import start

TIMELY_TRANSACTIONS = replace(TRANSACTIONS, name="timely_transactions")
LATE_TRANSACTIONS = "untimely_transactions"

DEBIT_ALERTS = Mart(
    name="hourly_debit_alerts",
    sources=(TIMELY_TRANSACTIONS.name,),
    build=lambda transactions: risk.find_hourly_debit_bursts(
        ledger.to_postings(transactions)
    ),
    layout=TableLayout(dated_by="hour_start"),
)


def stream_transactions(
    lake: Lake, bronze: DataFrame, marts: Sequence[Mart] = (), every: str | None = None
) -> StreamingQuery:
    """Incrementally update silver transactions and the given marts to match a full rebuild."""

    def process_batch(lake: Lake, batch_df: DataFrame) -> None:
        merge_bronze_rows(lake, TRANSACTIONS, batch_df)
        for mart in marts:
            refresh(lake, mart)

    return start(lake, "silver_transactions", bronze, process_batch, every)


def stream_debit_alerts(
    lake: Lake, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Alert on accounts with many debits in one clock hour; on-time corrections can clear alerts.

    Lateness is determined by each row's own two timestamps rather than a watermark, so the alerts
    do not depend on micro-batch boundaries.
    """

    def process_batch(lake: Lake, batch_df: DataFrame) -> None:
        writes = [
            partial(
                merge_bronze_rows,
                lake,
                TIMELY_TRANSACTIONS,
                batch_df.filter(risk.is_timely()),
            ),
            partial(
                lake.quarantine(LATE_TRANSACTIONS).append,
                batch_df.filter(~risk.is_timely()),
            ),
        ]
        run_in_parallel(lake.spark, writes)
        refresh(lake, DEBIT_ALERTS)

    return start(lake, DEBIT_ALERTS.name, bronze, process_batch, every)
