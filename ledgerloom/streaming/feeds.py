"""Streaming queries that apply the change feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.jobs.feeds import (
    ACCOUNT_CHANGES,
    CUSTOMER_CHANGES,
    apply_account_changes,
    apply_customer_changes,
)
from ledgerloom.jobs.gold import CUSTOMER_360, refresh
from ledgerloom.sources.lake import Lake
from ledgerloom.streaming.runner import start


def stream_customer_feed(
    lake: Lake, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply the change feed to silver customers, handling out-of-order changes."""
    return start(lake, CUSTOMER_CHANGES, feed, apply_customer_changes, every)


def stream_account_feed(
    lake: Lake, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply the change feed to silver accounts and refresh their old and new owners' balances."""

    def process_batch(lake: Lake, changes_df: DataFrame) -> None:
        apply_account_changes(lake, changes_df)
        refresh(lake, CUSTOMER_360)

    return start(lake, ACCOUNT_CHANGES, feed, process_batch, every)
