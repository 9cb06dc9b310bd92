"""Streaming referential integrity: an account may arrive up to a week after its transaction.

A (transaction, account) pair is quarantined until its account arrives within that window, and then
moves to the matched table. An account may be years older than its transactions, so account arrivals
are persisted in a table instead of in the bounded state of a stream-stream join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.changes import MergeSpec, incoming, stored, assign_from_source
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.integrity import classify_arrivals
from ledgerloom.sources.history import Commit, TableLayout
from ledgerloom.sources.lake import Lake
from ledgerloom.sources.scratch import HIGH_COMPRESSION_CODEC, materialize
from ledgerloom.streaming.runner import start

ACCOUNT_ARRIVALS = "account_arrivals"
MATCHED_TRANSACTIONS = "matched_transactions"
UNMATCHED_TRANSACTIONS = "unmatched_transactions"

_KEY_COLUMNS = ["transaction_id", "account_id"]


def stream_arrival_join(
    lake: Lake, accounts: DataFrame, transactions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Match a stream of bronze transactions with a stream of bronze accounts, by ingestion time."""
    arrived_at = col("ingestion_timestamp").alias("arrived_at")
    events_df = union_all(
        [
            transactions.filter("transaction_id IS NOT NULL").select(
                *_KEY_COLUMNS, arrived_at
            ),
            accounts.select("account_id", arrived_at),
        ]
    )
    return start(
        lake,
        MATCHED_TRANSACTIONS,
        events_df.filter("account_id IS NOT NULL"),
        _match_transactions,
        every,
    )


def read_arrival_statuses(lake: Lake) -> DataFrame:
    """Return every (transaction, account) pair with its status. Pending pairs count as orphans."""
    return (
        lake.silver(MATCHED_TRANSACTIONS)
        .read()
        .unionByName(lake.quarantine(UNMATCHED_TRANSACTIONS).read())
    )


def _match_transactions(lake: Lake, events_df: DataFrame) -> None:
    matched_table = lake.silver(MATCHED_TRANSACTIONS)
    unmatched_table = lake.quarantine(UNMATCHED_TRANSACTIONS)
    new_pairs_df = events_df.filter("transaction_id IS NOT NULL")
    new_accounts_df = (
        events_df.filter("transaction_id IS NULL")
        .groupBy("account_id")
        .agg(F.min("arrived_at").alias("account_arrived_at"))
    )
    arrivals_commit = _upsert_account_arrivals(lake, new_accounts_df)
    arrivals_df = lake.silver(ACCOUNT_ARRIVALS).read()

    # Reclassify quarantined pairs if this batch set their account's arrival time or redelivered them,
    # since their window still starts at their first arrival. Matched pairs are looked up only if an
    # existing account turns out to have arrived earlier.
    pair_dfs = [new_pairs_df]
    if unmatched_table.exists():
        changed_accounts_df = new_accounts_df.join(
            arrivals_df, new_accounts_df.columns, "semi"
        ).select("account_id")
        pair_dfs.append(
            lookup_join(
                unmatched_table.read(), changed_accounts_df, "account_id", "semi"
            )
        )
        pair_dfs.append(
            unmatched_table.read_matching(new_pairs_df.select(_KEY_COLUMNS))
        )
        if arrivals_commit.updated_rows:
            pair_dfs.append(matched_table.read_matching(changed_accounts_df))
    classified_df = materialize(
        classify_arrivals(union_all(pair_dfs), arrivals_df), HIGH_COMPRESSION_CODEC
    )

    # Order matters: commit a pair to the matched table before removing it from quarantine.
    matched_table.ensure(classified_df.schema, TableLayout(dated_by="arrived_at"))
    matched_table.merge(
        classified_df, _build_earliest_arrival_merge_spec(classified_df.columns)
    )
    unmatched_table.merge_groups(
        classified_df.select(_KEY_COLUMNS), classified_df.filter("status = 'orphan'")
    )


def _build_earliest_arrival_merge_spec(columns: Sequence[str]) -> MergeSpec:
    is_earliest = incoming("arrived_at") <= stored("arrived_at")
    is_orphan = incoming("status") == "orphan"
    return MergeSpec(
        keys=_KEY_COLUMNS,
        update=assign_from_source(*columns),
        insert=assign_from_source(*columns),
        update_when=is_earliest,
        delete_when=is_earliest & is_orphan,
        insert_when=~is_orphan,
    )


def _upsert_account_arrivals(lake: Lake, new_accounts_df: DataFrame) -> Commit:
    table = lake.silver(ACCOUNT_ARRIVALS).ensure(new_accounts_df.schema)
    assignments = assign_from_source(*new_accounts_df.columns)
    is_earlier = incoming("account_arrived_at") < stored("account_arrived_at")
    spec = MergeSpec(
        ["account_id"], update=assignments, insert=assignments, update_when=is_earlier
    )
    return table.merge(new_accounts_df, spec)
