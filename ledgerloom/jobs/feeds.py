"""Jobs that merge change feeds directly into silver between full loads."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, isnull, lit, when

from ledgerloom.entities import ACCOUNTS, CUSTOMERS
from ledgerloom.jobs.orphans import release_resent_orphans
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans import account_feed, customer_feed, silver
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.history import Batch, Commit
from ledgerloom.sources.lake import Lake
from ledgerloom.sources.tables import CommitMetadata, VersionedTable

log = logging.getLogger(__name__)

CUSTOMER_CHANGES = "customer_changes"
ACCOUNT_CHANGES = "account_changes"
ACCOUNT_REMOVALS = "account_removals"


def upsert_customers(table: VersionedTable, changes: DataFrame) -> Commit:
    """Upsert rows of customer_id, email, first_name, last_name and created_at as is.

    The merge fails if multiple rows match one existing customer. Use ``load_customer_feed`` to
    keep only the latest change instead.
    """
    return table.merge(changes, customer_feed.upsert())


def load_customer_feed(
    table: VersionedTable, feed: DataFrame, notes: CommitMetadata = None
) -> Commit:
    """Upsert the latest change for each customer in a single commit."""
    return table.merge(
        customer_feed.get_latest_changes(feed), customer_feed.upsert(), notes=notes
    )


def load_customer_batches(table: VersionedTable, feed: DataFrame) -> list[Commit]:
    """Merge the feed in ascending ``batch_no`` order and return one commit per applied batch.

    Each batch number is committed atomically with its data, so a rerun after a failure resumes
    from the first uncommitted batch. After a restore or rebuild, a rerun applies exactly the
    batches that the table no longer contains.
    """
    commits = []
    for batch_no, row_count in sorted(feed.groupBy("batch_no").count().collect()):
        batch = Batch(CUSTOMER_CHANGES, batch_no)
        if table.holds(batch):
            log.info("%s: already past batch %d; skipped", table.path, batch_no)
            continue
        notes = {"batch_no": batch_no, "delivered_rows": row_count}
        changes = feed.filter(col("batch_no") == batch_no)
        commits.append(load_customer_feed(replace(table, batch=batch), changes, notes))
    return commits


def get_batch_metrics(table: VersionedTable) -> DataFrame:
    """Return per-batch merge metrics for ``load_customer_batches`` from the table history."""
    merges = table.history.read().filter("notes.batch_no IS NOT NULL")
    return merges.select(
        col("notes.batch_no").cast("int").alias("batch_no"),
        col("notes.delivered_rows").alias("delivered_rows"),
        (col("updated_rows") + col("inserted_rows")).alias("source_rows"),
        "updated_rows",
        "inserted_rows",
        "copied_rows",
        "output_rows",
    )


def spot_check(table: VersionedTable, commit: Commit, changes: DataFrame) -> DataFrame:
    """Return one inserted and one updated customer from a merge, as of its commit."""
    existing = table.read(commit.version - 1).select(
        "customer_id", lit("updated").alias("outcome")
    )
    examples = (
        lookup_join(
            changes.select("customer_id").distinct(), existing, "customer_id", "left"
        )
        .groupBy(coalesce("outcome", lit("inserted")).alias("outcome"))
        .agg(F.min("customer_id").alias("customer_id"))
    )
    # Safe to broadcast: at most two rows, one per outcome.
    return table.read(commit.version).join(broadcast(examples), "customer_id")


def load_validated_customer_feed(lake: Lake, feed: DataFrame) -> Commit:
    """Merge only changes that pass silver validation, so a bad change cannot corrupt an email."""
    reason = customer_feed.refusal_reason()
    valid_changes = silver.standardize_rows(feed.filter(reason.isNull()), CUSTOMERS)
    writes = [
        partial(load_customer_feed, lake.silver(CUSTOMERS.name), valid_changes),
        partial(_quarantine, lake, CUSTOMER_CHANGES, feed, reason),
    ]
    return run_in_parallel(lake.spark, writes)[0]


def apply_customer_changes(lake: Lake, feed: DataFrame) -> Commit:
    """Merge any batch of the feed. The result matches applying all batches in change order."""
    changes = customer_feed.compute_net_changes(feed)
    reason = when(isnull("customer_id"), "missing_key")
    writes = [
        partial(
            lake.silver(CUSTOMERS.name).merge,
            changes,
            customer_feed.build_idempotent_upsert_spec(),
        ),
        partial(_quarantine, lake, CUSTOMER_CHANGES, feed, reason),
    ]
    return run_in_parallel(lake.spark, writes)[0]


def apply_account_changes(lake: Lake, feed: DataFrame) -> Commit:
    """Apply CDC inserts, updates and deletes in a single commit.

    Batches may arrive out of order or more than once. All three writes are idempotent, so a
    failed batch can simply be retried.
    """
    release_resent_orphans(lake, ACCOUNTS, feed)
    changes = account_feed.get_latest_valid_changes(feed)
    tombstone_table = lake.silver(ACCOUNT_REMOVALS)
    tombstones = account_feed.build_tombstones(changes)
    if tombstone_table.exists():
        changes = account_feed.drop_stale_changes(changes, tombstone_table.read())
    writes = [
        partial(
            lake.silver(ACCOUNTS.name).merge,
            changes,
            account_feed.build_cdc_merge_spec(),
        ),
        partial(tombstone_table.insert_new, tombstones, ["last_change_id"]),
        partial(
            _quarantine, lake, ACCOUNT_CHANGES, feed, account_feed.rejection_reason()
        ),
    ]
    return run_in_parallel(lake.spark, writes)[0]


def _quarantine(lake: Lake, name: str, feed: DataFrame, reason: Column) -> Commit:
    rejected = feed.withColumn("reason", reason).filter("reason IS NOT NULL")
    return lake.quarantine(name).insert_new(rejected.distinct(), ["change_id"])
