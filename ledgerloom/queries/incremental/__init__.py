"""Incremental loads: change feeds, merges, updates and mart refreshes."""

import logging
from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, nvl, struct, when

from ledgerloom.entities import (
    ACCOUNTS,
    CUSTOMERS,
    ENTITIES,
    LINEAGE_COLUMNS,
    CHILD_PARENT_PAIRS,
    TRANSACTIONS,
    Entity,
)
from ledgerloom.errors import AmbiguousMergeError
from ledgerloom.functions.times import truncate_to_month, time_literal
from ledgerloom.jobs import feeds
from ledgerloom.jobs.bronze import Source, append_new_files
from ledgerloom.jobs.gold import CUSTOMER_360, DAILY_MOVEMENTS, refresh, refresh_mart
from ledgerloom.jobs.orphans import enforce_integrity, orphan_table
from ledgerloom.jobs.recovery import recall_source_files
from ledgerloom.jobs.silver import (
    merge_landed_files,
    merge_newer_rows,
    refresh_silver,
    sync_with_extract,
    write_silver,
)
from ledgerloom.operators.compare import join_snapshots
from ledgerloom.operators.frames import union_all
from ledgerloom.plans import customer_feed, ledger
from ledgerloom.queries.inputs import QueryInputs, refused
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.history import Commit
from ledgerloom.sources.lake import Lake

log = logging.getLogger(__name__)

RESTATED_FROM = date(2025, 12, 1)
CLOSE_IF_OPENED_BEFORE = date(2025, 1, 1)
INTERRUPTED_BATCH = 3
RECALLED_MONTH = date(2025, 3, 1)
# Start dates of the second, third and fourth loads.
QUARTERS = (date(2025, 4, 1), date(2025, 7, 1), date(2025, 10, 1))


def incremental_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole customer feed as one batch and return silver customers."""
    inputs = QueryInputs(spark, data_dir)
    table = inputs.stored_silver(CUSTOMERS)
    feed = inputs.customer_feed()
    merge_commit = feeds.load_customer_feed(table, feed)
    for customer in feeds.spot_check(table, merge_commit, feed).take(2):
        log.info("found %s customer %s", customer.outcome, customer.customer_id)
    return table.read()


def customer_batches_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: merge the feed in batches, fail before a commit, then resume."""
    inputs = QueryInputs(spark, data_dir)
    table = inputs.stored_silver(CUSTOMERS)
    feed = inputs.customer_feed()
    failure_version = min(INTERRUPTED_BATCH, feed.select("batch_no").distinct().count())

    def inject_failure(commit: Commit, _written: DataFrame) -> None:
        if commit.version == failure_version:
            raise InterruptedError(
                f"version {commit.version} is written but not committed"
            )

    with suppress(InterruptedError):
        feeds.load_customer_batches(replace(table, audit=inject_failure), feed)
    feeds.load_customer_batches(table, feed)
    return table.read().withColumn(
        "version", lit(table.current().version).cast("bigint")
    )


def merge_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the updated, inserted and unchanged customers for each batch of the feed."""
    inputs = QueryInputs(spark, data_dir)
    table = inputs.stored_silver(CUSTOMERS)
    feeds.load_customer_batches(table, inputs.customer_feed())
    return feeds.get_batch_metrics(table)


def merge_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids per batch, and verify that the first ambiguous batch is rejected."""
    inputs = QueryInputs(spark, data_dir)
    table = inputs.stored_silver(CUSTOMERS)
    feed = inputs.customer_feed()
    conflicts = customer_feed.find_source_conflicts(table.read(), feed)
    ambiguous_batch_no = (
        conflicts.filter("conflict = 'ambiguous_update'")
        .agg(F.min("batch_no"))
        .first()[0]
    )
    if ambiguous_batch_no is not None:
        with refused(AmbiguousMergeError, table):
            feeds.upsert_customers(
                table, feed.filter(col("batch_no") == ambiguous_batch_no)
            )
    return conflicts


def merge_validated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge only the changes that pass the silver rules and return silver customers."""
    inputs = QueryInputs(spark, data_dir)
    lake = inputs.lake_with_silver(CUSTOMERS)
    feeds.load_validated_customer_feed(lake, inputs.customer_feed())
    return lake.silver(CUSTOMERS.name).read()


def merge_verification_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every change by id and by email in the merged table."""
    inputs = QueryInputs(spark, data_dir)
    table = inputs.stored_silver(CUSTOMERS)
    feed = inputs.customer_feed()
    feeds.load_customer_feed(table, feed)
    return customer_feed.build_verification_report(table.read(), feed)


def account_cdc_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the CDC feed of inserts, updates and deletes and return silver accounts."""
    inputs = QueryInputs(spark, data_dir)
    lake = inputs.lake_with_silver(ACCOUNTS)
    feeds.apply_account_changes(lake, inputs.account_feed())
    return lake.silver(ACCOUNTS.name).read().drop(*LINEAGE_COLUMNS)


def silver_transactions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the transaction landing files and return silver transactions."""
    inputs = QueryInputs(spark, data_dir)
    lake = inputs.lake_with_silver(TRANSACTIONS)
    merge_landed_files(lake, inputs.landing_zone([TRANSACTIONS.name]), TRANSACTIONS)
    return lake.silver(TRANSACTIONS.name).read().drop("ingestion_timestamp")


def incremental_ledger_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new files to bronze, refresh silver and then gold, and return the daily mart."""
    inputs = QueryInputs(spark, data_dir)
    lake = inputs.lake_with_bronze()
    landing_root = inputs.landing_zone([TRANSACTIONS.name])

    def refresh_downstream() -> None:
        refresh_silver(lake, TRANSACTIONS)
        refresh(lake, DAILY_MOVEMENTS)

    refresh_downstream()
    append_new_files(lake, landing_root, Source.of(TRANSACTIONS))
    refresh_downstream()
    return lake.gold(DAILY_MOVEMENTS.name).read()


def incremental_integrity_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account and transaction as kept, held (orphaned) or absent per quarterly load."""
    inputs = QueryInputs(spark, data_dir)
    lake = Lake.temporary(spark)
    snapshots = []
    quarter_flags = (
        (col("ingestion_timestamp") >= time_literal(day)).cast("int")
        for day in QUARTERS
    )
    row_load_no = sum(quarter_flags, lit(1))
    load_numbers = range(1, len(QUARTERS) + 2)

    def load_quarter(entity: Entity, load_no: int) -> None:
        lake.bronze(entity.name).append(
            inputs.bronze(entity).filter(row_load_no == load_no)
        )
        refresh_silver(lake, entity)

    def record_snapshot(
        entity: Entity, rows: DataFrame, *columns: Column | str
    ) -> None:
        key_columns = lit(entity.name).alias("table_name"), col(entity.key).alias(
            "row_key"
        )
        snapshots.append(rows.select(*key_columns, *columns))

    for load_no in load_numbers:
        run_in_parallel(
            spark, (partial(load_quarter, entity, load_no) for entity in ENTITIES)
        )
        enforce_integrity(lake)
        for entity, _ in CHILD_PARENT_PAIRS:
            silver_rows = lake.silver(entity.name).read()
            owner_columns = []
            if load_no == load_numbers[-1]:
                owner_columns = ["customer_id"]
                if entity is TRANSACTIONS:
                    silver_rows = ledger.with_customer_id(
                        silver_rows, lake.silver(ACCOUNTS.name).read(), "left"
                    )
            state_column = f"state_{load_no}"
            record_snapshot(
                entity, silver_rows, lit("kept").alias(state_column), *owner_columns
            )
            record_snapshot(
                entity,
                orphan_table(lake, entity).read(),
                lit("held").alias(state_column),
            )

    states = (
        nvl(F.max(f"state_{n}"), lit("absent")).alias(f"state_{n}")
        for n in load_numbers
    )
    grouped = union_all(snapshots).groupBy("table_name", "row_key")
    return grouped.agg(*states, F.max("customer_id").alias("customer_id"))


def customer_extract_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync silver with a full extract and return the action applied to each customer."""
    inputs = QueryInputs(spark, data_dir)
    lake = inputs.lake_with_silver(CUSTOMERS)
    sync_with_extract(lake, inputs.landing_zone([CUSTOMERS.name]), CUSTOMERS)

    table, (key, *fields) = lake.silver(CUSTOMERS.name), CUSTOMERS.schema.names
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(col("old") != col("new"), "updated")
        .otherwise("unchanged")
    )
    comparison = join_snapshots(
        table.read(0), table.read(), [key], [*fields, "source_file"]
    )
    return comparison.select(key, action.alias("action"), "new.*")


def delivery_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall the files ingested in ``RECALLED_MONTH`` and return the effect on each transaction."""
    lake = QueryInputs(spark, data_dir).lake_with_bronze()
    old_commit = refresh_silver(lake, TRANSACTIONS)
    refresh(lake, DAILY_MOVEMENTS)
    is_recalled = truncate_to_month("ingestion_timestamp") == lit(RECALLED_MONTH)
    recall_source_files(
        lake, TRANSACTIONS, lake.bronze(TRANSACTIONS.name).read().filter(is_recalled)
    )

    table, (key, *fields) = lake.silver(TRANSACTIONS.name), TRANSACTIONS.schema.names
    effect = (
        when(isnull("new"), "removed")
        .when(isnull("old"), "revived")
        .when(col("old.source_file") != col("new.source_file"), "reverted")
        .otherwise("kept")
    )
    versions = (old_commit.version, table.current().version)
    columns = [*fields, "source_file"]
    rewritten = join_snapshots(*table.read_unshared(*versions), [key], columns)
    snapshot_structs = (struct(*columns).alias(side) for side in ("old", "new"))
    comparison = rewritten.unionByName(
        table.read_shared(*versions).select(key, *snapshot_structs)
    )
    return comparison.select(key, effect.alias("effect"), "new.*")


def conditional_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark old zero-balance accounts as closed and return silver accounts."""
    table = QueryInputs(spark, data_dir).stored_silver(ACCOUNTS)
    is_old = col("opened_at") < lit(CLOSE_IF_OPENED_BEFORE)
    table.update(
        (col("current_balance") == 0) & is_old, {"account_type": lit("Closed")}
    )
    return table.read()


def gold_daily_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily metrics before and after merging the rows ingested since ``RESTATED_FROM``."""
    lake = Lake.temporary(spark)
    bronze = QueryInputs(spark, data_dir).bronze(TRANSACTIONS)
    is_before_cutoff = col("ingestion_timestamp") < time_literal(RESTATED_FROM)
    write_silver(lake, TRANSACTIONS, bronze.filter(is_before_cutoff))
    old_commit = refresh(lake, DAILY_MOVEMENTS)
    merge_newer_rows(lake, TRANSACTIONS, bronze.filter(~is_before_cutoff))
    new_commit = refresh_mart(lake, DAILY_MOVEMENTS)

    mart = lake.gold(DAILY_MOVEMENTS.name)
    keys = ["movement_date", "transaction_type"]
    metrics = ["daily_total_amount", "transaction_count"]
    comparison = join_snapshots(
        mart.read(old_commit.version), mart.read(new_commit.version), keys, metrics
    )
    return comparison.select(*keys, "old.*", "new.*").toDF(
        *keys, "old_total_amount", "old_count", "new_total_amount", "new_count"
    )


def gold_customer_360_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both feeds, refresh the stale mart, and return each customer's new and old values."""
    inputs = QueryInputs(spark, data_dir)
    lake = inputs.lake_with_silver(CUSTOMERS, ACCOUNTS)
    old_commit = refresh(lake, CUSTOMER_360)
    loads = [
        partial(
            feeds.load_customer_feed,
            lake.silver(CUSTOMERS.name),
            inputs.customer_feed(),
        ),
        partial(feeds.apply_account_changes, lake, inputs.account_feed()),
    ]
    run_in_parallel(spark, loads)
    while refresh(lake, CUSTOMER_360):
        log.info("silver had changed; checking again")

    mart = lake.gold(CUSTOMER_360.name)
    columns = ["email", "total_balance", "number_of_accounts"]
    versions = (old_commit.version, mart.current().version)
    snapshots = (
        mart.read(version).filter("customer_id IS NOT NULL") for version in versions
    )
    return (
        join_snapshots(*snapshots, ["customer_id"], columns)
        .filter("new IS NOT NULL")
        .select("customer_id", "new.*", "old.*")
        .toDF("customer_id", *columns, *(f"old_{name}" for name in columns))
    )
