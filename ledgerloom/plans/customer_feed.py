"""Deduplication, merging and verification of the customer change feed.

A change may update an existing customer's email and first name. All other customer attributes
come from the master data and are taken from the feed only for new customers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
    zeroifnull,
)

from ledgerloom.entities import VALID_EMAIL
from ledgerloom.functions.parsing import as_date
from ledgerloom.operators.changes import MergeSpec, incoming, stored, assign_from_source
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.survivors import keep_latest

MUTABLE_COLUMNS = ("email", "first_name")
INSERT_ONLY_COLUMNS = ("last_name", "created_at")


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return each customer's latest change. Changes with a null key are kept, one per change ID."""
    changes_df = feed.select(
        "change_id", "customer_id", *MUTABLE_COLUMNS, *INSERT_ONLY_COLUMNS
    )
    fallback_key = when(col("customer_id").isNull(), col("change_id"))
    keyed_df = changes_df.withColumn("keyless", fallback_key)
    return keep_latest(keyed_df, ["customer_id", "keyless"], ["change_id"]).drop(
        "keyless"
    )


def upsert() -> MergeSpec:
    """Build a merge spec that updates existing customers' mutable columns and inserts new ones."""
    return MergeSpec(
        keys=["customer_id"],
        update=assign_from_source(*MUTABLE_COLUMNS),
        insert=_customer_insert_values(),
    )


def refusal_reason() -> Column:
    """Return the reason a change would violate the silver rules, or null if it is valid."""
    return when(col("customer_id").isNull(), "missing_key").otherwise(
        VALID_EMAIL.reason()
    )


def compute_net_changes(feed: DataFrame) -> DataFrame:
    """Return, per customer, the last change's mutable columns and the first's insert-only columns."""
    first_last_df = (
        feed.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.min(
                struct(col("change_id").alias("first_change_id"), *INSERT_ONLY_COLUMNS)
            ).alias("first"),
            F.max(
                struct(col("change_id").alias("last_change_id"), *MUTABLE_COLUMNS)
            ).alias("last"),
        )
    )
    return first_last_df.select("customer_id", "first.*", "last.*")


def build_idempotent_upsert_spec() -> MergeSpec:
    """Build a merge spec for ``compute_net_changes`` output that handles late or replayed batches.

    Each row stores the ID of the last change applied to it and, if the feed created it, the
    first. A change takes effect only if it is later than the last or earlier than the first.
    """
    is_later = stored("last_change_id").isNull() | (
        incoming("last_change_id") > stored("last_change_id")
    )
    is_earlier = incoming("first_change_id") < stored("first_change_id")
    source_values = {
        **_customer_insert_values(),
        **assign_from_source("first_change_id", "last_change_id"),
    }

    def assign_when(condition: Column, *columns: str) -> dict[str, Column]:
        return {
            name: when(condition, source_values[name]).otherwise(stored(name))
            for name in columns
        }

    return MergeSpec(
        keys=["customer_id"],
        update={
            **assign_when(is_later, "last_change_id", *MUTABLE_COLUMNS),
            **assign_when(is_earlier, "first_change_id", *INSERT_ONLY_COLUMNS),
        },
        update_when=is_later | is_earlier,
        insert=source_values,
        adds_columns="last_change_id bigint, first_change_id bigint",
    )


def find_source_conflicts(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Find duplicate customer IDs per batch and the merge conflict each would cause if kept."""
    duplicates_df = (
        feed.filter("customer_id IS NOT NULL")
        .groupBy("batch_no", "customer_id")
        .agg(
            count("*").alias("source_rows"),
            count_distinct("change_id").alias("distinct_changes"),
            F.max("change_id").alias("last_change_id"),
        )
        .filter("source_rows > 1")
    )
    existing_df = customers.select(
        "customer_id", lit("ambiguous_update").alias("conflict")
    )
    return lookup_join(duplicates_df, existing_df, "customer_id", "left").select(
        "batch_no",
        "customer_id",
        coalesce("conflict", lit("duplicate_insert")).alias("conflict"),
        "source_rows",
        "distinct_changes",
        "last_change_id",
    )


def build_verification_report(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare each change with the merged table, looking it up by customer ID and by email."""
    changes_df = feed.select("change_id", "customer_id", *MUTABLE_COLUMNS).distinct()
    stored_df = customers.select(
        "customer_id", struct(*MUTABLE_COLUMNS).alias("stored")
    )
    email_counts_df = customers.groupBy("email").agg(count("*").alias("email_matches"))
    joined_df = lookup_join(
        lookup_join(changes_df, stored_df, "customer_id", "left"),
        email_counts_df,
        "email",
        "left",
    )
    return joined_df.select(
        "change_id",
        "customer_id",
        col("stored.email").alias("stored_email"),
        col("stored.first_name").alias("stored_first_name"),
        col("stored").eqNullSafe(struct(*MUTABLE_COLUMNS)).alias("is_current"),
        zeroifnull("email_matches").alias("email_matches"),
    )


def _customer_insert_values() -> dict[str, Column]:
    source_values = assign_from_source(
        "customer_id", *MUTABLE_COLUMNS, *INSERT_ONLY_COLUMNS
    )
    return {**source_values, "created_at": as_date(incoming("created_at"))}
