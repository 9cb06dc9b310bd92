"""The account CDC feed: inserts (I), updates (U) and deletes (D) with full row images."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ledgerloom.entities import ACCOUNTS, LINEAGE_COLUMNS, VALID_BALANCE
from ledgerloom.operators.changes import MergeSpec, incoming, stored, assign_from_source
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.survivors import keep_latest
from ledgerloom.plans import silver


def rejection_reason() -> Column:
    """Return the reason a change cannot be applied, or null if it is valid."""
    return (
        when(col("account_id").isNull(), "missing_key")
        .when(col("op").isin("I", "U", "D"), None)
        .otherwise("unknown_op")
    )


def get_latest_valid_changes(feed: DataFrame) -> DataFrame:
    """Return each account's latest valid change by ``change_id``, flagging deletes in ``removes``.

    A balance that fails silver validation deletes the account, just as it would in a full load.
    """
    valid_df = feed.filter(rejection_reason().isNull()).select(
        *ACCOUNTS.schema.names, "op", col("change_id").alias("last_change_id")
    )
    latest_df = keep_latest(valid_df, ["account_id"], ["last_change_id"])
    is_delete = (col("op") == "D") | ~VALID_BALANCE.passes()
    return silver.standardize_rows(latest_df.withColumn("removes", is_delete), ACCOUNTS)


def build_tombstones(changes_df: DataFrame) -> DataFrame:
    """Build tombstones for deleted accounts, so that older changes cannot reinsert them."""
    return changes_df.filter("removes").select("account_id", "last_change_id")


def drop_stale_changes(changes_df: DataFrame, tombstones_df: DataFrame) -> DataFrame:
    """Drop changes that are older than their account's latest tombstone."""
    latest_tombstones_df = tombstones_df.groupBy("account_id").agg(
        F.max("last_change_id").alias("removed")
    )
    joined_df = lookup_join(changes_df, latest_tombstones_df, "account_id", "left")
    return joined_df.filter("removed IS NULL OR last_change_id >= removed").drop(
        "removed"
    )


def build_cdc_merge_spec() -> MergeSpec:
    """Build the merge spec for the latest changes. Rows from the feed have no file lineage."""
    is_newer = stored("last_change_id").isNull() | (
        incoming("last_change_id") > stored("last_change_id")
    )
    assignments = {
        **assign_from_source(*ACCOUNTS.schema.names, "last_change_id"),
        **dict.fromkeys(LINEAGE_COLUMNS, lit(None)),
    }
    return MergeSpec(
        keys=["account_id"],
        update=assignments,
        insert=assignments,
        update_when=is_newer,
        delete_when=is_newer & incoming("removes"),
        insert_when=~incoming("removes"),
        adds_columns="last_change_id bigint",
    )
