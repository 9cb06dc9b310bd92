"""Referential integrity checks: every account has a customer, every transaction an account."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from ledgerloom.entities import Entity
from ledgerloom.functions.text import folded
from ledgerloom.functions.times import MICROS_PER_HOUR, truncate_to_day, epoch_micros
from ledgerloom.operators.frames import union_with_label
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans import silver

ACCOUNT_GRACE_PERIOD = 168 * MICROS_PER_HOUR


def find_orphans(
    df: DataFrame, key: str, parent_bronze: DataFrame, parent: Entity
) -> DataFrame:
    """Return the silver rows in ``df`` whose parent is not in silver, with the cause.

    A single join to the deduplicated parents distinguishes all cases: a parent that is present but
    invalid was rejected, and one that is absent was never delivered.
    """
    parents = silver.validate_rows(
        silver.deduplicate(parent_bronze, parent), parent
    ).select(
        col(parent.key).alias("parent_key"),
        isnull(silver.FAILED_RULE_COLUMN).alias("is_clean"),
    )
    children = df.select(col(key).alias("row_key"), col(parent.key).alias("parent_key"))
    cause = (
        when(col("parent_key").isNull(), "null_key")
        .when(col("is_clean").isNull(), "parent_unknown")
        .otherwise("parent_rejected")
    )
    return (
        lookup_join(children, parents, "parent_key", "left")
        .filter("is_clean IS NOT TRUE")
        .select("row_key", "parent_key", cause.alias("cause"))
    )


def find_missing_parents(
    df: DataFrame, quarantined: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Find the distinct ``key`` values to quarantine or release, using one join to ``parents``.

    Returns the values in ``df``, including null, that are missing from ``parents``, and the values
    in ``quarantined`` whose parent now exists. ``has_arrived`` is true for the latter.
    """
    child_keys = union_with_label(
        {False: df.select(key), True: quarantined.select(key)}, "held"
    )
    parent_keys = parents.select(key, lit(True).alias("is_present")).distinct()
    key_status = child_keys.groupBy(key).agg(
        F.min("held").alias("only_held"), F.max("held").alias("is_held")
    )
    has_arrived = isnotnull("is_present")
    return (
        key_status.join(parent_keys, key, "left")
        .filter(when(has_arrived, col("is_held")).otherwise(~col("only_held")))
        .select(key, has_arrived.alias("has_arrived"))
    )


def suggest_key_repairs(df: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Find orphaned keys that match exactly one parent, ignoring case and surrounding spaces."""
    orphan_counts = df.groupBy(key).count().join(parents.select(key), key, "anti")
    normalized_keys = parents.groupBy(folded(key).alias("spelling")).agg(
        F.min(key).alias("suggested_key"), count("*").alias("parents")
    )
    return orphan_counts.join(
        normalized_keys.filter("parents = 1"), folded(key) == col("spelling")
    ).select(
        col(key).alias("parent_key"), "suggested_key", col("count").alias("orphan_rows")
    )


def timeline_violations(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Find accounts opened before signup, and transactions dated before opening or after load."""

    def build_check(
        rule: str, key: str, row_date: Column, limit_date: Column, is_violated: Column
    ) -> Column:
        fields = {
            "rule": lit(rule),
            "row_key": col(key),
            "row_date": row_date,
            "limit_date": limit_date,
        }
        return when(
            is_violated, struct(*(value.alias(name) for name, value in fields.items()))
        )

    def find_violations(df: DataFrame, *checks: Column) -> DataFrame:
        results = df.select(explode(array(*checks)).alias("violation"))
        return results.filter("violation IS NOT NULL").select("violation.*")

    signup_date = col("created_at")
    open_date = col("opened_at")
    posting_date = truncate_to_day("transaction_date")
    load_date = truncate_to_day("ingestion_timestamp")
    account_violations = find_violations(
        lookup_join(
            accounts, customers.select("customer_id", "created_at"), "customer_id"
        ),
        build_check(
            "opened_before_signup",
            "account_id",
            open_date,
            signup_date,
            open_date < signup_date,
        ),
    )
    transaction_violations = find_violations(
        lookup_join(
            transactions,
            accounts.select("account_id", "opened_at"),
            "account_id",
            "left",
        ),
        build_check(
            "posted_before_opening",
            "transaction_id",
            posting_date,
            open_date,
            posting_date < open_date,
        ),
        build_check(
            "posted_after_load",
            "transaction_id",
            posting_date,
            load_date,
            posting_date > load_date,
        ),
    )
    return account_violations.unionByName(transaction_violations)


def classify_arrivals(
    transaction_arrivals: DataFrame, account_arrivals: DataFrame
) -> DataFrame:
    """Classify each transaction as ``known``, ``waited`` or ``orphan`` by its account's arrival.

    ``transaction_arrivals`` has transaction_id, account_id and arrived_at, possibly with several
    rows per pair of ids. ``account_arrivals`` has one account_arrived_at per account_id.
    """
    first_arrivals = transaction_arrivals.groupBy("transaction_id", "account_id").agg(
        F.min("arrived_at").alias("arrived_at")
    )
    delay = epoch_micros("account_arrived_at") - epoch_micros("arrived_at")
    status = (
        when(delay <= 0, "known")
        .when(delay <= ACCOUNT_GRACE_PERIOD, "waited")
        .otherwise("orphan")
    )
    arrival_within_grace = when(
        delay <= ACCOUNT_GRACE_PERIOD, col("account_arrived_at")
    )
    return lookup_join(
        first_arrivals, account_arrivals, "account_id", "left"
    ).withColumns({"account_arrived_at": arrival_within_grace, "status": status})
