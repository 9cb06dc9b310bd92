"""Risk signals and forensic traces in the ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from ledgerloom.functions.money import as_total, total
from ledgerloom.functions.text import folded
from ledgerloom.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    truncate_to_hour,
    epoch_micros,
)
from ledgerloom.operators.graph import find_earliest_arrivals
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import (
    group_size,
    row_number,
    previous_row,
    with_window_measures,
)
from ledgerloom.operators.sieves import Sieve
from ledgerloom.operators.temporal import with_forward_totals, with_trailing_totals
from ledgerloom.plans import ledger
from ledgerloom.plans.audit_trail import STATE_ORDER, build_customer_states
from ledgerloom.sources.scratch import materialize

REPEAT_WINDOW = 60 * MICROS_PER_SECOND
VELOCITY_DEBIT_THRESHOLD = 5
HOURLY_DEBIT_THRESHOLD = 3
MAX_ARRIVAL_LAG = 72 * MICROS_PER_HOUR
OUTLIER_FACTOR = 5
OUTLIER_MIN_POSTINGS = 10
TAKEOVER_WINDOW = 24 * MICROS_PER_HOUR


def repeated_charges(postings: DataFrame, within: int = REPEAT_WINDOW) -> DataFrame:
    """Debits that closely follow one of the same amount on the same account, under another id."""
    debits = materialize(ledger.select_debits(postings))
    order = ["transaction_date", "transaction_id"]
    chained = with_window_measures(
        debits, ["account_id", "amount"], order, before=previous_row(*order)
    )
    gap = epoch_micros("transaction_date") - epoch_micros("previous_date")
    return (
        chained.withColumn("previous_date", col("before.transaction_date"))
        .filter(gap <= within)
        .select(
            *debits.columns,
            col("before.transaction_id").alias("previous_transaction_id"),
            (gap / MICROS_PER_SECOND).alias("gap_seconds"),
        )
    )


def velocity_alerts(
    postings: DataFrame, at_least: int = VELOCITY_DEBIT_THRESHOLD
) -> DataFrame:
    """Debits that bring their account to ``at_least`` debits within the trailing hour."""
    debits = materialize(ledger.select_debits(postings))
    return (
        with_trailing_totals(
            debits, "account_id", "transaction_date", "amount", MICROS_PER_HOUR
        )
        .filter(col("trailing_count") >= at_least)
        .select(
            "transaction_id",
            "account_id",
            "transaction_date",
            col("trailing_count").alias("debits_in_hour"),
            as_total(col("trailing_sum")).alias("amount_in_hour"),
        )
    )


def is_timely() -> Column:
    """Whether a bronze transaction was loaded soon enough to matter for a live alert."""
    delay = epoch_micros("ingestion_timestamp") - epoch_micros("transaction_date")
    return coalesce(delay.between(0, MAX_ARRIVAL_LAG), lit(False))


def find_hourly_debit_bursts(
    postings: DataFrame, at_least: int = HOURLY_DEBIT_THRESHOLD
) -> DataFrame:
    """The clock hours in which an account had ``at_least`` debits.

    Most debits are alone in their account's hour, so grouping would shuffle nearly all of them. A
    job first counts them by hash, and only those of hours that may be busy are grouped.
    """
    debits = ledger.select_debits(postings).withColumn(
        "hour_start", truncate_to_hour("transaction_date")
    )
    busy = Sieve.repeated(debits.select("account_id", "hour_start"), at_least)
    return (
        busy.near(debits)
        .groupBy("account_id", "hour_start")
        .agg(count("*").alias("debit_count"), total("amount").alias("debit_total"))
        .filter(col("debit_count") >= at_least)
    )


def unusual_amounts(
    postings: DataFrame,
    factor: int = OUTLIER_FACTOR,
    min_postings: int = OUTLIER_MIN_POSTINGS,
) -> DataFrame:
    """Postings of more than ``factor`` times their account's exact median amount.

    The median is found by position. An exact percentile aggregate would hold all amounts of the
    busiest account in one task's memory.
    """
    lines = materialize(
        postings.select("transaction_id", "account_id", "transaction_type", "amount")
    )
    amounts = lines.select(
        "account_id", "amount", F.hash("transaction_id").alias("tie_break")
    )
    ranked = with_window_measures(
        amounts,
        ["account_id"],
        ["amount", "tie_break"],
        position=row_number(),
        account_postings=group_size(),
    )
    medians = (
        ranked.filter(col("account_postings") >= min_postings)
        .filter("position = (account_postings + 1) div 2")
        .select("account_id", col("amount").alias("median_amount"), "account_postings")
    )
    compared = lookup_join(lines, medians, "account_id")
    return compared.filter(col("amount") > col("median_amount") * factor)


def find_email_changes(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """The changes that really altered a customer's email, beyond its case and outer spaces."""
    states = build_customer_states(customers, feed, "email").withColumn(
        "email", folded("email")
    )
    return (
        with_window_measures(
            materialize(states), ["customer_id"], STATE_ORDER, was=previous_row("email")
        )
        .filter("change_id IS NOT NULL AND email IS DISTINCT FROM was.email")
        .select("change_id", "customer_id", "changed_at")
    )


def find_debits_after_email_change(
    customers: DataFrame,
    accounts: DataFrame,
    postings: DataFrame,
    feed: DataFrame,
    within: int = TAKEOVER_WINDOW,
) -> DataFrame:
    """Email changes that were soon followed by debits, as happens when an account is taken over."""
    changes = materialize(find_email_changes(customers, feed))
    exposed = lookup_join(
        accounts, changes.select("customer_id").distinct(), "customer_id", "semi"
    )
    debits = ledger.with_customer_id(ledger.select_debits(postings), exposed)
    debits = materialize(debits.select("customer_id", "transaction_date", "amount"))
    followed = with_forward_totals(
        changes,
        "changed_at",
        within,
        debits,
        "transaction_date",
        "customer_id",
        "amount",
    )
    return followed.filter("event_count > 0").select(
        *changes.columns,
        col("event_count").alias("debit_count"),
        as_total(col("event_sum")).alias("debit_total"),
        col("first_event_at").alias("first_debit_at"),
    )


def transfers(postings: DataFrame) -> DataFrame:
    """Internal transfers: a lone debit and a lone credit of one time and amount.

    The legs meet in an aggregation rather than a join, so an instant at which thousands of equal
    payments are booked yields one ambiguous group and no pairs.
    """

    def of_leg(is_leg: Column, name: str) -> Column:
        return F.max(when(is_leg, col(name)))

    is_debit = ledger.is_debit()
    legs = {
        "debit_transaction_id": of_leg(is_debit, "transaction_id"),
        "credit_transaction_id": of_leg(~is_debit, "transaction_id"),
        "from_account_id": of_leg(is_debit, "account_id"),
        "to_account_id": of_leg(~is_debit, "account_id"),
    }
    return (
        postings.groupBy("transaction_date", "amount")
        .agg(
            count("*").alias("legs"),
            *(value.alias(name) for name, value in legs.items()),
        )
        .filter("legs = 2 AND from_account_id != to_account_id")
        .select(*legs, "amount", "transaction_date")
    )


def trace_fraud_funds(postings: DataFrame, fraud_labels: DataFrame) -> DataFrame:
    """Every account that money from a confirmed fraud could have reached, and from when."""
    postings = materialize(postings.drop("signed_amount"))
    frauds = postings.join(fraud_labels.filter("is_fraud"), "transaction_id", "semi")
    sources = materialize(
        frauds.groupBy(col("account_id").alias("node")).agg(
            F.min("transaction_date").alias("reached_at")
        )
    )
    edges = transfers(postings).selectExpr(
        "from_account_id AS sender",
        "to_account_id AS receiver",
        "transaction_date AS time",
    )
    return (
        find_earliest_arrivals(sources, edges)
        .join(sources.select("node", lit(True).alias("is_source")), "node", "left")
        .fillna({"is_source": False})
        .withColumnRenamed("node", "account_id")
    )
