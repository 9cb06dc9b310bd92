"""Per-account and per-customer posting aggregates shared by several models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    log1p,
    nanvl,
    zeroifnull,
)

from ledgerloom.functions.money import CENTS_LIMIT
from ledgerloom.plans import ledger

# Pseudo-count for smoothing: shares shrink towards a prior with the weight of this many postings.
PRIOR_POSTINGS = 6
TYPICAL_DEBIT_SHARE = 0.5
TYPICAL_NIGHT_SHARE = 0.05


def account_activity(postings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate posting, debit and night counts and the total amount (``moved``) per account."""
    return postings.groupBy("account_id").agg(
        count("*").alias("posting_count"),
        count_if(ledger.is_debit()).alias("debit_count"),
        count_if(ledger.is_at_night()).alias("night_count"),
        F.sum("amount").alias("moved"),
        *extra_aggs,
    )


def customer_activity(accounts: DataFrame, postings: DataFrame) -> DataFrame:
    """Sum ``account_activity`` over the accounts of each customer who has postings."""
    account_totals = account_activity(postings)
    sum_exprs = (F.sum(name).alias(name) for name in account_totals.columns[1:])
    return (
        ledger.with_customer_id(account_totals, accounts)
        .groupBy("customer_id")
        .agg(*sum_exprs)
    )


def mean_amount() -> Column:
    """Return the unrounded mean posting amount."""
    return col("moved").cast("double") / col("posting_count")


def debit_share() -> Column:
    """Return the smoothed share of postings that are debits."""
    return _smoothed_share("debit_count", TYPICAL_DEBIT_SHARE)


def night_share() -> Column:
    """Return the smoothed share of postings made at night."""
    return _smoothed_share("night_count", TYPICAL_NIGHT_SHARE)


def log_money(col_name: str) -> Column:
    """Return ``ln(1 + x)`` of a balance. NaN becomes 0 and ``CENTS_LIMIT`` caps Infinity."""
    return log1p(least(nanvl(col_name, lit(0.0)), lit(CENTS_LIMIT)))


def _smoothed_share(count_col: str, prior_share: float) -> Column:
    """Return a share of postings, smoothed so that small samples do not give extreme values."""
    smoothed_count = zeroifnull(count_col) + prior_share * PRIOR_POSTINGS
    return smoothed_count / (zeroifnull("posting_count") + PRIOR_POSTINGS)
