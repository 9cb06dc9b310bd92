"""Sampling, and estimates from mergeable sketches whose shuffle does not grow with ledger size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from ledgerloom.functions.times import truncate_to_day, truncate_to_month
from ledgerloom.operators.sampling import stratified_sample

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# This many counters keep the count error below 0.0004 of the month's postings. A threshold of
# 0.0015 therefore reports every account with a share of at least 0.002 and none below 0.001.
FREQUENT_ITEM_COUNTERS = 10_000
HEAVY_HITTER_SHARE = 0.0015


def active_accounts(postings: DataFrame) -> DataFrame:
    """Estimate distinct accounts per day, per month and overall by merging daily HLL sketches."""
    daily_sketches = postings.groupBy(
        truncate_to_day("transaction_date").alias("day")
    ).agg(
        count("*").alias("postings"),
        hll_sketch_agg(xxhash64("account_id"), DISTINCT_SKETCH_BITS).alias("accounts"),
    )
    period_counts = (
        daily_sketches.withColumn("month", truncate_to_month("day"))
        .rollup("month", "day")
        .agg(
            F.sum("postings").alias("posting_count"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("active_accounts"),
        )
    )
    grain = (
        when(isnotnull("day"), "day").when(isnotnull("month"), "month").otherwise("all")
    )
    return period_counts.select(
        grain.alias("grain"),
        coalesce("day", "month").alias("period_start"),
        "posting_count",
        "active_accounts",
    )


def amount_quantiles(postings: DataFrame) -> DataFrame:
    """Compute approximate amount quantiles per month and transaction type."""
    estimates = percentile_approx("amount", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return postings.groupBy(
        truncate_to_month("transaction_date").alias("month"), "transaction_type"
    ).agg(
        count("*").alias("posting_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def busiest_accounts(postings: DataFrame) -> DataFrame:
    """Find accounts estimated to have at least ``HEAVY_HITTER_SHARE`` of a month's postings."""
    top_k = int(2 / HEAVY_HITTER_SHARE)
    monthly_top_k = postings.groupBy(
        truncate_to_month("transaction_date").alias("month")
    ).agg(
        expr(f"approx_top_k(account_id, {top_k}, {FREQUENT_ITEM_COUNTERS})").alias(
            "frequent"
        ),
        count("*").alias("month_postings"),
    )
    return monthly_top_k.select(
        "month",
        inline("frequent").alias("account_id", "estimated_postings"),
        "month_postings",
    ).filter(col("estimated_postings") >= col("month_postings") * HEAVY_HITTER_SHARE)


def audit_sample(postings: DataFrame, one_in: int = 100, seed: int = 1) -> DataFrame:
    """Deterministically sample exactly one in ``one_in`` postings, stratified by month and type."""
    month = truncate_to_month("transaction_date").alias("month")
    population = postings.select(
        "transaction_id", month, "transaction_type", "account_id", "amount"
    )
    return stratified_sample(
        population, ["month", "transaction_type"], "transaction_id", one_in, seed
    )
