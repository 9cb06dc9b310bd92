"""Approximate aggregations with known error bounds, and audit sampling."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import estimates
from ledgerloom.queries.inputs import QueryInputs


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts with postings per day, per month and overall."""
    return estimates.active_accounts(QueryInputs(spark, data_dir).postings())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of amounts per month and type."""
    return estimates.amount_quantiles(QueryInputs(spark, data_dir).postings())


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's heavy-hitter accounts, with estimated posting counts."""
    return estimates.busiest_accounts(QueryInputs(spark, data_dir).postings())


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of postings, stratified by month and type."""
    return estimates.audit_sample(
        QueryInputs(spark, data_dir).postings(), one_in=100, seed=1
    )
