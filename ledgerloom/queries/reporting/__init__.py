"""Reporting: the dimensional model, statements and management reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from ledgerloom.entities import ACCOUNTS
from ledgerloom.functions.times import time_literal
from ledgerloom.jobs import star
from ledgerloom.plans import dimensions, reports, silver, statements
from ledgerloom.queries.inputs import QueryInputs
from ledgerloom.sources.lake import Lake

REPORTING_DATE = date(2026, 1, 1)
FIRST_DIMENSION_LOAD = date(2025, 7, 1)


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the postings fact table and join it to the date, account and customer dimensions."""
    inputs = QueryInputs(spark, data_dir)
    lake = Lake.temporary(spark)
    star.run_star(lake, inputs.customers(), inputs.accounts(), inputs.postings())
    return star.read_star(lake)


def gold_dim_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account dimension with surrogate keys from a mid-year load and a second load."""
    lake = Lake.temporary(spark)
    bronze_df = QueryInputs(spark, data_dir).bronze(ACCOUNTS)
    first_load_df = bronze_df.filter(
        col("ingestion_timestamp") < time_literal(FIRST_DIMENSION_LOAD)
    )
    first_commit = star.load_dimension(
        lake, dimensions.ACCOUNT, silver.build_silver_table(first_load_df, ACCOUNTS)
    )
    star.load_dimension(
        lake, dimensions.ACCOUNT, silver.build_silver_table(bronze_df, ACCOUNTS)
    )

    table = lake.gold(dimensions.ACCOUNT.table)
    first_keys_df = table.read(first_commit.version).selectExpr(
        "account_id", "account_key AS first_load_key"
    )
    members_df = (
        table.read()
        .filter("account_id IS NOT NULL")
        .join(first_keys_df, "account_id", "left")
    )
    return members_df.select(
        "account_id",
        "account_key",
        "first_load_key",
        *dimensions.ACCOUNT.attributes,
        isnotnull("first_load_key").alias("in_first_load"),
        "is_active",
    )


def movements_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate postings by month, account type and transaction type, with all subtotals."""
    inputs = QueryInputs(spark, data_dir)
    return reports.movements_cube(inputs.accounts(), inputs.postings())


def daily_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily inflow, outflow and net flow, with trailing-week and cumulative totals."""
    return statements.daily_cash_flow(QueryInputs(spark, data_dir).postings())


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting with its line number and its account's running net movement."""
    return statements.running_balances(QueryInputs(spark, data_dir).postings())


def account_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly account statements with opening and closing balances, including inactive months."""
    return statements.monthly_statements(QueryInputs(spark, data_dir).postings())


def customer_activity_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's holdings and recency, frequency and monetary (RFM) metrics."""
    inputs = QueryInputs(spark, data_dir)
    return reports.customer_activity(
        inputs.customers(), inputs.accounts(), inputs.postings()
    )


def top_customers_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by balance for each account type."""
    inputs = QueryInputs(spark, data_dir)
    return reports.top_customers_by_product(inputs.customers(), inputs.accounts())


def balance_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer balance decile's share of total deposits."""
    inputs = QueryInputs(spark, data_dir)
    return reports.balance_deciles(inputs.customers(), inputs.accounts())


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with no postings in the 90 days before ``REPORTING_DATE``."""
    inputs = QueryInputs(spark, data_dir)
    return reports.find_dormant_accounts(
        inputs.accounts(), inputs.postings(), REPORTING_DATE
    )


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each sign-up cohort that transacts in each subsequent month."""
    inputs = QueryInputs(spark, data_dir)
    return reports.cohort_activity(
        inputs.customers(), inputs.accounts(), inputs.postings()
    )
