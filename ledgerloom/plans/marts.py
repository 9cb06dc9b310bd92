"""The two gold marts and their audit report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, desc, lit, nanvl, zeroifnull

from ledgerloom.functions.money import stable_sum
from ledgerloom.functions.times import truncate_to_day
from ledgerloom.operators.frames import top_n_rows, union_all

AUDIT_ROWS = 5


def customer_360(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every customer with ``total_balance`` and ``number_of_accounts``, both 0 without accounts.

    Accounts are summed before the join, so a customer with millions of them is one row by then.
    A total that is NaN is reported as 0.0.
    """
    customer_totals = accounts.groupBy("customer_id").agg(
        stable_sum(col("current_balance")).alias("balance"),
        F.count("account_id").alias("held"),
    )
    return customers.join(customer_totals, "customer_id", "left").select(
        *customers.columns,
        zeroifnull(nanvl("balance", lit(0.0))).alias("total_balance"),
        zeroifnull("held").alias("number_of_accounts"),
    )


def daily_movements(transactions: DataFrame) -> DataFrame:
    """Compute the total amount and transaction count per day and unnormalized transaction type."""
    totals = transactions.groupBy(
        truncate_to_day("transaction_date").alias("day"), "transaction_type"
    ).agg(
        stable_sum(col("amount")).alias("daily_total_amount"),
        F.count("transaction_id").alias("transaction_count"),
    )
    return totals.select(
        movement_date("day").alias("movement_date"), *totals.columns[1:]
    )


def build_movement_lineage(bronze: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute bronze and silver row counts and the silver amount per day, type and source file.

    This traces each figure in the daily mart back to its source files.
    """
    group_columns = [
        movement_date("transaction_date").alias("movement_date"),
        "transaction_type",
    ]
    delivered = bronze.select(*group_columns, "source_file", lit(1).alias("delivered"))
    return (
        union_all(
            [delivered, transactions.select(*group_columns, "source_file", "amount")]
        )
        .groupBy("movement_date", "transaction_type", "source_file")
        .agg(
            F.count("delivered").alias("delivered_rows"),
            F.count("amount").alias("silver_rows"),
            zeroifnull(stable_sum(col("amount"))).alias("total_amount"),
        )
    )


def movement_date(column_name: str) -> Column:
    """Format a date or timestamp column as yyyy-MM-dd, the daily mart's date format."""
    return truncate_to_day(column_name).cast("string")


def richest_customers(customer_mart: DataFrame, count: int = AUDIT_ROWS) -> DataFrame:
    """Return the top ``count`` customers by total balance."""
    balances = customer_mart.select(
        "customer_id", "first_name", "last_name", "total_balance", "number_of_accounts"
    )
    return top_n_rows(
        balances, [desc("total_balance"), asc_nulls_last("customer_id")], count
    )


def earliest_movements(daily_mart: DataFrame, count: int = AUDIT_ROWS) -> DataFrame:
    """Return the earliest daily mart rows. Null and placeholder dates sort first and stand out."""
    return top_n_rows(
        daily_mart, [asc("movement_date"), asc("transaction_type")], count
    )
