"""Postings: the strictly typed ledger used by statements, reports and risk signals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, hour, when

from ledgerloom.functions.money import CENTS_LIMIT, HALF_CENT, cents, total
from ledgerloom.operators.joins import lookup_join

CREDIT, DEBIT = "Credit", "Debit"
NIGHT_END_HOUR = 6


def to_postings(transactions: DataFrame) -> DataFrame:
    """Return valid transactions with a decimal amount, normalized type and ``signed_amount``."""
    raw_type = col("transaction_type")
    complete = transactions.filter(
        "transaction_id IS NOT NULL AND account_id IS NOT NULL AND transaction_date IS NOT NULL"
    )
    # Equivalent to cents(amount) > 0, but avoids converting each amount twice.
    is_valid_amount = (col("amount") >= HALF_CENT) & (col("amount") < CENTS_LIMIT)
    normalized = complete.filter(
        is_valid_amount & raw_type.rlike(rf"(?i)^ *({CREDIT}|{DEBIT}) *\z")
    ).select(
        "transaction_id",
        "account_id",
        cents(col("amount")).alias("amount"),
        when(raw_type.rlike(f"(?i){DEBIT}"), DEBIT)
        .otherwise(CREDIT)
        .alias("transaction_type"),
        "transaction_date",
    )
    signed_amount = when(is_debit(), -col("amount")).otherwise(col("amount"))
    return normalized.withColumn("signed_amount", signed_amount)


def is_debit() -> Column:
    return col("transaction_type") == DEBIT


def is_at_night() -> Column:
    return hour("transaction_date") < NIGHT_END_HOUR


def select_debits(postings: DataFrame) -> DataFrame:
    """Return the id, account, amount and timestamp of each debit posting."""
    return postings.filter(is_debit()).drop("transaction_type", "signed_amount")


def turnover_aggregates() -> list[Column]:
    """Return aggregate expressions for ``posting_count``, ``credit_total`` and ``debit_total``."""
    return [
        count("*").alias("posting_count"),
        total(when(~is_debit(), col("amount"))).alias("credit_total"),
        total(when(is_debit(), col("amount"))).alias("debit_total"),
    ]


def with_customer_id(
    df: DataFrame, accounts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``customer_id`` by joining on ``account_id`` to the accounts that have an owner.

    Unmatched rows are dropped by default. A left join keeps them with a null ``customer_id``.
    """
    account_owners = accounts.select("account_id", "customer_id").filter(
        "customer_id IS NOT NULL"
    )
    return lookup_join(df, account_owners, "account_id", how)
