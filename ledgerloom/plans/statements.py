"""Bank-wide daily cash flow, and per-account running balances and monthly statements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    lead,
    lit,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from ledgerloom.functions.money import as_total
from ledgerloom.functions.times import (
    truncate_to_day,
    truncate_to_month,
    calendar_months_between,
)
from ledgerloom.operators.ordered import row_number, running_sum, with_window_measures
from ledgerloom.plans import ledger
from ledgerloom.sources.scratch import materialize


def daily_cash_flow(postings: DataFrame) -> DataFrame:
    """Compute daily credit and debit totals, with daily, trailing 7-day and cumulative net flow."""
    day = truncate_to_day("transaction_date").alias("movement_date")
    daily_totals = (
        postings.groupBy(day).agg(*ledger.turnover_aggregates()).drop("posting_count")
    )
    net = col("credit_total") - col("debit_total")
    # An unpartitioned window is safe here: there is one row per day, however large the ledger.
    day_window = Window.orderBy(unix_date("movement_date"))
    return daily_totals.withColumns(
        {
            "net_flow": as_total(net),
            "net_flow_7d": as_total(
                F.sum(net).over(day_window.rangeBetween(-6, Window.currentRow))
            ),
            "cumulative_net_flow": as_total(F.sum(net).over(day_window)),
        }
    )


def running_balances(postings: DataFrame) -> DataFrame:
    """Return each posting with its line number and running balance within its account."""
    posting_rows = postings.select(
        "transaction_id", "account_id", "transaction_date", "signed_amount"
    )
    return with_window_measures(
        materialize(posting_rows),
        ["account_id"],
        ["transaction_date", "transaction_id"],
        line_no=row_number(),
        running_balance=running_sum("signed_amount"),
    ).withColumn("running_balance", as_total(col("running_balance")))


def monthly_statements(postings: DataFrame) -> DataFrame:
    """Build a statement per account for every month from its first posting to its last.

    Each active month is exploded to fill the gap that follows it, which avoids a calendar join.
    """
    monthly_totals = postings.groupBy(
        "account_id", truncate_to_month("transaction_date").alias("active_month")
    ).agg(*ledger.turnover_aggregates())
    # The window runs over at most one row per account and month.
    month_window = Window.partitionBy("account_id").orderBy("active_month")
    net = col("credit_total") - col("debit_total")
    gap_months = zeroifnull(calendar_months_between("next_month", "active_month") - 1)
    is_active = col("later") == 0
    return (
        monthly_totals.withColumn("closing", F.sum(net).over(month_window))
        .withColumn("next_month", lead("active_month").over(month_window))
        .withColumn("later", explode(sequence(lit(0), gap_months)))
        .select(
            "account_id",
            add_months("active_month", "later").alias("month"),
            when(is_active, col("posting_count")).otherwise(0).alias("posting_count"),
            as_total(when(is_active, col("credit_total"))).alias("credit_total"),
            as_total(when(is_active, col("debit_total"))).alias("debit_total"),
            as_total(col("closing") - as_total(when(is_active, net))).alias(
                "opening_balance"
            ),
            as_total(col("closing")).alias("closing_balance"),
        )
    )
