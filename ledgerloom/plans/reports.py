"""Management reports on products, customers and deposits."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    datediff,
    desc,
    expr,
    greatest,
    grouping,
    grouping_id,
    lit,
    zeroifnull,
)

from ledgerloom.functions.money import as_total, cents, safe_divide, total
from ledgerloom.functions.text import folded
from ledgerloom.functions.times import (
    truncate_to_day,
    truncate_to_month,
    calendar_months_between,
    time_literal,
)
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import group_size, row_number, with_window_measures
from ledgerloom.plans import ledger, marts
from ledgerloom.sources.scratch import materialize

DORMANCY_DAYS = 90


def movements_cube(accounts: DataFrame, postings: DataFrame) -> DataFrame:
    """Aggregate postings by month, account type and transaction type, with all subtotals.

    ``rollup_level`` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively). An account
    has one type, so distinct account counts are additive across account types. Only the other two
    dimensions need a distinct count, which halves the rows that a full cube would shuffle.
    """
    month = truncate_to_month("transaction_date").alias("month")
    additive_measures = [
        F.sum("posting_count").alias("posting_count"),
        total("amount").alias("amount"),
    ]
    account_totals = postings.groupBy("account_id", month, "transaction_type").agg(
        F.count("*").alias("posting_count"), total("amount").alias("amount")
    )
    enriched = lookup_join(
        account_totals,
        accounts.select("account_id", "account_type"),
        "account_id",
        "left",
    )

    non_additive_dims = ("month", "transaction_type")
    subsets = [non_additive_dims, non_additive_dims[:1], non_additive_dims[1:], ()]
    per_product = enriched.groupingSets(
        [("account_type", *subset) for subset in subsets],
        "month",
        "account_type",
        non_additive_dims[1],
    ).agg(
        grouping_id().alias("level"),
        *additive_measures,
        count_distinct("account_id").alias("held")
    )

    group_columns = ("level", *non_additive_dims)
    return (
        per_product.groupingSets(
            [(*group_columns, "account_type"), group_columns],
            *group_columns,
            "account_type"
        )
        .agg(
            grouping("account_type").alias("all_types"),
            *additive_measures,
            F.sum("held").alias("held")
        )
        .select(
            (col("level") + col("all_types") * 2).cast("int").alias("rollup_level"),
            "month",
            "account_type",
            "transaction_type",
            "posting_count",
            col("amount").alias("total_amount"),
            col("held").alias("account_count"),
        )
    )


def customer_activity(
    customers: DataFrame, accounts: DataFrame, postings: DataFrame
) -> DataFrame:
    """Summarize each customer's holdings and the recency, frequency and value of their postings."""
    day = truncate_to_day("transaction_date").alias("day")
    daily_account_totals = postings.groupBy("account_id", day).agg(
        *ledger.turnover_aggregates(),
        F.max("transaction_date").alias("last_posting_at")
    )
    activity = (
        ledger.with_customer_id(daily_account_totals, accounts)
        .groupBy("customer_id")
        .agg(
            F.sum("posting_count").alias("posting_count"),
            F.sum("credit_total").alias("credit_total"),
            F.sum("debit_total").alias("debit_total"),
            count_distinct("account_id").alias("active_accounts"),
            count_distinct("day").alias("active_days"),
            F.max("last_posting_at").alias("last_posting_at"),
        )
    )
    return (
        marts.customer_360(customers, accounts)
        .join(activity, "customer_id", "left")
        .select(
            "customer_id",
            "total_balance",
            "number_of_accounts",
            zeroifnull("posting_count").alias("posting_count"),
            as_total(col("credit_total")).alias("credit_total"),
            as_total(col("debit_total")).alias("debit_total"),
            zeroifnull("active_accounts").alias("active_accounts"),
            zeroifnull("active_days").alias("active_days"),
            "last_posting_at",
        )
    )


def top_customers_by_product(
    customers: DataFrame, accounts: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top ``count`` customers by balance for each normalized account type."""
    product_balances = (
        _with_cent_balance(accounts)
        .groupBy(folded("account_type").alias("product"), "customer_id")
        .agg(
            total("balance").alias("product_balance"),
            F.count("*").alias("account_count"),
        )
    )
    customer_names = customers.select("customer_id", "first_name", "last_name")
    # Spark pushes the row number limit down to each task before the shuffle.
    rank_window = Window.partitionBy("product").orderBy(
        desc("product_balance"), "customer_id"
    )
    return (
        product_balances.join(customer_names, "customer_id")
        .withColumn("position", F.row_number().over(rank_window))
        .filter(col("position") <= count)
        .select(
            "product",
            "position",
            *customer_names.columns,
            "product_balance",
            "account_count"
        )
    )


def balance_deciles(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each customer decile's share of total deposits, highest balances first."""
    customer_totals = (
        _with_cent_balance(accounts)
        .groupBy("customer_id")
        .agg(F.sum("balance").alias("held"))
    )
    balance = as_total(col("held"))
    balances = (
        customers.filter("customer_id IS NOT NULL")
        .join(customer_totals, "customer_id", "left")
        .select(
            "customer_id", balance.alias("balance"), (-balance).alias("richest_first")
        )
    )
    ranked = with_window_measures(
        materialize(balances),
        [],
        ["richest_first", "customer_id"],
        position=row_number(),
        customers=group_size(),
    )
    deciles = ranked.groupBy(
        expr("int(10 * (position - 1) div customers + 1) AS decile")
    ).agg(
        F.count("*").alias("customer_count"),
        F.min("balance").alias("min_balance"),
        F.max("balance").alias("max_balance"),
        total("balance").alias("total_balance"),
    )
    # Unpartitioned windows are safe here because there are at most ten rows.
    total_deposits = F.sum("total_balance").over(Window.partitionBy())
    cumulative_balance = F.sum("total_balance").over(Window.orderBy("decile"))
    return deciles.withColumns(
        {
            "balance_share": safe_divide(col("total_balance"), total_deposits),
            "cumulative_share": safe_divide(cumulative_balance, total_deposits),
        }
    )


def find_dormant_accounts(
    accounts: DataFrame,
    postings: DataFrame,
    reporting_date: date,
    dormancy_days: int = DORMANCY_DAYS,
) -> DataFrame:
    """Find accounts open but inactive for all ``dormancy_days`` before the reporting date."""
    cutoff_date = reporting_date - timedelta(days=dormancy_days)
    last_postings = (
        postings.filter(col("transaction_date") < time_literal(reporting_date))
        .groupBy("account_id")
        .agg(F.max("transaction_date").alias("last_posting_at"))
    )
    last_posting_date = truncate_to_day("last_posting_at")
    last_activity_date = greatest("opened_at", last_posting_date)
    idle_days = datediff(lit(reporting_date), coalesce(last_posting_date, "opened_at"))
    return (
        accounts.filter("account_id IS NOT NULL")
        .join(last_postings, "account_id", "left")
        .filter(last_activity_date.isNull() | (last_activity_date < lit(cutoff_date)))
        .select(
            "account_id",
            "customer_id",
            "current_balance",
            "last_posting_at",
            idle_days.alias("idle_days"),
        )
    )


def cohort_activity(
    customers: DataFrame, accounts: DataFrame, postings: DataFrame
) -> DataFrame:
    """Compute the share of each monthly signup cohort with postings in each month since signup."""
    cohort_members = customers.filter(
        "customer_id IS NOT NULL AND created_at IS NOT NULL"
    ).select("customer_id", truncate_to_month("created_at").alias("cohort_month"))
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    account_months = postings.select(
        "account_id", truncate_to_month("transaction_date").alias("month")
    )
    customer_months = ledger.with_customer_id(account_months.distinct(), accounts).drop(
        "account_id"
    )
    months_since_signup = calendar_months_between("month", "cohort_month").alias(
        "months_since_signup"
    )
    return (
        customer_months.distinct()
        .join(cohort_members, "customer_id")
        .filter("month >= cohort_month")
        .groupBy("cohort_month", months_since_signup)
        .agg(F.count("*").alias("active_customers"))
        .join(cohort_sizes, "cohort_month")
        .withColumn("active_share", col("active_customers") / col("cohort_size"))
    )


def _with_cent_balance(accounts: DataFrame) -> DataFrame:
    with_balance = accounts.withColumn("balance", cents(col("current_balance")))
    return with_balance.filter("balance IS NOT NULL")
