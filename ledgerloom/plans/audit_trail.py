"""Point-in-time views, reconstructed from the load history and the change feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lead,
    lit,
    struct,
)

from ledgerloom.entities import ACCOUNTS, LINEAGE_COLUMNS
from ledgerloom.functions.money import cents, total
from ledgerloom.functions.times import epoch_micros, truncate_to_month
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import (
    next_row,
    row_number,
    previous_row,
    with_window_measures,
)
from ledgerloom.operators.survivors import keep_latest
from ledgerloom.operators.temporal import as_of_join
from ledgerloom.plans import ledger, silver
from ledgerloom.plans.customer_feed import MUTABLE_COLUMNS
from ledgerloom.sources.scratch import materialize

STATE_ORDER = ["changed_at", "change_id"]

_MIN_TIMESTAMP = -(2**63)


def compute_point_in_time_balances(bronze: DataFrame) -> DataFrame:
    """Compute account counts and balances per type, as silver would have shown at each month end.

    The silver rules are not rerun per month. Each account's last version in a month is valid until
    its next one, and these validity periods are aggregated before being exploded into months.
    """
    loads_df = bronze.withColumn("since", truncate_to_month("ingestion_timestamp"))
    months = loads_df.agg(collect_set("since")).scalar()
    # The window runs after deduplication, so it sees at most one row per account and month.
    valid_until = lead("since").over(Window.partitionBy("account_id").orderBy("since"))
    states_df = keep_latest(
        loads_df, ["account_id", "since"], LINEAGE_COLUMNS
    ).withColumn("until", valid_until)
    periods_df = (
        silver.filter_valid_rows(states_df, ACCOUNTS)
        .groupBy("account_type", "since", "until")
        .agg(
            count("*").alias("accounts"),
            total(cents(col("current_balance"))).alias("held"),
        )
    )
    return (
        periods_df.withColumn("months", months)
        .withColumn("month", explode("months"))
        .filter("month >= since AND (until IS NULL OR month < until)")
        .groupBy("month", "account_type")
        .agg(
            F.sum("accounts").alias("account_count"),
            total("held").alias("total_balance"),
        )
    )


def build_customer_states(
    customers: DataFrame, feed: DataFrame, *columns: str
) -> DataFrame:
    """Union each customer's silver values (null ``STATE_ORDER``) with their timestamped changes."""
    changes_df = feed.filter("changed_at IS NOT NULL").select(
        "customer_id", *columns, *STATE_ORDER
    )
    states_df = union_all(
        [customers.select("customer_id", *columns), changes_df.distinct()]
    )
    return states_df.filter("customer_id IS NOT NULL")


def build_change_history(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's email and first name."""
    states_df = materialize(build_customer_states(customers, feed, *MUTABLE_COLUMNS))
    lagged_df = with_window_measures(
        states_df, ["customer_id"], STATE_ORDER, before=previous_row(*MUTABLE_COLUMNS)
    )
    changed_df = lagged_df.filter(
        ~struct(*MUTABLE_COLUMNS).eqNullSafe(col("before"))
    ).drop("before")
    periods_df = with_window_measures(
        materialize(changed_df),
        ["customer_id"],
        STATE_ORDER,
        state_no=row_number(),
        after=next_row("changed_at"),
    )
    return periods_df.select(
        "customer_id",
        col("state_no").cast("int"),
        *MUTABLE_COLUMNS,
        col("changed_at").alias("valid_from"),
        col("after.changed_at").alias("valid_to"),
        col("after").isNull().alias("is_current"),
    )


def join_emails_as_of(
    customers: DataFrame, accounts: DataFrame, postings: DataFrame, feed: DataFrame
) -> DataFrame:
    """Join each posting of a known customer to their email as of the transaction time."""
    customer_accounts_df = lookup_join(
        accounts, customers.select("customer_id"), "customer_id", "semi"
    )
    postings = ledger.with_customer_id(postings, customer_accounts_df)
    joined_df = as_of_join(
        materialize(
            postings.select("transaction_id", "customer_id", "transaction_date")
        ),
        epoch_micros("transaction_date"),
        materialize(build_customer_states(customers, feed, "email")),
        coalesce(epoch_micros("changed_at"), lit(_MIN_TIMESTAMP)),
        "customer_id",
        ["change_id", "email"],
    )
    as_of_cols = {
        "email_on_file": col("as_of.email"),
        "change_id": col("as_of.change_id"),
    }
    return joined_df.withColumns(as_of_cols).drop("as_of")
