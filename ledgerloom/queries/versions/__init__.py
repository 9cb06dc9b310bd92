"""Table versioning, time travel and point-in-time queries."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.entities import ACCOUNTS, CUSTOMERS, LINEAGE_COLUMNS
from ledgerloom.errors import SchemaMismatchError, UnknownVersionError
from ledgerloom.jobs.feeds import load_customer_batches
from ledgerloom.jobs.recovery import read_all_versions
from ledgerloom.jobs.silver import write_silver
from ledgerloom.jobs.storage_check import check_storage, overwrite_verified
from ledgerloom.operators.frames import union_with_label
from ledgerloom.plans import audit_trail
from ledgerloom.queries.inputs import QueryInputs, refused
from ledgerloom.sources.lake import Lake

log = logging.getLogger(__name__)


def overwrite_keep_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store funded accounts after schema enforcement rejects an overwrite with string balances."""
    inputs = QueryInputs(spark, data_dir)
    lake = Lake.temporary(spark)
    check_storage(lake)
    table = lake.silver(ACCOUNTS.name)
    overwrite_verified(table, inputs.accounts())
    with refused(SchemaMismatchError, table):
        table.overwrite(inputs.bronze(ACCOUNTS))
    commit = table.overwrite(table.read().filter("current_balance > 0"))
    return table.read().withColumn("version", lit(commit.version).cast("bigint"))


def read_every_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the customer table after each batch of the change feed."""
    inputs = QueryInputs(spark, data_dir)
    table = inputs.stored_silver(CUSTOMERS)
    loaded_at = table.current().committed_at
    load_customer_batches(table, inputs.customer_feed())
    log.info(
        "there were %d customers at %s", table.read_as_of(loaded_at).count(), loaded_at
    )
    with refused(UnknownVersionError, table):
        table.read(table.current().version + 1)
    return read_all_versions(table).select(
        "version", "customer_id", "email", "first_name", "last_name"
    )


def restore_replay_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers after a restore and after a rebuild, each followed by a full feed replay."""
    inputs = QueryInputs(spark, data_dir)
    lake = inputs.lake_with_silver(CUSTOMERS)
    feed_df = inputs.customer_feed()
    table = lake.silver(CUSTOMERS.name)

    def replay_feed() -> DataFrame:
        replayed_batches = lit(len(load_customer_batches(table, feed_df))).cast(
            "bigint"
        )
        version = lit(table.current().version).cast("bigint")
        customers_df = table.read().drop("address", *LINEAGE_COLUMNS)
        return customers_df.withColumns(
            {"version": version, "replayed_batches": replayed_batches}
        )

    table.restore(len(load_customer_batches(table, feed_df)) // 2)
    restored_df = replay_feed()
    write_silver(lake, CUSTOMERS, inputs.bronze(CUSTOMERS))
    return union_with_label(
        {"restored": restored_df, "rebuilt": replay_feed()}, "stage"
    )


def balances_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time balances per account type from the data available at each month end."""
    return audit_trail.compute_point_in_time_balances(
        QueryInputs(spark, data_dir).bronze(ACCOUNTS)
    )


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of customer emails and first names, with validity periods."""
    inputs = QueryInputs(spark, data_dir)
    return audit_trail.build_change_history(inputs.customers(), inputs.customer_feed())


def postings_email_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each posting to its customer's email as of the posting time."""
    inputs = QueryInputs(spark, data_dir)
    return audit_trail.join_emails_as_of(
        inputs.customers(), inputs.accounts(), inputs.postings(), inputs.customer_feed()
    )
