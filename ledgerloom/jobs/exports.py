"""CSV export jobs. Results are read back from the files, so they match what consumers see."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.entities import CUSTOMERS
from ledgerloom.functions.text import single_line
from ledgerloom.functions.times import truncate_to_month
from ledgerloom.plans import ledger
from ledgerloom.sources.exports import new_export, write_csv


def export_customers(customers: DataFrame, root: str) -> DataFrame:
    """Export customers without lineage columns, one record per physical line."""
    df = customers.select(CUSTOMERS.schema.names)
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    with new_export(customers.sparkSession, root) as folder:
        return write_csv(
            df.withColumns({name: single_line(name) for name in string_cols}), folder
        )


def export_postings(postings: DataFrame, root: str) -> DataFrame:
    """Export postings partitioned by month, and return the manifest written alongside them.

    Control totals are computed from the exported files, so they reflect what was actually written.
    """
    with_month_df = postings.withColumn("month", truncate_to_month("transaction_date"))
    with new_export(postings.sparkSession, root) as folder:
        exported_df = write_csv(
            with_month_df, f"{folder}/postings", folders_by=["month"], line_breaks=True
        )
        manifest = exported_df.groupBy("month").agg(
            *ledger.turnover_aggregates(),
            F.min("transaction_date").alias("first_posting_at"),
            F.max("transaction_date").alias("last_posting_at"),
        )
        # The manifest has one row per month, so write it as a single file.
        single_partition_df = manifest.repartition(1).sortWithinPartitions("month")
        return write_csv(single_partition_df, f"{folder}/manifest")
