"""Data quality: rejections, duplicates, orphans, profiles and reconciliation."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.entities import (
    ACCOUNTS,
    ENTITIES,
    CHILD_PARENT_PAIRS,
    TRANSACTIONS,
    Entity,
)
from ledgerloom.functions.times import truncate_to_day
from ledgerloom.jobs.orphans import enforce_integrity
from ledgerloom.jobs.quality import REJECTED_ROWS, quarantine_rejections
from ledgerloom.operators.frames import union_with_label, union_all
from ledgerloom.operators.profile import profile_columns
from ledgerloom.plans import integrity, ledger, marts, quality, silver
from ledgerloom.queries.inputs import QueryInputs


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows rejected by the silver rules, with the rejection reason and lineage."""
    lake = QueryInputs(spark, data_dir).lake_with_bronze()
    quarantine_rejections(lake)
    return lake.quarantine(REJECTED_ROWS).read()


def delivery_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing keys, duplicate keys and invalid values per source file."""
    return _union_entity_reports(spark, data_dir, quality.delivery_scorecard)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys, whether their rows conflict and whether a valid row was dropped."""
    return _union_entity_reports(spark, data_dir, quality.duplicate_keys)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, null count, minimum and maximum of each silver column."""
    return _union_entity_reports(
        spark,
        data_dir,
        lambda bronze_df, entity: profile_columns(
            silver.build_silver_table(bronze_df, entity)
        ),
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver accounts and transactions whose parent record is missing from silver."""
    inputs = QueryInputs(spark, data_dir)
    orphans = {
        child.name: integrity.find_orphans(
            inputs.silver(child), child.key, inputs.bronze(parent), parent
        )
        for child, parent in CHILD_PARENT_PAIRS
    }
    return union_with_label(orphans, "table_name")


def orphan_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest parent keys for orphaned foreign keys that differ only in padding or case."""
    inputs = QueryInputs(spark, data_dir)
    repairs = {
        child.name: integrity.suggest_key_repairs(
            inputs.silver(child), inputs.silver(parent), parent.key
        )
        for child, parent in CHILD_PARENT_PAIRS
    }
    return union_with_label(repairs, "table_name")


def silver_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove orphans and return the remaining silver transactions with their customer IDs."""
    lake = QueryInputs(spark, data_dir).lake_with_silver(*ENTITIES)
    enforce_integrity(lake)
    valid_df = lake.silver(TRANSACTIONS.name).read().select(TRANSACTIONS.schema.names)
    return ledger.with_customer_id(valid_df, lake.silver(ACCOUNTS.name).read())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily transaction row counts from bronze to gold."""
    inputs = QueryInputs(spark, data_dir)
    daily_mart_df = marts.daily_movements(inputs.transactions())
    return quality.reconcile_layers(inputs.bronze(TRANSACTIONS), daily_mart_df)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag per transaction date, to determine when a day can be closed."""
    return quality.compute_arrival_lags(
        QueryInputs(spark, data_dir).bronze(TRANSACTIONS)
    )


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's nightly loads, flagging missing loads and volume anomalies."""
    bronze_df = union_all(map(QueryInputs(spark, data_dir).bronze, ENTITIES))
    (last_load_date,) = bronze_df.agg(
        F.max(truncate_to_day("ingestion_timestamp"))
    ).first()
    return _union_entity_reports(
        spark, data_dir, lambda df, _: quality.build_load_calendar(df, last_load_date)
    )


def transaction_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrections that voided, repaired or changed a previously loaded transaction."""
    return quality.find_corrections(QueryInputs(spark, data_dir).bronze(TRANSACTIONS))


def timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver rows whose dates conflict with their parent's or their own ingestion time."""
    inputs = QueryInputs(spark, data_dir)
    return integrity.timeline_violations(*map(inputs.silver, ENTITIES))


def _union_entity_reports(
    spark: SparkSession,
    data_dir: str,
    build_report: Callable[[DataFrame, Entity], DataFrame],
) -> DataFrame:
    inputs = QueryInputs(spark, data_dir)
    reports = {
        entity.name: build_report(inputs.bronze(entity), entity) for entity in ENTITIES
    }
    return union_with_label(reports, "table_name")
