"""Full-load queries: silver tables, gold marts, the typed ledger and the audit report."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from ledgerloom import strict
from ledgerloom.entities import ACCOUNTS, CUSTOMERS, ENTITIES, TRANSACTIONS, Entity
from ledgerloom.errors import MissingTableError
from ledgerloom.jobs.gold import (
    CUSTOMER_360,
    DAILY_MOVEMENTS,
    POSTINGS,
    build_audit_report,
    run_gold,
)
from ledgerloom.jobs.load import run_load
from ledgerloom.jobs.silver import failed_table, run_silver, write_silver
from ledgerloom.operators.frames import (
    create_local_dataframe,
    union_with_label,
    union_all,
)
from ledgerloom.plans import marts
from ledgerloom.queries.inputs import QueryInputs
from ledgerloom.sources.lake import Lake

log = logging.getLogger(__name__)


def silver_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report of a silver run that includes ``cards``, which has no bronze table."""
    cards = replace(ACCOUNTS, name="cards")
    lake = QueryInputs(spark, data_dir).lake_with_bronze()
    schema = (
        "table_name string, status string, bronze_rows bigint, duplicate_rows bigint, "
        "invalid_rows bigint, silver_rows bigint"
    )
    return create_local_dataframe(
        spark, run_silver(lake, [CUSTOMERS, cards, ACCOUNTS, TRANSACTIONS]), schema
    )


def silver_declared_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deduplicated row with the first strict validation rule it fails, if any."""
    inputs = QueryInputs(spark, data_dir)
    lake = inputs.lake_with_bronze()
    risk_labels = inputs.risk_labels()
    lake.bronze(strict.RISK_LABELS_ENTITY.name).adopt(
        risk_labels.inputFiles(), risk_labels.schema
    )
    for report in run_silver(lake, strict.ENTITIES, keep_failed=True):
        log.info("%s", report)

    def read_valid_and_failed_rows(entity: Entity) -> DataFrame:
        rows = union_all(
            [lake.silver(entity.name).read(), failed_table(lake, entity).read()]
        )
        return rows.withColumn("row_key", col(entity.key))

    tables = {
        entity.name: read_valid_and_failed_rows(entity) for entity in strict.ENTITIES
    }
    rows = union_with_label(tables, "table_name")
    failed_rule_count = zeroifnull("broken_rules").alias("broken_rules")
    return rows.select(
        "table_name", "row_key", "clean_text", "failed_rule", failed_rule_count
    )


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each customer, if its normalized email is valid."""
    return QueryInputs(spark, data_dir).stored_silver(CUSTOMERS).read()


def silver_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each account, if its balance is a non-negative number."""
    return QueryInputs(spark, data_dir).stored_silver(ACCOUNTS).read()


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each transaction, if its amount is a positive number."""
    return QueryInputs(spark, data_dir).stored_silver(TRANSACTIONS).read()


def gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mart status and counts for two gold runs: without, then with, silver transactions."""
    inputs = QueryInputs(spark, data_dir)
    lake = inputs.lake_with_silver(CUSTOMERS, ACCOUNTS)
    outcomes = _attempt_gold_run(lake, 1)
    write_silver(lake, TRANSACTIONS, inputs.bronze(TRANSACTIONS))
    outcomes += _attempt_gold_run(lake, 2)
    schema = "attempt int, table_name string, status string, row_count bigint, item_count bigint"
    return create_local_dataframe(spark, outcomes, schema)


def gold_customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver customer with their total balance and number of accounts."""
    return (
        _build_lake_with_customer_mart(spark, data_dir).gold(CUSTOMER_360.name).read()
    )


def gold_daily_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount and count of silver transactions per day and type."""
    return (
        _build_lake_with_daily_mart(spark, data_dir).gold(DAILY_MOVEMENTS.name).read()
    )


def ledger_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed ledger: complete transactions with decimal amounts and a signed amount."""
    table = Lake.temporary(spark).gold(POSTINGS.name)
    table.overwrite(QueryInputs(spark, data_dir).postings(), layout=POSTINGS.layout)
    return table.read()


def landing_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files, stopping after silver and then resuming, and return both marts."""
    lake = Lake.temporary(spark)
    landing_root = QueryInputs(spark, data_dir).landing_zone(
        [entity.name for entity in ENTITIES]
    )
    # Create the tables first so a source with no files is empty instead of aborting the gold run.
    for entity in ENTITIES:
        lake.bronze(entity.name).ensure(entity.bronze_schema)
    run_load(lake, landing_root, number=1, through="silver")
    log.info("rows per table: %s", run_load(lake, landing_root, number=1))
    customers = lake.gold(CUSTOMER_360.name).read()
    customers = customers.select(
        "customer_id", lit(None).cast("string"), "total_balance", "number_of_accounts"
    )
    columns = ("row_key", "transaction_type", "total_amount", "item_count")
    marts_by_name = {
        CUSTOMER_360.name: customers.toDF(*columns),
        DAILY_MOVEMENTS.name: lake.gold(DAILY_MOVEMENTS.name).read().toDF(*columns),
    }
    return union_with_label(marts_by_name, "table_name")


def audit_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five customers with the highest total balance in the stored mart."""
    return build_audit_report(_build_lake_with_customer_mart(spark, data_dir))[
        CUSTOMER_360.name
    ]


def audit_daily_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the stored daily mart."""
    return build_audit_report(_build_lake_with_daily_mart(spark, data_dir))[
        DAILY_MOVEMENTS.name
    ]


def _build_lake_with_customer_mart(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.temporary(spark)
    lake.gold(CUSTOMER_360.name).overwrite(QueryInputs(spark, data_dir).customer_mart())
    return lake


def _build_lake_with_daily_mart(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.temporary(spark)
    transactions = QueryInputs(spark, data_dir).transactions()
    lake.gold(DAILY_MOVEMENTS.name).overwrite(marts.daily_movements(transactions))
    return lake


def _attempt_gold_run(lake: Lake, attempt: int) -> list[tuple]:
    try:
        run_gold(lake)
        status = "written"
    except MissingTableError as error:
        log.warning("gold run aborted: %s", error)
        status = "aborted"
    outcomes = []
    count_columns = {
        CUSTOMER_360.name: "number_of_accounts",
        DAILY_MOVEMENTS.name: "transaction_count",
    }
    for name, count_column in count_columns.items():
        table, counts = lake.gold(name), (0, 0)
        if table.exists():
            counts = (
                table.read().agg(count("*"), zeroifnull(F.sum(count_column))).first()
            )
        outcomes.append((attempt, name, status, *counts))
    return outcomes
