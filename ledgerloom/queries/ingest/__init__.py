"""File ingestion and export: bronze loads, landing file validation and CSV exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.entities import ACCOUNTS, CUSTOMERS, TRANSACTIONS, Entity
from ledgerloom.errors import SchemaMismatchError
from ledgerloom.functions.times import as_instant
from ledgerloom.jobs import bronze, exports
from ledgerloom.jobs.bronze import Source
from ledgerloom.operators.frames import create_local_dataframe
from ledgerloom.plans import deliveries
from ledgerloom.queries.inputs import QueryInputs, refused
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.lake import Lake
from ledgerloom.sources.landing import Deliveries
from ledgerloom.sources.scratch import scratch_folder


def bronze_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report of a bronze run that includes ``cards``, a source with no files."""
    customer_source, *other_sources = bronze.SOURCES
    sources = [customer_source, Source("cards"), *other_sources]
    landing_root = QueryInputs(spark, data_dir).landing_zone(
        [source.name for source in sources]
    )
    reports = bronze.run_bronze(Lake.temporary(spark), landing_root, sources)
    schema = "table_name string, status string, row_count bigint, file_count bigint"
    return create_local_dataframe(spark, reports, schema)


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record in the customer landing files, with lineage columns."""
    return _load_bronze(spark, data_dir, CUSTOMERS)


def bronze_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record in the account landing files, with lineage columns."""
    return _load_bronze(spark, data_dir, ACCOUNTS)


def bronze_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record in the transaction landing files, with lineage columns."""
    return _load_bronze(spark, data_dir, TRANSACTIONS)


def bronze_append_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-file stats for bronze transactions after running the same append twice."""
    inputs = QueryInputs(spark, data_dir)
    lake = Lake.temporary(spark)
    table = lake.bronze(TRANSACTIONS.name)
    write_history = partial(table.overwrite, inputs.bronze(TRANSACTIONS))
    land_files = partial(inputs.landing_zone, [TRANSACTIONS.name])
    _, landing_root = run_in_parallel(spark, [write_history, land_files])
    for _ in range(2):
        bronze.append_new_files(lake, landing_root, Source.of(TRANSACTIONS))
    with refused(SchemaMismatchError, table):
        table.append(inputs.bronze(ACCOUNTS))
    return bronze.get_file_load_stats(table, TRANSACTIONS.key)


def overwrite_replace_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload bronze transactions with the ``channel`` column that newer files include."""
    lake = Lake.temporary(spark)
    landing_root = QueryInputs(spark, data_dir).landing_zone([TRANSACTIONS.name])
    bronze.load_source(lake, landing_root, Source.of(TRANSACTIONS))
    commit = bronze.reload_with_added_fields(
        lake, landing_root, TRANSACTIONS, ["channel"]
    )
    rows = lake.bronze(TRANSACTIONS.name).read().drop("ingestion_timestamp")
    return rows.withColumn("version", lit(commit.version).cast("bigint"))


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each landing file from all of its values."""
    return deliveries.infer_schemas(_waiting(spark, data_dir))


def landing_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between landing file headers and the declared schemas."""
    return deliveries.detect_header_drift(_waiting(spark, data_dir))


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines quarantined by a strict load, each with its rejection reason."""
    lake = Lake.temporary(spark)
    bronze.load_with_validation(lake, _waiting(spark, data_dir))
    return lake.quarantine(bronze.MALFORMED_RECORDS).read()


def export_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export silver customers to CSV and read them back."""
    return exports.export_customers(
        QueryInputs(spark, data_dir).customers(), scratch_folder(spark)
    )


def export_postings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger to CSV and return the manifest of monthly control totals."""
    return exports.export_postings(
        QueryInputs(spark, data_dir).postings(), scratch_folder(spark)
    )


def _load_bronze(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    lake = Lake.temporary(spark)
    landing_root = QueryInputs(spark, data_dir).landing_zone([entity.name])
    bronze.load_source(lake, landing_root, Source.of(entity))
    rows = lake.bronze(entity.name).ensure(entity.bronze_schema).read()
    return rows.withColumn("ingestion_timestamp", as_instant("ingestion_timestamp"))


def _waiting(spark: SparkSession, data_dir: str) -> Deliveries:
    return Deliveries.from_lines(QueryInputs(spark, data_dir).landing_lines())
