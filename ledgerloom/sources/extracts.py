"""Readers for Parquet extracts: bronze history, landing files, change feeds and labels."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.entities import Entity
from ledgerloom.sources.lake import Lake

LANDING_LINES_SCHEMA = (
    "line_id bigint, folder string, file_name string, line_text string"
)
CUSTOMER_FEED_SCHEMA = (
    "change_id bigint, customer_id string, email string, first_name string, last_name string, "
    "created_at string, changed_at timestamp_ntz, batch_no int"
)
ACCOUNT_FEED_SCHEMA = (
    "change_id bigint, op string, account_id string, customer_id string, account_type string, "
    "current_balance string, opened_at date, changed_at timestamp_ntz, batch_no int"
)
RISK_LABELS_SCHEMA = (
    StructType()
    .add("customer_id", "string")
    .add("is_high_risk", "boolean")
    .add("reviewed_on", "date")
)
FRAUD_LABELS_SCHEMA = "transaction_id string, is_fraud boolean, reviewed_on date"


@dataclass(frozen=True)
class Extracts:
    """Reader for the tables at ``<folder>/<name>.parquet``, using explicit schemas.

    If ``folder`` is a lake root, its bronze tables take precedence over the ``raw_`` extracts.
    """

    spark: SparkSession
    folder: str

    def bronze(self, entity: Entity) -> DataFrame:
        """Read the entity's full ingestion history, including lineage columns."""
        table = Lake(self.spark, self.folder).bronze(entity.name)
        if table.exists():
            return table.read()
        return self._read(f"raw_{entity.name}", entity.bronze_schema)

    def landing_lines(self) -> DataFrame:
        """Read the contents of CSV files pending ingestion, one row per line."""
        return self._read("landing_lines", LANDING_LINES_SCHEMA)

    def customer_feed(self) -> DataFrame:
        return self._read("customer_updates", CUSTOMER_FEED_SCHEMA)

    def account_feed(self) -> DataFrame:
        return self._read("account_updates", ACCOUNT_FEED_SCHEMA)

    def risk_labels(self) -> DataFrame:
        return self._read("risk_labels", RISK_LABELS_SCHEMA)

    def fraud_labels(self) -> DataFrame:
        return self._read("fraud_labels", FRAUD_LABELS_SCHEMA)

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
