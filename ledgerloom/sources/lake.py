"""Data lake tables, addressed by layer and name under one root directory."""

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from ledgerloom.sources.history import Batch
from ledgerloom.sources.scratch import scratch_folder
from ledgerloom.sources.tables import VersionedTable


@dataclass(frozen=True)
class Lake:
    """Tables stored at ``<root>/<layer>/<name>``. Rejected rows go to the ``quarantine`` layer."""

    spark: SparkSession
    root: str
    batch: Batch | None = None

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared checkpoint directory, kept until application exit."""
        return cls(spark, scratch_folder(spark))

    def in_batch(self, batch: Batch) -> "Lake":
        """Return a view with idempotent writes: each table commits at most once for ``batch``."""
        return replace(self, batch=batch)

    def path(self, layer: str, name: str) -> str:
        return f"{str(self.root).rstrip('/')}/{layer}/{name}"

    def table(self, layer: str, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(layer, name), self.batch)

    def bronze(self, name: str) -> VersionedTable:
        return self.table("bronze", name)

    def silver(self, name: str) -> VersionedTable:
        return self.table("silver", name)

    def gold(self, name: str) -> VersionedTable:
        return self.table("gold", name)

    def quarantine(self, name: str) -> VersionedTable:
        return self.table("quarantine", name)
