"""Shared inputs and helpers for the named queries."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from ledgerloom.entities import ACCOUNTS, CUSTOMERS, ENTITIES, TRANSACTIONS, Entity
from ledgerloom.errors import IntegrityError
from ledgerloom.jobs.silver import write_silver
from ledgerloom.plans import ledger, marts, silver
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.extracts import Extracts
from ledgerloom.sources.lake import Lake
from ledgerloom.sources.landing import unpack_lines
from ledgerloom.sources.scratch import scratch_folder
from ledgerloom.sources.tables import VersionedTable

log = logging.getLogger(__name__)


class QueryInputs(Extracts):
    """The extracts and their derived layers, as lazy DataFrames or tables in a temporary lake."""

    def silver(self, entity: Entity) -> DataFrame:
        return silver.build_silver_table(self.bronze(entity), entity)

    def customers(self) -> DataFrame:
        return self.silver(CUSTOMERS)

    def accounts(self) -> DataFrame:
        return self.silver(ACCOUNTS)

    def transactions(self) -> DataFrame:
        return self.silver(TRANSACTIONS)

    def postings(self) -> DataFrame:
        return ledger.to_postings(self.transactions())

    def customer_mart(self) -> DataFrame:
        return marts.customer_360(self.customers(), self.accounts())

    def landing_zone(self, folders: Sequence[str]) -> str:
        """Create a landing zone with the source files of ``folders`` and return its root path."""
        root = scratch_folder(self.spark)
        unpack_lines(self.landing_lines(), root, folders)
        return root

    def lake_with_bronze(self) -> Lake:
        """Create a lake that registers the extracts as bronze tables without copying them."""
        lake = Lake.temporary(self.spark)

        def register_bronze(entity: Entity) -> None:
            rows = self.bronze(entity)
            lake.bronze(entity.name).adopt(rows.inputFiles(), rows.schema)

        run_in_parallel(
            self.spark, (partial(register_bronze, entity) for entity in ENTITIES)
        )
        return lake

    def lake_with_silver(self, *entities: Entity) -> Lake:
        """Create a lake with the silver tables of ``entities`` at version 0."""
        lake = Lake.temporary(self.spark)
        run_in_parallel(
            self.spark,
            (partial(write_silver, lake, e, self.bronze(e)) for e in entities),
        )
        return lake

    def stored_silver(self, entity: Entity) -> VersionedTable:
        return self.lake_with_silver(entity).silver(entity.name)


@contextmanager
def refused(expected_error: type[Exception], table: VersionedTable) -> Iterator[None]:
    """Assert that the block raises ``expected_error`` and commits nothing to ``table``."""
    versions_before = table.history.versions()
    try:
        yield
    except expected_error as error:
        log.info("refused: %s", error)
    else:
        raise IntegrityError(
            f"{table.path}: expected a refusal with {expected_error.__name__}"
        )
    if table.history.versions() != versions_before:
        raise IntegrityError(f"{table.path}: a refused operation left a version behind")
