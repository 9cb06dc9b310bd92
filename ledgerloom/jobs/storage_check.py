"""Round-trip checks that data written to the lake reads back unchanged."""

from dataclasses import replace

from pyspark.sql import DataFrame

from ledgerloom.errors import IntegrityError
from ledgerloom.operators.compare import diff_rows
from ledgerloom.operators.frames import create_local_dataframe
from ledgerloom.sources.history import Commit
from ledgerloom.sources.lake import Lake
from ledgerloom.sources.tables import VersionedTable


def check_storage(lake: Lake) -> Commit:
    """Write and read back a two-row table to catch misconfiguration before a long job runs."""
    probe = create_local_dataframe(
        lake.spark, [(1, "written"), (2, "read back")], "id bigint, message string"
    )
    return overwrite_verified(lake.table("system", "storage_check"), probe)


def overwrite_verified(table: VersionedTable, df: DataFrame) -> Commit:
    """Overwrite a table, keeping its schema. Commit only if the written rows match ``df``."""

    def verify_round_trip(commit: Commit, written_df: DataFrame) -> None:
        if not diff_rows(df, written_df).isEmpty():
            raise IntegrityError(
                f"version {commit.version} of {table.path} reads back differently"
            )

    return replace(table, audit=verify_round_trip).overwrite(df)
