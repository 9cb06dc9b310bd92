"""CSV exports for downstream consumers outside the lake.

Each export is written to the next numbered directory under its root and supersedes the previous
one only when it is complete. Consumers therefore never see a partial export or a mix of two, and
exporting never deletes anything.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.files import Location
from ledgerloom.sources.landing import CSV_OPTIONS

_EXPORT_OPTIONS = {
    **CSV_OPTIONS,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_COMPLETE_MARKER = "_COMPLETE"


@contextmanager
def new_export(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield the next export directory and mark it complete if the block succeeds."""
    export_dir = _folder(
        spark, root, max(_list_export_numbers(spark, root), default=0) + 1
    )
    yield export_dir.path
    export_dir.publish(_COMPLETE_MARKER, "")


def find_latest_export(spark: SparkSession, root: str) -> str | None:
    """Return the path of the latest complete export, or None if there is none."""
    export_dirs = (
        _folder(spark, root, n)
        for n in sorted(_list_export_numbers(spark, root), reverse=True)
    )
    return next(
        (
            export_dir.path
            for export_dir in export_dirs
            if (export_dir / _COMPLETE_MARKER).exists()
        ),
        None,
    )


def write_csv(
    df: DataFrame,
    path: str,
    folders_by: Sequence[str] = (),
    *,
    line_breaks: bool = False,
) -> DataFrame:
    """Write UTF-8 CSV files with a header and read them back as a consumer would.

    Output is partitioned by ``folders_by``. Unless ``line_breaks`` enables multiline values, the
    reader requires one physical line per row.
    """
    df.write.options(**_EXPORT_OPTIONS, emptyValue="").partitionBy(*folders_by).csv(
        path
    )
    reader = df.sparkSession.read.options(
        **_EXPORT_OPTIONS, mode="FAILFAST", multiLine=line_breaks
    )
    return reader.schema(df.schema).csv(path)


def _folder(spark: SparkSession, root: str, export_number: int) -> Location:
    return Location(spark, root) / f"export-{export_number:06d}"


def _list_export_numbers(spark: SparkSession, root: str) -> list[int]:
    matches = (
        re.fullmatch(r"export-(\d+)", name) for name in Location(spark, root).names()
    )
    return [int(match[1]) for match in matches if match]
