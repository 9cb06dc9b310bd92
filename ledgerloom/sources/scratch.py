"""Materialization of intermediate results in the cluster's shared checkpoint directory.

Results are written as Parquet rather than cached, so they survive executor loss, support column
pruning, and have size statistics that Spark uses to decide whether to broadcast them.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from ledgerloom.sources.files import TemporaryFolder

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
# Ledger rows consist mostly of random IDs, which Snappy does not compress.
HIGH_COMPRESSION_CODEC = "zstd"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession) -> str:
    """Return the path of a new, empty temporary folder accessible to all executors.

    It is deleted when the enclosing ``scratch_scope`` exits or, without one, when the application
    ends.
    """
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that long-running jobs don't leak storage."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, computing it once and truncating its lineage."""
    path = f"{scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_count(
    df: DataFrame, codec: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, count("*").alias("rows")), codec
    )
    return materialized_df, observation.get["rows"]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return spark.sparkContext.getCheckpointDir()
