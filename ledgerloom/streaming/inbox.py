"""A streaming Parquet file source, and helpers to replay a table through it."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, pmod, when, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerloom.functions.times import epoch_micros
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.files import Location
from ledgerloom.sources.scratch import HIGH_COMPRESSION_CODEC, scratch_folder

NUM_REPLAY_BATCHES = 3


def read_inbox(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving under ``path``, at most ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path)


class StreamReplay:
    """Split a table into ``waves`` batches and feed them to a stream one at a time.

    By default rows are assigned to batches by hash, so they arrive far out of order. ``wave_of``
    overrides this with an expression for the batch index, from 0 to ``waves - 1``.

    The table is scanned once per batch, because a single partitioned write would sort and spill all
    of it. Both ``rows`` and ``wave_of`` must therefore be deterministic.
    """

    def __init__(
        self,
        rows: DataFrame,
        waves: int = NUM_REPLAY_BATCHES,
        wave_of: Column | None = None,
    ):
        spark = rows.sparkSession
        folder = Location(spark, scratch_folder(spark))
        self.waves, self._rows = waves, rows
        self._waiting = folder / "waiting"
        self._inbox = folder / "inbox"
        if wave_of is None:
            wave_of = pmod(xxhash64(*rows.columns), lit(waves))

        def stage_batch(batch_index: int) -> None:
            staging_dir = self._waiting / f"wave={batch_index}"
            rows.filter(wave_of == batch_index).write.parquet(
                staging_dir.path, compression=HIGH_COMPRESSION_CODEC
            )

        run_in_parallel(
            spark, (partial(stage_batch, batch_index) for batch_index in range(waves))
        )
        self._inbox.make_folder()
        self.stream = read_inbox(spark, self._inbox.path, rows.schema)

    def release(self, batch_index: int) -> None:
        """Move a staged batch into the inbox.

        An empty batch is delivered as an empty file so that it still triggers a micro-batch.
        """
        staging_dir = self._waiting / f"wave={batch_index}"
        inbox_dir = self._inbox / f"wave-{batch_index}"
        if staging_dir.exists():
            staging_dir.move_to(inbox_dir)
        else:
            self._rows.limit(0).write.parquet(inbox_dir.path)


def batch_by_time(
    rows: DataFrame, time_col: str, waves: int = NUM_REPLAY_BATCHES
) -> Column:
    """Return a ``StreamReplay`` batch index that splits ``rows`` by time into similar-sized batches."""
    quantiles = [i / waves for i in range(1, waves)]
    upper_bounds = (
        rows.agg(percentile_approx(epoch_micros(time_col), quantiles, 100)).first()[0]
        or []
    )
    return sum(
        (
            when(epoch_micros(time_col) > bound, 1).otherwise(0)
            for bound in upper_bounds
        ),
        lit(0),
    )


def replay(start: Callable[..., StreamingQuery], *sources: StreamReplay) -> None:
    """Release each batch from all sources, resume the query with ``start`` and await termination."""
    for batch_index in range(max(source.waves for source in sources)):
        for source in sources:
            source.release(batch_index)
        start(*(source.stream for source in sources)).awaitTermination()
