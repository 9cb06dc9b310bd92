"""Run a batch job on each micro-batch of a stream with exactly-once semantics."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.sources.files import Location
from ledgerloom.sources.history import Batch
from ledgerloom.sources.lake import Lake
from ledgerloom.sources.scratch import scratch_scope


def start(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    job: Callable[[Lake, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start the streaming query ``name``, or resume it from its checkpoint in the lake.

    ``every`` is the trigger interval (such as "1 minute"). By default the query processes all
    available data and stops. After a failure Spark replays the last micro-batch. Writes are
    idempotent: each table records the batch ID in its commit and skips batches it already applied.
    """
    checkpoint = lake.path("checkpoints", name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so they are only unique within its query ID.
        query_id = json.loads(
            Location(lake.spark, f"{checkpoint}/metadata").read_text()
        )["id"]
        with scratch_scope():
            job(lake.in_batch(Batch(f"{name}/{query_id}", batch_id)), batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint).start()
