"""Streaming ingestion of CSV files into append-only bronze tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.entities import Entity
from ledgerloom.sources.lake import Lake
from ledgerloom.sources.landing import read_records, with_load_time
from ledgerloom.streaming.runner import start


def stream_bronze(
    lake: Lake, landing_root: str, entity: Entity, every: str | None = None
) -> StreamingQuery:
    """Append each file that lands in the entity's folder to its bronze table, exactly once."""

    def append_batch(lake: Lake, batch_df: DataFrame) -> None:
        lake.bronze(entity.name).append(with_load_time(batch_df, datetime.now(UTC)))

    lake.bronze(entity.name).ensure(entity.bronze_schema)
    source_path = f"{landing_root}/{entity.name}"
    stream_df = read_records(lake.spark, source_path, entity.schema, as_stream=True)
    return start(lake, f"bronze_{entity.name}", stream_df, append_batch, every)
