"""Surrogate key generation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lit, pmod, row_number, xxhash64

_NUM_BUCKETS = 4096


def with_surrogate_key(
    df: DataFrame, natural_key: str, output_col: str, after: int = 0
) -> DataFrame:
    """Add a unique bigint key greater than ``after`` to rows with a unique ``natural_key``.

    Rows are hashed into buckets and numbered within each bucket, and the buckets are interleaved.
    Unlike a hash the keys cannot collide, unlike a global row number they need no global sort,
    and a retried task assigns the same keys again.
    """
    bucket = pmod(xxhash64(natural_key), lit(_NUM_BUCKETS))
    bucket_row_number = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy(natural_key))
        .cast("bigint")
    )
    return df.withColumn(
        output_col, (bucket_row_number - 1) * _NUM_BUCKETS + bucket + (after + 1)
    )
