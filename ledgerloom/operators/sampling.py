"""Deterministic sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    lit,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.scratch import materialize

# Hashes are counted in 2^20 ranges. Ranges too high to be sampled from a large stratum are merged
# 2^12 at a time.
_RANGE_BITS = 20
_MERGED_RANGES = 1 << 12


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each stratum's ``n`` rows, adding ``stratum_size``.

    Each row's unique ``key`` is hashed with the seed, and the lowest hashes are selected. Instead
    of sorting a stratum, its hashes are counted per range. The counts show which ranges contain
    the sample, and only the rows in those ranges are ranked, each range separately.
    """
    fine_range = shiftrightunsigned("_draw", 64 - _RANGE_BITS)
    is_low_range = fine_range < 2 * (1 << _RANGE_BITS) / one_in
    range_id = when(is_low_range, fine_range).otherwise(
        fine_range.bitwiseOR(_MERGED_RANGES - 1)
    )
    key_hash = xxhash64(lit(seed).cast("bigint"), key)
    hashed_df = materialize(
        df.withColumn("_draw", key_hash).withColumn("_range", range_id)
    )

    stratum_window = Window.partitionBy(*strata)
    stratum_size = F.sum("count").over(stratum_window)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_range")) - col(
        "count"
    )
    quotas_df = materialize(
        hashed_df.groupBy(*strata, "_range")
        .count()
        .withColumns(
            {
                "stratum_size": stratum_size,
                "_quota": ceil(stratum_size / one_in) - preceding_count,
            }
        )
        .filter("_quota > 0")
    )
    rank_window = Window.partitionBy(*strata, "_range").orderBy("_draw", key)
    return (
        lookup_join(
            hashed_df, quotas_df.drop("count"), [*strata, "_range"], nulls_match=True
        )
        .withColumn("_rank", row_number().over(rank_window))
        .filter("_rank <= _quota")
        .select(*df.columns, "stratum_size")
    )
