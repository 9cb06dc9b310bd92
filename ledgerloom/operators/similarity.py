"""Set similarity self-join that avoids an all-pairs comparison.

1. Identical sets are deduplicated, so that any number of duplicates costs one comparison.
2. MinHash LSH banding (Broder 1997; Indyk and Motwani 1998) puts similar sets into shared buckets.
3. Sets in a small bucket become candidate pairs. Sets in a large bucket, such as those that share
   a placeholder value, go through an exact prefix filter instead (Xiao et al. 2008), which pairs
   them only on combinations of their rarest elements. Nothing is dropped because of bucket size.
4. Every candidate pair is verified by computing its exact Jaccard similarity.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    get,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from ledgerloom.operators.frames import union_all, with_column_once
from ledgerloom.operators.joins import lookup_join, tiled_join
from ledgerloom.session import get_shuffle_partitions
from ledgerloom.sources.scratch import materialize

HASHES_PER_BAND = 8
# The probability of missing a pair exactly at the threshold; it falls quickly above the threshold.
FALSE_NEGATIVE_RATE = 0.003
LARGE_BUCKET_THRESHOLD = 50

_EPSILON = 1e-9
# (elements per signature, min set size, max set size). Larger sets use fewer elements to limit the
# number of combinations; tiny sets use fewer because they can match with a smaller overlap.
_COMBINATIONS = ((1, 1, 5), (3, 6, 64), (2, 65, 250), (1, 251, math.inf))


def find_similar_pairs(
    items_df: DataFrame,
    threshold: float,
    large_bucket_threshold: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return pairs ``id_a < id_b`` with a Jaccard ``similarity`` of at least ``threshold``.

    ``items_df`` has a unique ``id`` and ``elements``, a sorted array without duplicates. Empty
    sets match nothing, and pairs of identical sets are never missed.
    """
    if not 0.5 <= threshold < 1:
        raise ValueError("the threshold must be at least 0.5 and below 1")
    digest = unhex(sha2(to_json("elements"), 256)).alias("digest")
    items_df = materialize(
        items_df.filter(F.size("elements") > 0).select("id", "elements", digest)
    )
    sets_df = materialize(
        items_df.groupBy("digest")
        .agg(first("elements").alias("elements"), count("*").alias("copies"))
        .withColumn("set_id", monotonically_increasing_id())
    )

    buckets_df = materialize(_find_shared_buckets(sets_df, threshold))
    is_large_bucket = col("occupants") > large_bucket_threshold
    candidates_df = _generate_bucket_pairs(buckets_df.filter(~is_large_bucket))
    large_buckets_df = buckets_df.filter(is_large_bucket)
    if not large_buckets_df.isEmpty():
        large_bucket_sets_df = sets_df.join(
            large_buckets_df.select("set_id").distinct(), "set_id"
        )
        candidates_df = candidates_df.unionByName(
            find_prefix_filter_candidates(large_bucket_sets_df, threshold)
        )

    self_pairs_df = sets_df.filter("copies > 1").selectExpr(
        "set_id AS set_id_a", "set_id AS set_id_b"
    )
    scored_df = _compute_jaccard_similarity(
        candidates_df.distinct().unionByName(self_pairs_df), sets_df
    )
    return _expand_to_item_pairs(
        materialize(scored_df.filter(col("similarity") >= threshold)), items_df
    )


def _suffix_columns(df: DataFrame, suffix: str, *shared_cols: str) -> DataFrame:
    """Append ``suffix`` to every column name except those in ``shared_cols``."""
    return df.toDF(
        *(name if name in shared_cols else f"{name}_{suffix}" for name in df.columns)
    )


def _find_shared_buckets(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Return ``set_id``, ``bucket`` and ``occupants`` for LSH buckets with more than one set."""
    num_bands = math.ceil(
        math.log(FALSE_NEGATIVE_RATE) / math.log1p(-(threshold**HASHES_PER_BAND))
    )
    min_hashes = (
        F.min(xxhash64("draw", lit(hash_index)))
        for hash_index in range(HASHES_PER_BAND)
    )
    # Repartition by set before exploding, so the aggregation needs no further shuffle.
    buckets_df = (
        sets_df.repartition(get_shuffle_partitions(sets_df.sparkSession), "set_id")
        .select("set_id", explode("elements").alias("element"))
        .select("set_id", xxhash64("element").alias("element"))
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .withColumn("draw", xxhash64("element", "band"))
        .groupBy("set_id", "band")
        .agg(xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )
    buckets_df = materialize(buckets_df)
    bucket_sizes_df = buckets_df.groupBy("bucket").agg(count("*").alias("occupants"))
    return lookup_join(buckets_df, bucket_sizes_df.filter("occupants > 1"), "bucket")


def _generate_bucket_pairs(small_buckets_df: DataFrame) -> DataFrame:
    members_df = small_buckets_df.select("bucket", "set_id")
    pairs_df = _suffix_columns(members_df, "a", "bucket").join(
        _suffix_columns(members_df, "b", "bucket"), "bucket"
    )
    return pairs_df.filter("set_id_a < set_id_b").drop("bucket")


def find_prefix_filter_candidates(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Return a superset of the similar pairs in ``sets_df`` (``set_id``, ``elements``).

    With each set's elements sorted by ascending frequency, two similar sets must have their first
    few shared elements early enough for the rest to reach the required overlap. Sets are joined
    on combinations of these prefix elements, because unrelated sets often share one rare element
    but hardly ever three. The result may contain duplicate pairs.
    """
    elements_df = sets_df.select("set_id", explode("elements").alias("element"))
    elements_by_frequency = sort_array(
        collect_list(struct("count", xxhash64("element").alias("id")))
    )
    sorted_sets_df = materialize(
        lookup_join(elements_df, elements_df.groupBy("element").count(), "element")
        .repartition(get_shuffle_partitions(sets_df.sparkSession), "set_id")
        .groupBy("set_id")
        .agg(
            elements_by_frequency["id"].alias("elements"),
            count("*").cast("int").alias("size"),
        )
    )
    # The smaller set of a pair determines the signature width, so sets also use smaller sets' widths.
    size = col("size")
    signatures_df = materialize(
        union_all(
            _generate_signatures(
                sorted_sets_df.filter(size.between(min_size, max_size / threshold + 1)),
                width,
                threshold,
            )
            for width, min_size, max_size in _COMBINATIONS
        )
    )
    signature_counts_df = signatures_df.groupBy("signature").count().filter("count > 1")
    shared_signatures_df = lookup_join(signatures_df, signature_counts_df, "signature")
    left, right = (
        _suffix_columns(shared_signatures_df, side, "signature", "count")
        for side in "ab"
    )
    min_overlap = (col("size_a") + col("size_b")) * (
        threshold / (1 + threshold)
    ) - _EPSILON
    return (
        tiled_join(left, right, ["signature"], "count", "count")
        .filter("set_id_a < set_id_b")
        .filter(least("reach_a", "reach_b") >= min_overlap)
        .select("set_id_a", "set_id_b")
    )


def _generate_signatures(sets_df: DataFrame, width: int, threshold: float) -> DataFrame:
    """Hash each combination of ``width`` elements that could be the first shared with a similar set.

    ``reach`` is the maximum possible overlap if that combination is the first one shared.
    """
    max_unmatched = (col("size") - ceil(col("size") * threshold - _EPSILON)).cast("int")
    df = sets_df.withColumns({"last": lit(-1), "signature": lit(width).cast("long")})
    for position in range(width):
        df = df.withColumn(
            "last", explode(sequence(col("last") + 1, max_unmatched + position))
        )
        df = df.withColumn("signature", xxhash64("signature", get("elements", "last")))
    max_overlap = col("size") - col("last") - 1 + width
    return df.select("set_id", "size", "signature", max_overlap.alias("reach"))


def _compute_jaccard_similarity(pairs_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    for side in "ab":
        pairs_df = lookup_join(
            pairs_df, _suffix_columns(sets_df, side), f"set_id_{side}"
        )
    pairs_df = with_column_once(
        pairs_df, "common", F.size(array_intersect("elements_a", "elements_b"))
    )
    union_size = F.size("elements_a") + F.size("elements_b") - col("common")
    similarity = (col("common") / union_size).alias("similarity")
    return pairs_df.select("digest_a", "digest_b", "copies_a", "copies_b", similarity)


def _expand_to_item_pairs(matches_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Expand pairs of deduplicated sets into pairs of the original items."""
    item_ids_df = items_df.select("digest", "id")
    left, right = (
        lookup_join(_suffix_columns(item_ids_df, side), matches_df, f"digest_{side}")
        for side in "ab"
    )
    pairs_df = tiled_join(
        left, right.drop("similarity"), ["digest_a", "digest_b"], "copies_a", "copies_b"
    )
    return pairs_df.filter("digest_a != digest_b OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b", "similarity"
    )
