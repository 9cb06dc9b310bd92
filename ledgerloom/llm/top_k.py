"""Exact top-k inner product search on a bit-sliced index of quantised vectors.

The index partitions rows into blocks. For each dimension, a block stores one bitmap, or *slice*,
per bit position, with one bit per row. A query adds slices using AND, OR and XOR, computing
bit-sliced scores for 64 rows per machine word. The top rows are selected by scanning from the most
significant slice down, and only their scores are decoded to integers.

Each (index block, query batch) pair, or *tile*, runs in one task and emits up to k rows per query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from ledgerloom.llm.arrays import segment_ids, expand_ranges, unpack_lists
from ledgerloom.session import get_shuffle_partitions
from ledgerloom.sources.scratch import materialize, materialize_with_count

MAX_COMPONENT = 1 << 60
# Batch queries so that their bitmaps total about this many words, which fits in the CPU cache.
_WORDS_PER_BATCH = 1024
_LONG = np.iinfo(np.int64)


def quantise(vector: Column, scale: int = 64) -> Column:
    """Quantise each component x to floor(scale * x), clamped to +/- ``MAX_COMPONENT``.

    Returns null if the vector is null or has a null, infinite or NaN component.
    """

    def quantise_component(component: Column) -> Column:
        limit = lit(float(MAX_COMPONENT))
        return floor(greatest(least(component.cast("double") * scale, limit), -limit))

    return when(
        forall(vector, lambda x: F.abs(x) < math.inf),
        transform(vector, quantise_component),
    )


@dataclass(frozen=True)
class BitSlicedIndex:
    """A materialized index with ``block``, ``ids``, ``dimensions``, ``digits`` and ``slices``."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, vectors: DataFrame, block_rows: int = 32_768) -> "BitSlicedIndex":
        """Build an index from rows with a non-null ``vec_id`` and quantised ``vector``.

        Shorter vectors are zero-padded. Duplicate rows are indexed once per occurrence.
        Other columns are ignored, and empty input produces an index that returns no results.
        """
        vectors = vectors.select(col("vec_id").cast("long"), "vector")
        num_blocks = max(math.ceil(vectors.count() / block_rows), 1)
        bucketed = vectors.dropna().withColumn(
            "block", pmod(xxhash64("vec_id", "vector"), num_blocks)
        )
        schema = (
            "block long, ids array<long>, dimensions long, digits long, slices binary"
        )
        return cls(
            materialize(
                bucketed.groupBy("block").applyInArrow(_bit_slice_block, schema)
            ),
            num_blocks,
        )

    def search(
        self, queries: DataFrame, k: int = 20, block_queries: int = 256
    ) -> DataFrame:
        """Find the top ``k`` rows by inner product for each ``query_id`` and ``vector``.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, with fewer than ``k`` rows
        if the index is too small. Ties go to the smaller id, and rows with the query's own id are
        excluded. Queries with a null id or vector are dropped. Queries are deduplicated by id,
        keeping the greatest vector. Scores are clamped to the range of a long.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = queries.select(col("query_id").cast("long"), "vector").dropna()
        queries = queries.groupBy("query_id").agg(F.max("vector").alias("vector"))
        queries, num_queries = materialize_with_count(queries)
        num_batches = max(math.ceil(num_queries / block_queries), 1)
        tile_keys = ["block", "batch"]

        def replicate_to_tiles(rows: DataFrame, column_name: str, num_replicas: int):
            replica_ids = sequence(lit(0).cast("long"), lit(num_replicas - 1))
            # Tiles are small but CPU-intensive, so Spark must not coalesce their partitions.
            replicated = rows.withColumn(column_name, explode(replica_ids))
            return replicated.repartition(
                get_shuffle_partitions(rows.sparkSession), *tile_keys
            ).groupBy(*tile_keys)

        def search_tile(block: pa.Table, batch: pa.Table) -> pa.Table:
            results = [np.empty((3, 0), np.int64), *_search_block(block, batch, k)]
            return pa.table(
                list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
            )

        batched = queries.withColumn("batch", pmod(xxhash64("query_id"), num_batches))
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            replicate_to_tiles(self.blocks, "batch", num_batches)
            .cogroup(replicate_to_tiles(batched, "block", self.block_count))
            .applyInArrow(search_tile, "query_id long, vec_id long, score long")
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= k)
        )


def _to_padded_matrix(vectors: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to a common width of at least ``min_width``."""
    values, lengths = unpack_lists(vectors)
    matrix = np.zeros((len(lengths), max(lengths.max(), min_width)), np.int64)
    matrix[segment_ids(lengths), expand_ranges(0, lengths)] = values
    return matrix


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    packed = np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def _find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and bit position of each set bit, in order."""
    bitmap_idx, word_idx = np.nonzero(bitmaps)
    bit_idx = np.flatnonzero(
        np.unpackbits(bitmaps[bitmap_idx, word_idx].view(np.uint8), bitorder="little")
    )
    return bitmap_idx[bit_idx // 64], word_idx[bit_idx // 64] * 64 + bit_idx % 64


def _bit_slice_block(rows: pa.Table) -> pa.Table:
    """Bit-slice a block's rows in id order, adding half the range to each component as a bias."""
    rows = rows.sort_by("vec_id")
    components = _to_padded_matrix(rows["vector"]).T
    num_bits = int(max(components.max(), ~components.min())).bit_length() + 1
    biased = components + (1 << num_bits - 1)
    slices = np.stack(
        [_pack_bitmaps(biased >> bit & 1 > 0) for bit in range(num_bits)], axis=1
    )
    block = {
        "block": rows["block"][0].as_py(),
        "ids": rows["vec_id"].to_numpy(),
        "dimensions": len(components),
        "digits": num_bits,
        "slices": slices.tobytes(),
    }
    return pa.Table.from_pylist([block])


def _search_block(block: pa.Table, queries: pa.Table, k: int) -> Iterator[np.ndarray]:
    """Yield the query ids, vector ids and scores of each query's top ``k`` rows in one block."""
    if not len(block) or not len(queries):
        return
    vec_ids, _ = unpack_lists(block["ids"])
    num_dims = block["dimensions"][0].as_py()
    num_bits = block["digits"][0].as_py()
    slices = np.frombuffer(block["slices"][0].as_py(), "<u8").reshape(
        num_dims * num_bits, -1
    )
    # Subtract by adding the complement. The last bitmap is all zeros and is used for padding.
    addends = np.concatenate([slices, ~slices, np.zeros_like(slices[:1])])

    batch_size = max(_WORDS_PER_BATCH // slices.shape[1], 1)
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        query_ids = batch["query_id"].to_numpy()
        weights = _to_padded_matrix(batch["vector"], num_dims)[:, :num_dims]
        sums, score_bias = _weighted_sums(addends, num_bits, weights)
        query_idx, row_idx = _select_top_k(
            sums, _pack_bitmaps(vec_ids != query_ids[:, None]), k
        )

        bits = sums[:, query_idx, row_idx // 64] >> (row_idx % 64).astype(np.uint64) & 1
        place_values = np.array([1 << bit for bit in range(len(sums))], object)
        scores = (place_values @ bits.astype(object) - score_bias[query_idx]).clip(
            _LONG.min, _LONG.max
        )
        yield np.stack(
            [query_ids[query_idx], vec_ids[row_idx], scores.astype(np.int64)]
        )


def _weighted_sums(
    addends: np.ndarray, num_bits: int, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's bit-sliced sums (LSB first) and the bias to subtract to get its scores.

    Weights are encoded in non-adjacent form, which uses the fewest signed powers of two. Each term
    adds its dimension's shifted slices to the columns of a single multi-operand addition.
    """
    num_queries, num_dims = weights.shape
    magnitudes = np.abs(weights)
    powers = np.arange(int(magnitudes.max()).bit_length() + 1)
    signed_digits = (3 * magnitudes[..., None] >> powers + 1 & 1) - (
        magnitudes[..., None] >> powers + 1 & 1
    )
    signed_digits *= np.sign(weights)[..., None]
    query_idx, dim_idx, power = np.nonzero(signed_digits)
    is_negative = signed_digits[query_idx, dim_idx, power] < 0
    slice_offsets = (is_negative * num_dims + dim_idx) * num_bits

    # A component x is stored as x + bias, whose complement is bias - 1 - x.
    bias = 1 << num_bits - 1
    place_values = (1 << powers).astype(object)
    term_counts = (signed_digits != 0).sum(axis=1)
    negative_counts = (signed_digits < 0).sum(axis=1)
    score_bias = (
        term_counts.astype(object) * bias - negative_counts.astype(object)
    ) @ place_values

    sums = []
    carries = np.empty((0, num_queries, addends.shape[1]), np.uint64)
    while len(carries) or len(sums) < len(powers) + num_bits - 1:
        bit_idx = len(sums) - power
        in_column = (bit_idx >= 0) & (bit_idx < num_bits)
        counts = np.bincount(query_idx[in_column], minlength=num_queries)
        addend_idx = np.full(
            (max(counts.max(), 1 - len(carries)), num_queries), len(addends) - 1
        )
        addend_idx[expand_ranges(0, counts), query_idx[in_column]] = (
            slice_offsets[in_column] + bit_idx[in_column]
        )
        column_sum, carries = _add_column(
            np.concatenate([addends[addend_idx], carries])
        )
        sums.append(column_sum)
    return np.stack(sums), score_bias


def _add_column(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add the bitmaps for one bit position and return the sum and carries. Mutates ``bitmaps``.

    Each step splits the column into thirds and combines them with vectorised full adders.
    """
    carries = np.empty((len(bitmaps) // 2, *bitmaps.shape[1:]), np.uint64)
    num_carries = 0
    while num_adders := len(bitmaps) // 3:
        first = bitmaps[:num_adders]
        second = bitmaps[num_adders : 2 * num_adders]
        last = bitmaps[-num_adders:]
        carry = np.bitwise_and(
            first, second, out=carries[num_carries : num_carries + num_adders]
        )
        first ^= second
        carry |= np.bitwise_and(first, last, out=second)
        last ^= first
        bitmaps = bitmaps[2 * num_adders :]
        num_carries = num_carries + num_adders
    if len(bitmaps) == 2:
        carries[num_carries] = bitmaps[0] & bitmaps[1]
    return np.bitwise_xor.reduce(bitmaps), carries


def _select_top_k(
    sums: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's ``k`` candidates with the largest sums."""
    selected = np.zeros_like(candidates)
    tied = candidates
    for bit_slice in reversed(sums):
        tentative = selected | tied & bit_slice
        within_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, tentative, selected)
        tied = tied & np.where(within_k, ~bit_slice, bit_slice)

    # Rows still tied at the cutoff have equal sums and are sorted by id, so smaller ids win.
    remaining_slots = k - np.bitwise_count(selected).sum(axis=1, dtype=np.int64)
    (query_idx, row_idx), (tied_query_idx, tied_row_idx) = _find_set_bits(
        selected
    ), _find_set_bits(tied)
    keep_tied = (
        expand_ranges(0, np.bincount(tied_query_idx, minlength=len(remaining_slots)))
        < remaining_slots[tied_query_idx]
    )
    return np.append(query_idx, tied_query_idx[keep_tied]), np.append(
        row_idx, tied_row_idx[keep_tied]
    )
