"""Near-duplicate document detection using bottom-k MinHash sketches.

1. Compute each document's sketch: the k smallest shingle hashes under a single hash function.
   Documents with identical shingle sets are collapsed into one representative.
2. Build an inverted index from sketch values to documents. Similar documents share most of their
   values, so each is indexed only under its rarest ones (prefix filtering). This stops common
   phrases from making unrelated documents candidates, without capping any posting list.
3. Merge posting lists with the same minimum document id into a candidate bucket (the
   ``neighbourhood`` column). Tasks compare the members of a bucket: the sketch of a pair's union
   prunes most pairs, and the rest are verified against the full shingle sets.
4. Tasks emit only local component assignments, so the output is never a list of pairs.

A bucket too large for one task is first split into random blocks, which is enough to connect a
large cluster of true duplicates. Members still outside its largest component are then compared
with the others in tiles (pairs of blocks), so that no edge is missed. Before that, one aggregation
over the full shingle sets prunes documents with too much unique text to gain another edge. Pages
that only share a template are therefore never compared in these tiles, however many there are.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    nvl,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from ledgerloom.llm.arrays import (
    lengths_to_offsets,
    distinct,
    pack_lists,
    mix64,
    expand_ranges,
)
from ledgerloom.llm.prefilter import bloom_filter_condition
from ledgerloom.llm.texts import (
    WHITESPACE_TRANSLATION,
    TokenizedTexts,
    as_bytes,
    iter_chunks,
    configure_arrow_batch_size,
)
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.joins import lookup_join
from ledgerloom.session import get_shuffle_partitions
from ledgerloom.sources.scratch import materialize, materialize_with_count

# Upper bound on the probability that the sketch filter rejects a pair at the similarity threshold.
FALSE_NEGATIVE_PROBABILITY = 1e-8
# A document occupies one block slot per this many shingles, so long documents weigh more.
SHINGLES_PER_SLOT = 1000

# Bit flags for the kind of an oversized bucket's member. Members sharing a flag need no comparison.
_LOOSE, _IN_CORE = 1, 2
_NUM_BLOCK_KINDS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings: documents match if their shingle Jaccard index is at least ``percent``.

    Text is tokenized on ASCII whitespace, and A-Z is lowercased. A shingle is ``shingle_words``
    consecutive words, or all words of a shorter text. Shingles are identified by 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64

    @cached_property
    def least_overlap(self) -> int:
        """Minimum number of values in a full union sketch that a candidate pair must share."""
        size = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            math.comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size)
        )
        return max(
            1, sum(tail <= FALSE_NEGATIVE_PROBABILITY for tail in accumulate(pmf))
        )

    def shingle_sets(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes, ascending so that the sketch is a prefix."""
        for chunk in iter_chunks(texts):
            words = TokenizedTexts(texts[chunk], WHITESPACE_TRANSLATION)
            widths = np.minimum(words.counts, self.shingle_words)
            width_per_word = widths[words.text_of]
            shingles = np.zeros(len(words.starts), np.uint64)
            for width, hashes in words.window_hashes(self.shingle_words):
                np.copyto(shingles, hashes, where=width_per_word == width)
            shingles = mix64(shingles).view(np.int64)
            ends = words.bounds[1:] - np.maximum(widths - 1, 0)
            for start, end in zip(
                words.bounds[:-1].tolist(), ends.tolist(), strict=True
            ):
                yield distinct(shingles[start:end])


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_places: int = 1000,
) -> DataFrame:
    """Assign each row of ``documents`` (``doc_id``, ``text``) to a near-duplicate group.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id in its connected component) and ``kept`` (whether that is the row's own id). A task compares
    at most two blocks at a time, each with about ``block_places`` documents; this setting does not
    affect the result.

    A text that is null or has no words matches nothing. Neither does a row with a null id, which
    is kept and has a null ``component_id``. Rows that share an id are treated as one document,
    with the matches of all its texts. Other columns are ignored. Texts are never truncated, the
    threshold is inclusive, and empty input produces no rows.
    """
    configure_arrow_batch_size(documents.sparkSession)
    texts = documents.select(col("doc_id").cast("long"), "text")
    sketches = materialize(_compute_sketches(texts, similarity))
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = materialize(
        eligible.groupBy("fingerprint", "n_shingles", "sketch").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
    )
    duplicated = representatives.filter("copies > 1").select(
        "fingerprint", col("doc_id").alias("link")
    )
    exact_edges = materialize(
        lookup_join(eligible, duplicated, "fingerprint").select("doc_id", "link")
    )

    members = materialize(
        _build_candidate_buckets(representatives, similarity, block_places)
    )
    block_edges = materialize(_link(_assign_random_blocks(members), texts, similarity))
    components = _find_connected_components(block_edges.union(exact_edges))

    unresolved, num_unresolved = materialize_with_count(
        _find_multi_component_buckets(members, components)
    )
    if num_unresolved:
        merged = _find_connected_components(
            _find_cross_component_edges(unresolved, texts, similarity, block_places)
        )
        remapped = lookup_join(
            components, merged.toDF("component_id", "into"), "component_id", "left"
        )
        components = merged.union(
            remapped.select("doc_id", nvl("into", "component_id"))
        ).distinct()

    component = coalesce("component_id", "doc_id")
    return lookup_join(sketches, components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    If several rows share a kept id, the one whose text sorts last is retained. Rows with a null id
    are always retained.
    """
    decisions = (
        group_near_duplicates(documents, similarity).groupBy("doc_id", "kept").count()
    )
    affected = materialize(decisions.filter("NOT kept OR count > 1"))
    # Prefilter so that unaffected documents bypass the shuffle.
    is_affected = col("doc_id").isNotNull() & bloom_filter_condition(affected, "doc_id")
    deduplicated = (
        documents.filter(is_affected)
        .select("doc_id", struct("*").alias("row"))
        .join(affected.filter("NOT kept"), "doc_id", "anti")
        .groupBy("doc_id")
        .agg(max_by("row", struct("row.text")).alias("row"))
    )
    return documents.filter(~is_affected).union(deduplicated.select("row.*"))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the size, fingerprint and sketch of each row's shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, fingerprints, sketches = [], [], []
            for shingles in similarity.shingle_sets(as_bytes(batch["text"])):
                sizes.append(len(shingles))
                fingerprints.append(hashlib.blake2b(shingles, digest_size=16).digest())
                sketches.append(shingles[: similarity.sketch_size].copy())
            sketch_array = pack_lists(
                np.concatenate(sketches), list(map(len, sketches))
            )
            names = ["doc_id", "n_shingles", "fingerprint", "sketch"]
            yield pa.record_batch(
                [batch["doc_id"], sizes, fingerprints, sketch_array], names
            )

    schema = "doc_id long, n_shingles long, fingerprint binary, sketch array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _build_candidate_buckets(
    sketches: DataFrame, similarity: SimilarityConfig, block_places: int
) -> DataFrame:
    """Group documents into candidate buckets using prefix filtering.

    Returns one row per bucket member: ``neighbourhood`` (bucket id), ``blocks`` (the bucket's
    block count), ``doc_id`` and ``places`` (the document's slot count).

    Two sketches that share n values must share one outside the n - 1 most frequent of either.
    """
    postings = sketches.select(
        "doc_id",
        F.hash("fingerprint").alias("variant"),
        "n_shingles",
        explode("sketch").alias("value"),
    )
    shared_values = materialize(postings.groupBy("value").count().filter("count > 1"))
    postings = postings.filter(bloom_filter_condition(shared_values, "value"))
    min_overlap = least(
        ceil(col("n_shingles") * similarity.percent / 100),
        lit(similarity.least_overlap),
    )
    prefix = F.slice(
        "shared.value", 1, (F.size("shared") - min_overlap + 1).cast("int")
    )
    prefix_postings = materialize(
        lookup_join(postings, shared_values.hint("shuffle_hash"), "value")
        .repartition("doc_id")
        .groupBy("doc_id", "variant", "n_shingles")
        .agg(sort_array(collect_set(struct("count", "value"))).alias("shared"))
        .filter(F.size("shared") >= min_overlap)
        .select("doc_id", "n_shingles", explode(prefix).alias("value"))
    )
    posting_bounds = prefix_postings.groupBy("value").agg(
        F.min("doc_id").alias("neighbourhood"), F.max("doc_id").alias("last")
    )
    members = (
        lookup_join(
            prefix_postings, posting_bounds.filter("neighbourhood != last"), "value"
        )
        .groupBy("neighbourhood", "doc_id")
        .agg(ceil(F.max("n_shingles") / SHINGLES_PER_SLOT).alias("places"))
    )
    block_counts = members.groupBy("neighbourhood").agg(
        _count_blocks(col("places"), block_places)
    )
    return lookup_join(
        members, block_counts.toDF("neighbourhood", "blocks"), "neighbourhood"
    )


def _count_blocks(slots: Column, block_places: int) -> Column:
    return ceil(F.sum(slots) / block_places)


def _assign_random_blocks(members: DataFrame) -> DataFrame:
    """Hash bucket members into blocks, each forming a tile with itself.

    Oversized buckets are partitioned twice with different salts, so that their blocks overlap and
    can be connected.
    """
    salts = sequence(lit(0), (col("blocks") > 1).cast("int"))
    block_index = pmod(xxhash64("neighbourhood", "doc_id", "deal"), "blocks")
    block = col("deal") * col("blocks") + block_index
    return members.withColumn("deal", explode(salts)).select(
        "neighbourhood",
        "doc_id",
        col("doc_id").alias("node"),
        *(block.alias(name) for name in ("block", "left", "right")),
    )


def _find_multi_component_buckets(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of oversized buckets that span multiple components.

    ``node`` is the member's component and ``core`` is the largest component in the bucket.
    """
    oversized = lookup_join(
        members.filter("blocks > 1"), components, "doc_id", "left"
    ).select(
        "neighbourhood",
        "doc_id",
        "places",
        coalesce("component_id", "doc_id").alias("node"),
    )
    largest_components = (
        oversized.groupBy("neighbourhood", "node")
        .agg(F.sum("places").alias("places"))
        .groupBy("neighbourhood")
        .agg(
            F.max(struct("places", "node"))["node"].alias("core"),
            count("*").alias("nodes"),
        )
    )
    return lookup_join(
        oversized, largest_components.filter("nodes > 1").drop("nodes"), "neighbourhood"
    )


def _find_cross_component_edges(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_places: int,
) -> DataFrame:
    """Find the edges between each bucket's components that random blocking missed."""
    nodes = members.select("doc_id", "node").distinct()
    texts = materialize(
        lookup_join(
            texts.filter(bloom_filter_condition(members, "doc_id")), nodes, "doc_id"
        )
    )
    candidates = materialize(
        lookup_join(members, _find_edge_candidates(texts, similarity), "doc_id")
    )
    tiles = materialize(_build_cross_component_tiles(candidates, block_places))
    return materialize(_link(tiles, texts.drop("node"), similarity))


def _find_edge_candidates(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``doc_id`` that could match another ``node``, with an ``is_loose`` flag.

    Only shingles that occur in multiple nodes can be in such a pair's intersection. At threshold
    t, the intersection covers at least a fraction t of either set and 2t / (1 + t) of the smaller
    one. A document is *loose* if it meets the first bound but not the second, so two loose
    documents cannot match.
    """

    def add_shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(similarity.shingle_sets(as_bytes(batch["text"])))
            shingles = pack_lists(np.concatenate(sets), list(map(len, sets)))
            yield batch.select(["doc_id", "node"]).append_column("shingles", shingles)

    postings = texts.mapInArrow(
        add_shingle_sets, "doc_id long, node long, shingles array<long>"
    )
    postings = postings.withColumn("size", F.size("shingles").cast("long")).select(
        "doc_id", "node", "size", explode("shingles").alias("shingle")
    )
    shingle_flags = postings.groupBy("shingle").agg(
        (F.min("node") != F.max("node")).alias("several")
    )
    shared_shingles = materialize(shingle_flags.filter("several").select("shingle"))
    shared_count = col("count")
    scaled_threshold = col("size") * similarity.percent
    return (
        lookup_join(postings, shared_shingles, "shingle", "semi")
        .groupBy("doc_id", "size")
        .count()
        .filter(100 * shared_count >= scaled_threshold)
        .groupBy("doc_id")
        .agg(
            bool_and(
                (100 + similarity.percent) * shared_count < 2 * scaled_threshold
            ).alias("is_loose")
        )
    )


def _build_cross_component_tiles(members: DataFrame, block_places: int) -> DataFrame:
    """Build tiles covering all pairs in a bucket, except core-core and loose-loose pairs.

    Each block holds members of one kind, encoded as the block id modulo ``_NUM_BLOCK_KINDS``.
    """
    in_core = col("node") == col("core")
    flags = col("is_loose").cast("long") * _LOOSE + in_core.cast("long") * _IN_CORE
    members = members.withColumn("kind", flags)
    kind = col("kind")
    block_counts = members.groupBy("neighbourhood", "kind").agg(
        _count_blocks(col("places"), block_places).alias("blocks")
    )
    block = _NUM_BLOCK_KINDS * pmod(xxhash64("doc_id"), "blocks") + kind
    assigned = lookup_join(members, block_counts, ["neighbourhood", "kind"]).withColumn(
        "block", block
    )
    partner_blocks = sequence(
        "other_kind", _NUM_BLOCK_KINDS * col("other_blocks") - 1, lit(_NUM_BLOCK_KINDS)
    )
    return (
        lookup_join(
            assigned,
            block_counts.toDF("neighbourhood", "other_kind", "other_blocks"),
            "neighbourhood",
        )
        .filter(kind.bitwiseAND(col("other_kind")) == 0)
        .withColumn("partner", explode(partner_blocks))
        .select(
            "neighbourhood",
            "doc_id",
            "node",
            "block",
            least("block", "partner").alias("left"),
            greatest("block", "partner").alias("right"),
        )
    )


def _link(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each tile's ``left`` and ``right`` blocks. Connected nodes share a ``link`` label."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        nodes = tile["node"].to_numpy()
        blocks = tile["block"].to_numpy()
        sets = _ShingleSets(as_bytes(tile["text"]), similarity)
        right_start = np.searchsorted(blocks, tile["right"][0].as_py())
        labels = nodes.copy()
        for probe in np.flatnonzero(blocks == tile["left"][0].as_py()):
            start = max(probe + 1, right_start)
            candidates = start + np.flatnonzero(labels[start:] != labels[probe])
            if len(candidates) and len(matches := sets.similar_to(probe, candidates)):
                labels_to_merge = np.append(labels[matches], labels[probe])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        is_connected = np.isin(labels, labels[labels != nodes])
        return pa.table({"node": nodes[is_connected], "link": labels[is_connected]})

    tile_keys = ["neighbourhood", "left", "right"]
    num_partitions = get_shuffle_partitions(tiles.sparkSession)
    texts = texts.filter(bloom_filter_condition(tiles, "doc_id"))
    tiles_with_text = lookup_join(tiles, texts, "doc_id").repartition(
        num_partitions, *tile_keys
    )
    return tiles_with_text.groupBy(*tile_keys).applyInArrow(
        compare_tile, "node long, link long"
    )


class _ShingleSets:
    """Shingle sets and sketches for one tile. Shingles are mapped to dense ids in hash order."""

    def __init__(self, texts: Sequence[bytes], similarity: SimilarityConfig):
        sets = list(similarity.shingle_sets(texts))
        unique_hashes, self.shingles = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self.similarity = similarity
        self.sizes = np.array(list(map(len, sets)))
        self.starts = lengths_to_offsets(self.sizes)[:-1]
        is_shared = np.bincount(self.shingles)[self.shingles] > 1
        self.shared = np.add.reduceat(is_shared, self.starts, dtype=np.int64)
        self.retained = np.minimum(self.sizes, similarity.sketch_size)
        # Pad short sketches with a sentinel id that occurs in no set.
        self.sketches = np.full((len(sets), similarity.sketch_size), len(unique_hashes))
        valid_mask = np.arange(similarity.sketch_size) < self.retained[:, None]
        self.sketches[valid_mask] = self.shingles[
            expand_ranges(self.starts, self.retained)
        ]
        self.marks = np.zeros(len(unique_hashes) + 1, bool)

    def similar_to(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity to ``probe`` meets the threshold."""
        # A shingle unique to one set in the tile cannot be in any intersection. This bound alone
        # prunes copies with too many edits, which sketches cannot distinguish from true matches.
        max_overlap = np.minimum(self.shared[probe], self.shared[candidates])
        candidates = candidates[self._is_enough(max_overlap, probe, candidates)]
        if not len(candidates):
            return candidates
        candidates = candidates[self._may_be_similar(probe, candidates)]
        probe_shingles = self.shingles[self.starts[probe] :][: self.sizes[probe]]
        sizes = self.sizes[candidates]
        is_shared = self._among(
            probe_shingles, self.shingles[expand_ranges(self.starts[candidates], sizes)]
        )
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[self._is_enough(overlap, probe, candidates)]

    def _is_enough(
        self, overlap: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        union = self.sizes[probe] + self.sizes[candidates] - overlap
        return 100 * overlap >= self.similarity.percent * union

    def _may_be_similar(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Prefilter pairs on the k smallest values of both sketches, which sample the sets' union."""
        size = self.similarity.sketch_size
        probe_sketch = self.sketches[probe, : self.retained[probe]]
        candidate_sketches = self.sketches[candidates]
        is_shared = self._among(probe_sketch, candidate_sketches)
        rank = (
            np.searchsorted(probe_sketch, candidate_sketches)
            + np.arange(size)
            - is_shared.cumsum(axis=1)
            + 1
        )
        overlap = (is_shared & (rank < size)).sum(axis=1)
        sample_size = (
            len(probe_sketch) + self.retained[candidates] - is_shared.sum(axis=1)
        )
        is_similar = (overlap > 0) & (
            100 * overlap >= self.similarity.percent * sample_size
        )
        return np.where(
            sample_size < size, is_similar, overlap >= self.similarity.least_overlap
        )

    def _among(
        self, probe_shingles: np.ndarray, candidate_shingles: np.ndarray
    ) -> np.ndarray:
        self.marks[probe_shingles] = True
        is_member = self.marks[candidate_shingles]
        self.marks[probe_shingles] = False
        return is_member


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for each node that shares a ``link`` with another."""
    labelled = materialize(connected_components(edges))
    min_ids = labelled.groupBy("component").agg(F.min("node").alias("component_id"))
    relabelled = lookup_join(labelled, min_ids, "component")
    return materialize(relabelled.select(col("node").alias("doc_id"), "component_id"))
