"""Detect and remove benchmark contamination in training data.

Benchmark items are split into n-grams of ``width`` words. The n-grams are broadcast as a hash set,
and each task scans its documents with a sliding window, so the corpus is never shuffled. Hash
matches are verified against the actual words to rule out collisions. If the n-grams do not fit in
one broadcast, they are sharded by estimated size and the corpus is scanned once per shard.

Tokenization splits on non-alphanumeric ASCII characters and lowercases A-Z.
"""

import math
from collections.abc import Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    explode,
    get,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    substr,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerloom.llm.arrays import (
    distinct,
    pack_lists,
    merge_ranges,
    mix64,
    expand_ranges,
)
from ledgerloom.llm.columns import let, temp_column_names, with_struct_fields
from ledgerloom.llm.texts import (
    PUNCTUATION_TRANSLATION,
    TokenizedTexts,
    as_bytes,
    iter_chunks,
    configure_arrow_batch_size,
)
from ledgerloom.sources.scratch import materialize

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_LEAKS_TYPE = (
    f"struct<n_words: long, n_hit: long, item_ids: array<string>, spans: {_SPANS_TYPE}>"
)
# Overhead per hash set entry, excluding the n-gram text and item IDs.
_ENTRY_BYTES = 48


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    shard_bytes: int = 64 << 20,
) -> DataFrame:
    """Add the n-gram overlap between each row's ``text`` and ``benchmark`` (``item_id``, ``text``).

    Adds or overwrites ``n_words``, ``n_hit`` (number of words covered by a matching n-gram),
    ``item_ids`` (the matched benchmark items, as sorted strings) and ``spans`` (runs of matched
    words as UTF-8 byte offsets, end exclusive).

    An item with fewer than ``width`` words forms a single n-gram. Null text has zero words.
    Duplicate item IDs are listed once; an item with a null ID still matches but is not listed.
    Rows are scanned independently and in full. An empty benchmark matches nothing, and empty input
    returns no rows. ``shard_bytes`` sets the size of each broadcast and does not affect the result.
    """
    scanned, leaks_col = _scan(documents, benchmark, width, shard_bytes)
    return with_struct_fields(scanned, col(leaks_col)).drop(leaks_col)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    width: int = 10,
    shard_bytes: int = 64 << 20,
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, or remove only the matched spans.

    All other columns and rows are unchanged, including rows with null text.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"cannot remove {remove!r}")
    scanned, leaks_col = _scan(documents, benchmark, width, shard_bytes)
    if remove == "documents":
        return scanned.filter(col(leaks_col)["n_hit"] == 0).drop(leaks_col)
    return scanned.withColumn(
        "text", _remove_spans(col("text"), col(leaks_col)["spans"])
    ).drop(leaks_col)


def _scan(
    documents: DataFrame, benchmark: DataFrame, width: int, shard_bytes: int
) -> tuple[DataFrame, str]:
    """Return the documents with a struct column of benchmark matches, and that column's name."""
    configure_arrow_batch_size(documents.sparkSession)
    ngrams = materialize(_extract_ngrams(benchmark, width))
    entry_size = (
        octet_length("phrase") + zeroifnull(octet_length("item_id")) + _ENTRY_BYTES
    )
    num_shards = math.ceil(
        (ngrams.agg(F.sum(entry_size)).first()[0] or 1) / shard_bytes
    )

    (leaks_col,) = temp_column_names(documents, "leaks")
    scanned = documents.withColumn(leaks_col, lit(None).cast(_LEAKS_TYPE))
    for shard in range(num_shards):
        shard_ngrams = ngrams.filter(
            pmod(xxhash64("phrase", "item_id"), num_shards) == shard
        ).toArrow()
        scanned = materialize(scanned) if shard else scanned
        scan_udf = _make_leak_scanner(
            documents.sparkSession.sparkContext.broadcast(_build_hash_set(shard_ngrams))
        )
        scanned = scanned.withColumn(leaks_col, scan_udf("text", leaks_col))
    return scanned, leaks_col


def _extract_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each item's distinct n-grams as space-separated ``phrase`` strings."""
    lowercased = translate(
        "text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    words = regexp_extract_all(lowercased, lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)
    starts = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    phrases = transform(
        starts, lambda start: array_join(F.slice("words", start, width), " ")
    )
    return (
        benchmark.select(
            col("item_id").cast("string"), explode(array(words)).alias("words")
        )
        .filter(size("words") > 0)
        .select("item_id", explode(phrases).alias("phrase"))
        .distinct()
    )


def _build_hash_set(ngrams: pa.Table) -> dict:
    """Build a hash-sorted lookup of distinct phrases and their item IDs, with a bitmap prefilter.

    Nearly all of a document's n-grams map to an empty bitmap slot and skip the binary search.
    """
    entries = ngrams.group_by("phrase").aggregate([("item_id", "distinct")])
    phrases = as_bytes(entries["phrase"])
    hashes = np.zeros(len(phrases), np.uint64)
    widths = set()
    for chunk in iter_chunks(phrases):
        words = TokenizedTexts(phrases[chunk], PUNCTUATION_TRANSLATION)
        widths.update(words.counts.tolist())
        for width, window_hashes in words.window_hashes(max(widths)):
            phrase_hashes = mix64(window_hashes[words.bounds[:-1]])
            np.copyto(hashes[chunk], phrase_hashes, where=words.counts == width)

    slot_bits = max(len(phrases).bit_length() + 4, 16)
    slots = np.zeros(1 << slot_bits, bool)
    sort_order = np.argsort(hashes)
    slots[hashes >> (64 - slot_bits)] = True
    return {
        "widths": widths,
        "slots": slots,
        "slot_shift": 64 - slot_bits,
        "hashes": hashes[sort_order],
        "phrases": entries["phrase"].take(sort_order).combine_chunks(),
        "items": entries["item_id_distinct"].take(sort_order).combine_chunks(),
    }


def _make_leak_scanner(hash_set_bc):
    """Create a UDF that merges one broadcast shard's matches with those from previous shards."""

    @arrow_udf(_LEAKS_TYPE)
    def scan(column: pa.Array, prev_leaks: pa.Array) -> pa.Array:
        texts = as_bytes(column)
        return pa.concat_arrays(
            [
                _scan_for_leaks(texts[chunk], prev_leaks[chunk], hash_set_bc.value)
                for chunk in iter_chunks(texts)
            ]
        )

    # Spark would re-evaluate a deterministic UDF for each filter on its result.
    return scan.asNondeterministic()


def _scan_for_leaks(
    texts: Sequence[bytes], prev_leaks: pa.StructArray, hash_set: dict
) -> pa.StructArray:
    words = TokenizedTexts(texts, PUNCTUATION_TRANSLATION)
    _, _, prev_item_ids, prev_spans = prev_leaks.flatten()
    item_ids = [set(ids or ()) for ids in prev_item_ids.to_pylist()]
    text_offsets = words.text_starts[prev_spans.value_parent_indices().to_numpy()]
    byte_starts, byte_ends = (
        text_offsets + bound.to_numpy() for bound in prev_spans.flatten().flatten()
    )
    starts = [np.searchsorted(words.starts, byte_starts)]
    stops = [np.searchsorted(words.starts, byte_ends)]

    for width, hashes in words.window_hashes(max(hash_set["widths"], default=0)):
        if width in hash_set["widths"]:
            match_starts, entry_idx = _find_verified_hits(
                words, width, mix64(hashes), hash_set
            )
            starts.append(match_starts)
            stops.append(match_starts + width)
            text_idx, entry_idx = np.divmod(
                distinct(words.text_of[match_starts] << 32 | entry_idx), 1 << 32
            )
            for i, ids in zip(
                text_idx, hash_set["items"].take(entry_idx).to_pylist(), strict=True
            ):
                item_ids[i].update(ids)

    # Offset each range by its text index so that ranges from adjacent texts are never merged.
    starts = np.concatenate(starts)
    stops = np.concatenate(stops)
    starts, stops = merge_ranges(
        starts + words.text_of[starts], stops + words.text_of[starts]
    )
    text_idx = (
        np.searchsorted(words.bounds + np.arange(len(texts) + 1), starts, "right") - 1
    )
    text_offsets = words.text_starts[text_idx]
    span_bounds = [
        words.starts[starts - text_idx] - text_offsets,
        words.ends[stops - text_idx - 1] - text_offsets,
    ]
    spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
    fields = {
        "n_words": words.counts,
        "n_hit": np.bincount(text_idx, stops - starts, len(texts)).astype(np.int64),
        "item_ids": pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        "spans": pack_lists(spans, np.bincount(text_idx, minlength=len(texts))),
    }
    return pa.record_batch(fields).to_struct_array()


def _find_verified_hits(
    words: TokenizedTexts, width: int, hashes: np.ndarray, hash_set: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and hash set entry index of each exact n-gram match."""
    starts = np.flatnonzero(
        hash_set["slots"][(hashes >> hash_set["slot_shift"]).view(np.int64)]
    )
    starts = starts[starts + width <= words.bounds[words.text_of[starts] + 1]]
    lower_bounds = np.searchsorted(hash_set["hashes"], hashes[starts], "left")
    match_counts = (
        np.searchsorted(hash_set["hashes"], hashes[starts], "right") - lower_bounds
    )
    starts = np.repeat(starts, match_counts)
    entry_idx = expand_ranges(lower_bounds, match_counts)
    candidates = zip(
        starts.tolist(), as_bytes(hash_set["phrases"].take(entry_idx)), strict=True
    )
    is_match = np.array(
        [words.phrase(start, width) == phrase for start, phrase in candidates], bool
    )
    return starts[is_match], entry_idx[is_match]


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_clean_segments(text_bytes: Column) -> Column:
        def get_segment(i: Column) -> Column:
            start = zeroifnull(get(spans, i - 1)["end"])
            end = coalesce(get(spans, i)["start"], length(text_bytes))
            return substr(text_bytes, start + 1, end - start).cast("string")

        return array_join(transform(sequence(lit(0), size(spans)), get_segment), "")

    return when(
        size(spans) > 0, let(text.cast("binary"), concat_clean_segments)
    ).otherwise(text)
