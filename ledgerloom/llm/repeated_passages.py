"""Exact substring deduplication using a distributed suffix array.

A *window* is the first ``min_bytes`` of a suffix. Sorting groups equal windows, and all except
those in the earliest document are duplicates. So that no task needs the whole corpus, windows are
partitioned by *anchor* (minimizer): the substring of about half their length with the lowest hash.
Equal windows have equal anchors, so each anchor's suffixes can be sorted independently. Adjacent
windows usually share an anchor and are shuffled together as one *segment* of text.

Texts are partitioned into blocks once. Blocks then exchange messages with the anchors' buckets:

1. Blocks send their anchor counts, and buckets reply with each anchor's corpus frequency class.
2. Blocks send the segments whose anchor occurs more than once. Equal segments are deduplicated
   within a block and during routing, keeping the earliest. To limit skew, segments with a very
   common anchor are split into single windows and partitioned by a hash of their full content.
3. Buckets sort the suffixes and reply with the offsets of the repeats, which the blocks remove.

Hashes only determine where a suffix is sorted. Equality is always checked on the actual bytes.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64, zeroifnull

from ledgerloom.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    pack_lists,
    merge_ranges,
    mix64,
    run_start_mask,
    segment_ids,
    find_runs,
    batch_slices,
    expand_ranges,
)
from ledgerloom.llm.parcels import (
    MESSAGE_SCHEMA,
    Combiner,
    Routes,
    group_by_receiver,
    route_messages,
    get_receiver_id,
    unpack_messages,
)
from ledgerloom.llm.suffix_sort import SHALLOW_BYTES, deep_shallow_sort
from ledgerloom.llm.texts import as_bytes, sliding_uint64_view

# Hash and sort windows in batches small enough to fit in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 15
_ROW_BYTES = 32
_MAX_DOC_ID = np.iinfo(np.int64).max

_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
_ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "u4"), ("count", "u2")])
_REPEAT_DTYPE = np.dtype([("start", "u4"), ("windows", "u2")])
_ONCE, _REPEATED, _COMMON = range(3)


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 4 << 20,
    common_anchor: int = 5000,
    fan_out: int = 4096,
) -> DataFrame:
    """Remove passages of at least ``min_bytes`` that also occur in a document with a smaller id.

    Expects ``doc_id`` and ``text``. Returns one row per input row with ``doc_id``, ``n_bytes``,
    ``spans`` (maximal removed ranges as UTF-8 offsets, end exclusive) and ``kept``, which is binary
    because a span can end inside a character. Matches are computed on the original input and never
    cross document boundaries. A task holds about ``block_bytes`` of text at a time, or up to twice
    that if it avoids a shuffle, and sends messages to at most ``fan_out`` other tasks. Anchors that
    occur at least ``common_anchor`` times are spread over all buckets. These three tuning
    parameters do not affect the result.

    Null text is treated as empty. Repeats within a text or between rows with the same id are kept.
    A null id is treated as the largest id. Other columns are ignored. Texts longer than a block are
    not split, and empty input returns no rows.
    """
    if min_bytes <= SHALLOW_BYTES:
        raise ValueError(f"passages must be longer than {SHALLOW_BYTES} bytes")
    spark = documents.sparkSession
    texts = documents.select(col("doc_id").cast("long"), "text")
    total_bytes = (
        texts.agg(F.sum(zeroifnull(octet_length("text")) + _ROW_BYTES)).first()[0] or 0
    )
    num_blocks = max(
        math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    routes = Routes.between(num_blocks, fan_out)
    steps = _DedupSteps(min_bytes, routes, min(common_anchor, np.iinfo(np.uint16).max))
    # The three steps that read the blocks share one shuffle of the texts.
    block_id = pmod(xxhash64("doc_id", "text"), routes.groups)
    blocks = group_by_receiver(texts.withColumn("receiver", block_id))

    def apply_in_buckets(
        messages: DataFrame, step: Callable, combiner: Combiner | None = None
    ) -> DataFrame:
        return route_messages(messages, routes, combiner).applyInArrow(
            lambda rows: step(rows), MESSAGE_SCHEMA
        )

    def apply_in_blocks(messages: DataFrame, step: Callable, schema: str) -> DataFrame:
        cogrouped = blocks.cogroup(route_messages(messages, routes))
        return cogrouped.applyInArrow(lambda rows, replies: step(rows, replies), schema)

    anchors = blocks.applyInArrow(
        lambda rows: steps.report_anchors(rows), MESSAGE_SCHEMA
    )
    frequency_classes = apply_in_buckets(anchors, steps.count_anchors)
    segments = apply_in_blocks(frequency_classes, steps.send_pieces, MESSAGE_SCHEMA)
    repeats = apply_in_buckets(
        segments, steps.sort_suffixes, Combiner(steps.piece, _find_duplicate_segments)
    )
    return apply_in_blocks(repeats, steps.cut_out, _RESULT_SCHEMA)


class _Block:
    """A block's texts joined with NUL bytes, sorted so that every step sees the same offsets."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = as_bytes(rows["text"])
        self.number = get_receiver_id(rows)
        self.ids = rows["doc_id"]
        self.data = b"\0".join([*texts, b""])
        self.lengths = np.array(list(map(len, texts)))
        self.starts = lengths_to_offsets(self.lengths + 1)[:-1]

    def text_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, offsets, "right") - 1


@dataclass(frozen=True)
class _DedupSteps:
    """The per-block and per-bucket steps of the deduplication pipeline."""

    window: int
    routes: Routes
    common_anchor: int

    @property
    def anchor_bytes(self) -> int:
        return self.window // 16 * 8

    @property
    def piece(self) -> np.dtype:
        """The segment dtype: anchor hash, document id, block offset, window count and bytes."""
        max_length = 2 * self.window - self.anchor_bytes
        return np.dtype(
            [
                ("anchor", "u8"),
                ("doc", "i8"),
                *_REPEAT_DTYPE.descr,
                ("text", "u1", max_length),
            ]
        )

    def report_anchors(self, rows: pa.Table) -> pa.Table:
        block = _Block(rows)
        anchors, counts = np.unique(self._cut(block)[0], return_counts=True)
        records = np.empty(len(anchors), _ANCHOR_COUNT_DTYPE)
        records["anchor"], records["count"] = anchors, np.minimum(
            counts, self.common_anchor
        )
        return self.routes.send(block.number, self._bucket_of(anchors), records)

    def count_anchors(self, messages: pa.Table) -> pa.Table:
        senders, records = unpack_messages(messages, _ANCHOR_COUNT_DTYPE)
        _, anchor_idx = np.unique(records["anchor"], return_inverse=True)
        totals = np.bincount(anchor_idx, records["count"])[anchor_idx]
        frequency_classes = np.digitize(totals, [2, self.common_anchor]).astype(
            np.uint8
        )
        return self.routes.send(get_receiver_id(messages), senders, frequency_classes)

    def send_pieces(self, rows: pa.Table, replies: pa.Table) -> pa.Table:
        """Send segments to their buckets, plus locally found repeats for a bucket to echo back."""
        block = _Block(rows)
        anchors, starts, window_counts = self._cut(block)
        # Anchors are range-partitioned, so replies sorted by bucket align with the sorted anchors.
        buckets, frequency_classes = unpack_messages(replies, np.dtype(np.uint8))
        frequency_classes = frequency_classes[np.argsort(buckets, kind="stable")]
        unique_anchors, anchor_idx = np.unique(anchors, return_inverse=True)
        is_candidate = frequency_classes[anchor_idx] != _ONCE
        segments = self._pieces(
            block,
            anchors[is_candidate],
            starts[is_candidate],
            window_counts[is_candidate],
        )
        segments, local_repeats = _resolve_duplicate_segments(segments)

        is_common = (
            frequency_classes[np.searchsorted(unique_anchors, segments["anchor"])]
            == _COMMON
        )
        common_segments = segments[is_common]
        parts = [(segments[~is_common], local_repeats)]
        common_segments = common_segments[np.argsort(common_segments["anchor"])]
        for batch in batch_slices(common_segments["windows"], 8 * _WINDOWS_PER_BATCH):
            starts = expand_ranges(
                common_segments["start"][batch], common_segments["windows"][batch]
            )
            content_hashes = _hash_at(block.data, starts, self.window)
            parts.append(
                _resolve_duplicate_segments(
                    self._pieces(block, content_hashes, starts, 1)
                )
            )

        segments, local_repeats = map(np.concatenate, zip(*parts, strict=True))
        segment_messages = self.routes.send(
            block.number, self._bucket_of(segments["anchor"]), segments
        )
        repeat_messages = self.routes.send(
            block.number, np.full(len(local_repeats), block.number), local_repeats
        )
        return pa.concat_tables([segment_messages, repeat_messages])

    def sort_suffixes(self, messages: pa.Table) -> pa.Table:
        """Find repeats by sorting whole segments, then all suffixes of the remaining segments."""
        results = [unpack_messages(messages, _REPEAT_DTYPE)]
        senders, segments = unpack_messages(messages, self.piece)
        is_duplicate, duplicates = _find_duplicate_segments(segments)
        results.append((senders[is_duplicate], duplicates))

        for indices in _iter_cross_document_groups(
            segments, np.flatnonzero(~is_duplicate)
        ):
            batch = segments[indices]
            segment_idx = segment_ids(batch["windows"])
            offsets = expand_ranges(0, batch["windows"])
            suffixes = sliding_window_view(batch["text"], self.window, axis=1)[
                segment_idx, offsets
            ]
            is_repeat = _occurs_earlier(
                suffixes, batch["anchor"][segment_idx], batch["doc"][segment_idx]
            )
            repeat_idx = np.flatnonzero(is_repeat)
            # Merge adjacent repeats within a segment into one record.
            run_starts, lengths = find_runs(
                run_start_mask(
                    repeat_idx + segment_idx[repeat_idx] - np.arange(len(repeat_idx))
                )
            )
            segment_idx = segment_idx[repeat_idx[run_starts]]
            offsets = offsets[repeat_idx[run_starts]]
            runs = {"start": batch["start"][segment_idx] + offsets, "windows": lengths}
            results.append((senders[indices][segment_idx], _build_repeat_records(runs)))
        senders, repeats = map(np.concatenate, zip(*results, strict=True))
        return self.routes.send(get_receiver_id(messages), senders, repeats)

    def cut_out(self, rows: pa.Table, replies: pa.Table) -> pa.Table:
        block, (_, repeats) = _Block(rows), unpack_messages(replies, _REPEAT_DTYPE)
        starts = repeats["start"].astype(np.int64)
        starts, ends = merge_ranges(
            starts, starts + repeats["windows"] + self.window - 1
        )
        text_idx = block.text_at(starts)
        span_counts = np.bincount(text_idx, minlength=len(block.starts))
        text_starts = block.starts[text_idx]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )

        kept_starts = np.sort(np.concatenate([block.starts, ends])).tolist()
        kept_ends = np.sort(
            np.concatenate([starts, block.starts + block.lengths])
        ).tolist()
        parts = [
            block.data[start:end]
            for start, end in zip(kept_starts, kept_ends, strict=True)
        ]
        bounds = lengths_to_offsets(span_counts + 1).tolist()
        kept_texts = [
            b"".join(parts[start:end]) for start, end in zip(bounds, bounds[1:])
        ]
        columns = [block.ids, block.lengths, pack_lists(spans, span_counts), kept_texts]
        return pa.table(columns, ["doc_id", "n_bytes", "spans", "kept"])

    def _cut(self, block: _Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split a block into segments and return their anchor hashes, offsets and window counts."""
        anchor_offsets = np.empty(len(block.data), np.int32)
        num_candidates = self.window - self.anchor_bytes + 1
        uint64_view = sliding_uint64_view(block.data + bytes(self.window))
        for start in range(0, len(anchor_offsets), _WINDOWS_PER_BATCH):
            partial_hashes = (
                uint64_view[start : start + _WINDOWS_PER_BATCH + self.window - 8]
                * GOLDEN_RATIO_64
            )
            hashes = partial_hashes[self.anchor_bytes - 8 :]
            for offset in range(0, self.anchor_bytes - 8, 8):
                hashes = (
                    hashes ^ partial_hashes[offset : offset + len(hashes)]
                ) * GOLDEN_RATIO_64
            # Pack the offset into the low 32 bits so the sliding minimum also gives its position.
            minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
            covered = 1
            while step := min(covered, num_candidates - covered):
                minima = np.minimum(minima[:-step], minima[step:])
                covered = covered + step
            batch = anchor_offsets[start : start + _WINDOWS_PER_BATCH]
            batch[:] = minima[: len(batch)].astype(np.int32) + start

        tail_lengths = np.minimum(block.lengths + 1, self.window)
        anchor_offsets[
            expand_ranges(block.starts + block.lengths + 1 - tail_lengths, tail_lengths)
        ] = -1
        starts, window_counts = find_runs(run_start_mask(anchor_offsets))
        is_segment = anchor_offsets[starts] >= 0
        starts = starts[is_segment]
        window_counts = window_counts[is_segment]
        return (
            _hash_at(block.data, anchor_offsets[starts], self.anchor_bytes),
            starts,
            window_counts,
        )

    def _pieces(self, block: _Block, anchors, starts, window_counts) -> np.ndarray:
        segments = np.empty(len(starts), self.piece)
        segments["anchor"], segments["start"], segments["windows"] = (
            anchors,
            starts,
            window_counts,
        )
        segments["doc"] = block.ids.fill_null(_MAX_DOC_ID).to_numpy()[
            block.text_at(starts)
        ]
        (max_length,) = self.piece["text"].shape
        padded = np.frombuffer(block.data + bytes(max_length), np.uint8)
        in_segment = (
            np.arange(max_length, dtype=np.uint16)
            < segments["windows"][:, None] + self.window - 1
        )
        segments["text"] = sliding_window_view(padded, max_length)[starts] * in_segment
        return segments

    def _bucket_of(self, anchors: np.ndarray) -> np.ndarray:
        return ((anchors >> 32) * self.routes.groups >> 32).astype(np.int64)


def _occurs_earlier(
    suffixes: np.ndarray, buckets: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the suffixes that also occur in a document with a smaller id."""
    order, is_run_start = deep_shallow_sort(suffixes, buckets)
    run_starts, sizes = find_runs(is_run_start)
    is_repeat = np.empty(len(order), bool)
    is_repeat[order] = doc_ids[order] > np.repeat(
        np.minimum.reduceat(doc_ids[order], run_starts), sizes
    )
    return is_repeat


def _find_duplicate_segments(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the segments also found in an earlier document, and their repeat records."""
    bucket_keys = segments["anchor"] << 16 | segments["windows"]
    is_duplicate = _occurs_earlier(segments["text"], bucket_keys, segments["doc"])
    return is_duplicate, _build_repeat_records(segments[is_duplicate])


def _resolve_duplicate_segments(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the segments left after deduplication, and repeat records for the duplicates."""
    is_duplicate, duplicates = _find_duplicate_segments(segments)
    return segments[~is_duplicate], duplicates


def _iter_cross_document_groups(
    segments: np.ndarray, indices: np.ndarray
) -> Iterable[np.ndarray]:
    """Yield the ``indices`` whose anchor occurs in multiple documents, batched by whole anchor."""
    indices = indices[np.argsort(segments["anchor"][indices])]
    run_starts, sizes = find_runs(run_start_mask(segments["anchor"][indices]))
    doc_ids = segments["doc"][indices]
    is_cross_document = np.minimum.reduceat(doc_ids, run_starts) < np.maximum.reduceat(
        doc_ids, run_starts
    )
    window_counts = np.add.reduceat(
        segments["windows"][indices], run_starts, dtype=np.int64
    )[is_cross_document]
    run_starts, sizes = run_starts[is_cross_document], sizes[is_cross_document]
    return (
        indices[expand_ranges(run_starts[batch], sizes[batch])]
        for batch in batch_slices(window_counts, _WINDOWS_PER_BATCH)
    )


def _build_repeat_records(runs) -> np.ndarray:
    repeats = np.empty(len(runs["start"]), _REPEAT_DTYPE)
    repeats["start"], repeats["windows"] = runs["start"], runs["windows"]
    return repeats


def _hash_at(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    uint64_view = sliding_uint64_view(data.ljust(8))
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = mix64(hashes + uint64_view[starts + offset])
    return hashes
