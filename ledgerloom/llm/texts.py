"""Vectorised word tokenization and hashing over UTF-8 bytes."""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from ledgerloom.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    segment_ids,
    batch_slices,
    expand_ranges,
)

# Tasks process about this much text at a time to bound memory use. A single text is never split.
CHUNK_BYTES = 1 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps each separator to a space."""
    return bytes(
        _SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace.encode())
# Only ASCII characters act as separators; non-ASCII characters are always part of a word.
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks, unless the session already sets a batch size.

    Spark's default suits narrow rows. A batch of documents is held in several copies, both
    off-heap and in Python.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, 4 * CHUNK_BYTES)


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert a text column to UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def iter_chunks(
    texts: Sequence[bytes], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices that group whole texts into chunks of about ``chunk_bytes``."""
    return batch_slices([len(text) + 1 for text in texts], chunk_bytes)


def sliding_uint64_view(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return a view that reads the eight bytes at each offset of ``data`` as a uint64."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


class TokenizedTexts:
    """The words in a batch of texts, indexed consecutively across the batch."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.text_of = segment_ids(self.counts)

    def phrase(self, start: int, num_words: int) -> bytes:
        """Return ``num_words`` words from word index ``start``, joined by single spaces."""
        return b" ".join(
            self.data[self.starts[start] : self.ends[start + num_words - 1]].split()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts

        def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            blocks = (
                uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(blocks + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)

        hashes = hash_blocks(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_block_counts)
        block_offsets = 8 * expand_ranges(1, extra_block_counts)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(
                self.starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
            ),
        )
        return hashes

    def window_hashes(self, max_n: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each n up to ``max_n`` with the hashes of the n-grams starting at each word.

        A hash is invalid where fewer than n words remain in the text.
        """
        word_hashes = ngram_hashes = self.hashes()
        for n in range(1, max_n + 1):
            yield n, ngram_hashes
            ngram_hashes = ngram_hashes * GOLDEN_RATIO_64
            ngram_hashes[:-n] += word_hashes[n:]
