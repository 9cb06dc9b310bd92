"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte frequencies. A byte is encoded in the
longest context in which it was observed, after an escape from each longer context. Escapes use
method C (PPMC) with exclusion: bytes ruled out by a longer context are excluded from shorter ones.
The trees are frozen after training, and each text is assigned the language that encodes the full
text in the fewest bits.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    row_number,
    when,
    xxhash64,
)

from ledgerloom.llm.arrays import (
    lengths_to_offsets,
    find_in_sorted,
    run_start_mask,
    segment_ids,
    find_runs,
    expand_ranges,
)
from ledgerloom.llm.columns import with_struct_fields
from ledgerloom.llm.texts import (
    as_bytes,
    iter_chunks,
    sliding_uint64_view,
    configure_arrow_batch_size,
)
from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.scratch import materialize, materialize_with_count

UNDETERMINED = "und"
# A byte, its context and its text index must fit together in a 64-bit sort key.
MAX_ORDER = 4
_TEXT_BITS = 64 - 8 * (MAX_ORDER + 1)


@dataclass(frozen=True)
class _ContextLevel:
    """Statistics for one context length. An n-gram packs a context and next byte in an integer."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """PPM statistics for one language, built from its highest-order n-gram counts."""

    def __init__(
        self, max_order_ngrams: np.ndarray, max_order_counts: np.ndarray, order: int
    ):
        self.levels = []
        # The order -1 fallback is a uniform distribution over all bytes.
        backoff_ngrams = np.arange(256, dtype=np.uint64)
        backoff_probs = np.full(256, 1 / 256)
        for length in range(order + 1):
            ngrams, inverse = np.unique(
                _last_bytes(max_order_ngrams, length + 1), return_inverse=True
            )
            counts = np.bincount(inverse, max_order_counts)
            context_starts, num_successors = find_runs(run_start_mask(ngrams >> 8))
            totals = np.add.reduceat(counts, context_starts) + num_successors
            probs = counts / np.repeat(totals, num_successors)
            # An escape excludes this context's bytes, so renormalize over the remaining mass.
            backoff_idx = np.searchsorted(
                backoff_ngrams, _last_bytes(ngrams, max(length, 1))
            )
            remaining_mass = 1 - np.add.reduceat(
                backoff_probs[backoff_idx], context_starts
            )
            escape_weights = (
                num_successors
                / totals
                / np.where(remaining_mass > 0, remaining_mass, 1)
            )
            self.levels.append(
                _ContextLevel(
                    ngrams,
                    -np.log2(probs),
                    ngrams[context_starts] >> 8,
                    -np.log2(escape_weights),
                )
            )
            backoff_ngrams, backoff_probs = ngrams, probs

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending_idx = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(ngrams[pending_idx], length + 1)
            matched, positions = find_in_sorted(level.grams, suffixes)
            bits[pending_idx[matched]] += level.gram_bits[positions]
            pending_idx = pending_idx[~matched]
            escaped, positions = find_in_sorted(level.contexts, suffixes[~matched] >> 8)
            bits[pending_idx[escaped]] += level.escape_bits[positions]
        bits[pending_idx] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A context tree for each language, with contexts of up to ``order`` bytes."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the total code length in bits of each text (rows) in each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for chunk in iter_chunks(texts):
            for ngrams, text_idx in _iter_ngrams(texts[chunk], self.order):
                # Sort so that each distinct n-gram is looked up only once per tree.
                keys = np.sort(ngrams << _TEXT_BITS | text_idx.view(np.uint64))
                ngrams = keys >> _TEXT_BITS
                text_idx = (keys % (1 << _TEXT_BITS)).view(np.int64)
                run_starts, run_lengths = find_runs(run_start_mask(ngrams))
                for lang_idx, tree in enumerate(self.trees.values()):
                    ngram_bits = np.repeat(
                        tree.code_lengths(ngrams[run_starts]), run_lengths
                    )
                    bits[chunk, lang_idx] += np.bincount(
                        text_idx, ngram_bits, len(bits[chunk])
                    )
        return bits


def train_language_model(
    examples: DataFrame,
    order: int = MAX_ORDER,
    training_bytes: int = 8 << 20,
    texts_per_language: int = 1000,
) -> LanguageModel:
    """Train a language ID model on a bounded sample of ``examples`` (``text``, ``lang``).

    ``training_bytes`` is split evenly across languages. Whole texts are sampled in hash order until
    a language reaches its byte budget or ``texts_per_language``, which also bounds the model size.
    Texts are deduplicated. Rows with a null language or no letters are ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    valid_examples = examples.filter(col("lang").isNotNull() & _has_letter(col("text")))
    valid_examples = valid_examples.select(
        "lang", "text", xxhash64("text").alias("draw")
    )
    text_sizes = valid_examples.select(
        "lang", "draw", octet_length("text").alias("bytes")
    )
    text_sizes = materialize(text_sizes.distinct())
    lang_counts, num_languages = materialize_with_count(
        text_sizes.groupBy("lang").count()
    )
    # Limit the sort to each language's lowest hashes, about twice as many as can be sampled.
    is_candidate = (col("draw") / 2.0**64 + 0.5) * col(
        "count"
    ) <= 2 * texts_per_language + 20
    lang_window = Window.partitionBy("lang").orderBy("draw")
    has_budget = F.sum("bytes").over(lang_window) - col("bytes") < training_bytes / max(
        num_languages, 1
    )
    hash_cutoffs = (
        lookup_join(text_sizes, lang_counts, "lang")
        .filter(is_candidate)
        .withColumn(
            "is_taken",
            has_budget & (row_number().over(lang_window) <= texts_per_language),
        )
        .filter("is_taken")
        .groupBy("lang")
        .agg(F.max("draw").alias("last_draw"))
    )
    sample = lookup_join(valid_examples, materialize(hash_cutoffs), "lang").filter(
        "draw <= last_draw"
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["lang"].dictionary_encode()
            for lang_idx, language in enumerate(labels.dictionary):
                texts = as_bytes(
                    batch["text"].filter(labels.indices.to_numpy() == lang_idx)
                )
                for ngrams, _ in _iter_ngrams(texts, order):
                    ngrams, counts = np.unique(
                        ngrams.view(np.int64), return_counts=True
                    )
                    columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
                    yield pa.record_batch(columns, ["lang", "gram", "count"])

    ngram_counts = (
        sample.select("lang", "text")
        .distinct()
        .mapInArrow(count_ngrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    by_language = ngram_counts.group_by("lang", use_threads=False).aggregate(
        [("gram", "list"), ("count", "list")]
    )
    columns = (
        by_language.sort_by("lang").select(["lang", "gram_list", "count_list"]).columns
    )
    trees = {
        language.as_py(): ContextTree(
            ngrams.values.to_numpy().view(np.uint64), counts.values.to_numpy(), order
        )
        for language, ngrams, counts in zip(*columns, strict=True)
    }
    return LanguageModel(trees, order)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of ``text``, adding ``lang_pred``, ``score`` and ``bits_per_byte``.

    The score is the predicted language's posterior probability under a uniform prior. Ties are
    broken alphabetically. Text that is null or has no letters is labelled ``und``, with score 0 and
    null ``bits_per_byte``, as is all text if the model has no languages. Rows are scored
    independently on their full text. Existing columns with the output names are overwritten, and
    empty input returns no rows.
    """
    configure_arrow_batch_size(documents.sparkSession)
    labels = np.array([*model.trees, UNDETERMINED], object)

    @arrow_udf("lang_pred string, score double, bits_per_byte double")
    def identify(column: pa.Array) -> pa.Array:
        texts = as_bytes(column)
        lengths = np.array(list(map(len, texts)))
        bits = model.code_lengths(texts) if model.trees else np.zeros((len(texts), 1))
        is_unknown = (lengths == 0) | (not model.trees)
        min_bits = bits.min(axis=1)
        fields = {
            "lang_pred": pa.array(
                labels[np.where(is_unknown, -1, bits.argmin(axis=1))], pa.string()
            ),
            "score": np.where(
                is_unknown, 0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            ),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(lengths, 1), mask=is_unknown
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    text = col("text")
    return with_struct_fields(documents, identify(when(_has_letter(text), text)))


def is_identified(min_score: float = 0.5, max_bits_per_byte: float = 8.0) -> Column:
    """Return whether a row from ``identify_languages`` meets the score and compression thresholds.

    By default, the language must be at least as likely as all others combined, and its encoding
    must be no larger than the raw text.
    """
    meets_thresholds = (col("score") >= min_score) & (
        col("bits_per_byte") <= max_bits_per_byte
    )
    return coalesce(meets_thresholds, lit(False))


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * num_bytes) - 1)


def _iter_ngrams(
    texts: Sequence[bytes], order: int, batch_bytes: int = 2 << 20
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte and its text index, in batches of ``batch_bytes``.

    A-Z is lowercased, and each text is left-padded with spaces.
    """
    byte_windows = sliding_uint64_view((b" " * 7).join([b"", *texts, b""]).lower(), ">")
    offsets = lengths_to_offsets(list(map(len, texts)))
    for start in range(0, offsets[-1], batch_bytes):
        batch_offsets = offsets.clip(start, start + batch_bytes)
        lengths = np.diff(batch_offsets)
        ngrams = byte_windows[
            expand_ranges(batch_offsets[:-1] + 7 * np.arange(len(texts)), lengths)
        ]
        yield _last_bytes(ngrams.astype(np.uint64), order + 1), segment_ids(lengths)
