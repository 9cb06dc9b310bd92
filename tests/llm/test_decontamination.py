"""Test benchmark decontamination against a brute-force n-gram search."""

import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import decontamination
from ledgerloom.llm.decontamination import decontaminate, find_leaks
from ledgerloom.llm.texts import PUNCTUATION_TRANSLATION, TokenizedTexts
from tests.comparison import assert_same_rows
from tests.llm.prose import replace_random_words, lower_ascii, generate_text

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_contamination(
    texts: list, items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index, expected = {}, []
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    for doc_id, words in enumerate(map(tokenize, texts)):
        hit_positions, hit_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    hit_ids |= item_ids
        expected.append(
            (doc_id, len(words), len(hit_positions), sorted(map(str, hit_ids - {None})))
        )
    return expected


@pytest.mark.parametrize("shard_bytes", [64 << 20, 5000])
def test_leaks_match_brute_force(documents, frame, rng, shard_bytes):
    long_item = generate_text(rng, 40, "east")
    other_item = generate_text(rng, 25)
    null_id_item = generate_text(rng, 12)
    items = [
        (9, long_item),
        (10, long_item),
        (9, long_item),
        (100, other_item),
        (None, null_id_item),
        (3, "Two, words!"),
    ]
    items += [(4, "É1"), (5, None), (6, " ?! "), (7, "la " * 30)]
    texts = [
        None,
        "",
        "...",
        long_item,
        other_item.upper().replace(" ", ";\n "),
        null_id_item,
    ]
    texts += ["la " * 9, "la " * 99]
    texts += [
        "two",
        "words",
        "TWO-words",
        "two words two_words",
        "é1",
        "É1",
        "x É1 two words",
    ]
    texts += [
        f"{generate_text(rng, 200_000)} {other_item}",
        " ".join(other_item.split()[:9]),
        long_item,
    ]
    texts += [
        f"{generate_text(rng, 9)} {replace_random_words(rng, long_item, 2)} {replace_random_words(rng, other_item, 1)}"
        for _ in range(20)
    ]
    leaks_df = find_leaks(
        documents(texts).coalesce(2), frame(BENCHMARK_SCHEMA, *items), 10, shard_bytes
    )
    assert_same_rows(
        leaks_df.drop("text", "spans").collect(),
        brute_force_contamination(texts, items),
    )


def test_hash_collisions_do_not_cause_false_matches():
    hash_set = decontamination._build_hash_set(
        pa.table({"phrase": ["real item"], "item_id": ["1"]})
    )
    words = TokenizedTexts([b"other words, Real item"], PUNCTUATION_TRANSLATION)
    colliding_hashes = np.repeat(hash_set["hashes"], 4)
    assert list(
        decontamination._find_verified_hits(words, 2, colliding_hashes, hash_set)[0]
    ) == [2]


def test_removes_documents_or_spans_and_preserves_other_columns(frame):
    rows = [
        (1, "Né: one, TWO. Mid ünï one two", 5),
        (None, "clean", 6),
        (3, None, None),
    ]
    docs_df = frame("doc_id long, text string, leaks_ int", *rows)
    benchmark_df = frame(BENCHMARK_SCHEMA, (1, "one two"))
    assert_same_rows(decontaminate(docs_df, benchmark_df).collect(), rows[1:])
    stripped_df = decontaminate(docs_df, benchmark_df, remove="spans")
    assert_same_rows(stripped_df.collect(), [(1, "Né: . Mid ünï ", 5), *rows[1:]])


def test_handles_empty_inputs(documents, frame):
    assert find_leaks(documents([]), frame(BENCHMARK_SCHEMA, (1, "a"))).collect() == []
    assert find_leaks(documents(["a b"]), frame(BENCHMARK_SCHEMA)).collect() == [
        (0, "a b", 2, 0, [], [])
    ]
