"""Test language ID code lengths against a reference PPM coder, and accuracy on held-out texts."""

import math
from collections import Counter, defaultdict

import pytest

from ledgerloom.llm.language_id import (
    identify_languages,
    is_identified,
    train_language_model,
)
from tests.llm.prose import SYLLABLES, generate_text

EXAMPLES_SCHEMA = "text string, lang string"


def brute_force_bits(examples: set[str], text: str, order: int) -> float:
    def iter_contexts(sample: str):
        data = b" " * order + sample.encode().lower()
        for pos in range(order, len(data)):
            yield [data[pos - length : pos] for length in range(order, -1, -1)], data[
                pos
            ]

    next_byte_counts = defaultdict(Counter)
    for contexts, byte in (
        pair for example in examples for pair in iter_contexts(example)
    ):
        for context in contexts:
            next_byte_counts[context][byte] += 1

    bits = 0.0
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for counts in filter(None, map(next_byte_counts.get, contexts)):
            total = len(counts) + sum(
                counts[symbol] for symbol in counts.keys() - excluded
            )
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 4])
def test_code_lengths_match_brute_force(frame, rng, order):
    rows = [
        (generate_text(rng, 40, language), language)
        for language in SYLLABLES
        for _ in range(5)
    ]
    model = train_language_model(
        frame(EXAMPLES_SCHEMA, *rows, *rows[:4], ("x", None), (None, "y")), order
    )
    texts = [
        "",
        "T",
        "zq\0 ☃",
        generate_text(rng, 200, "south").upper(),
        generate_text(rng, 50, "east"),
    ]
    assert list(model.trees) == sorted(SYLLABLES)
    bits = model.code_lengths([text.encode() for text in texts])
    for text, actual in zip(texts, bits, strict=True):
        training_sets = [
            {row[0] for row in rows if row[1] == language} for language in model.trees
        ]
        assert actual == pytest.approx(
            [brute_force_bits(examples, text, order) for examples in training_sets]
        )


def test_classifies_held_out_and_edge_case_texts(frame, rng):
    rows = [
        (generate_text(rng, 60, language), language)
        for language in SYLLABLES
        for _ in range(40)
    ]
    model = train_language_model(frame(EXAMPLES_SCHEMA, *rows), training_bytes=9000)
    assert all(len(tree.levels[-1].grams) < 4000 for tree in model.trees.values())

    held_out = [
        (generate_text(rng, 4, language), language)
        for language in SYLLABLES
        for _ in range(20)
    ]
    held_out += [(None, "und"), ("", "und"), ("12 + 3 = ?", "und"), held_out[0]]
    held_out += [
        (generate_text(rng, 50_000) + generate_text(rng, 300_000, "east"), "east")
    ]
    rows = frame(
        "text string, expected string, score string",
        *((*row, "old") for row in held_out),
    )
    for row in (
        identify_languages(rows, model).withColumn("kept", is_identified()).collect()
    ):
        assert row.lang_pred == row.expected and row.kept == (row.expected != "und")
        assert 0.9 < row.score <= 1 if row.kept else row.score == 0

    unknown_lang_df = identify_languages(
        frame("text string", ("漢字だけの文章",)), model
    )
    assert (
        unknown_lang_df.first().lang_pred in SYLLABLES
        and unknown_lang_df.filter(is_identified()).isEmpty()
    )


def test_ties_break_alphabetically_and_untrained_model_returns_undetermined(frame):
    texts_df = frame("text string", ("same words",))
    tied_model = train_language_model(
        frame(EXAMPLES_SCHEMA, ("same words", "b"), ("same words", "a"))
    )
    assert identify_languages(texts_df, tied_model).first()[1:3] == ("a", 0.5)
    untrained_model = train_language_model(frame(EXAMPLES_SCHEMA))
    assert identify_languages(texts_df, untrained_model).first()[1:] == ("und", 0, None)
    assert identify_languages(texts_df.limit(0), tied_model).collect() == []
