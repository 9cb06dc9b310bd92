"""Test suffix sorting against Python's sort, and passage removal against a brute-force search."""

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view

from ledgerloom.llm.repeated_passages import remove_repeated_passages
from ledgerloom.llm.suffix_sort import deep_shallow_sort
from tests.comparison import assert_same_rows
from tests.llm.prose import replace_random_words, generate_text


def brute_force_repeated_passages(rows: list[tuple], width: int) -> list[tuple]:
    rows = [
        (doc_id, 1 << 63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window, expected = {}, []
    for _, rank, data in sorted(rows, key=lambda row: row[1]):
        for start in range(len(data) - width + 1):
            min_rank_by_window.setdefault(data[start : start + width], rank)
    for doc_id, rank, data in rows:
        mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if min_rank_by_window[data[start : start + width]] < rank:
                mask[start : start + width] = b"x" * width
        kept_bytes = bytes(
            byte for byte, masked in zip(data, mask, strict=True) if not masked
        )
        expected.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", mask)],
                kept_bytes,
            )
        )
    return expected


def collect_as_tuples(df) -> list[tuple]:
    return [
        (*row[:2], list(map(tuple, row.spans)), bytes(row.kept)) for row in df.collect()
    ]


@given(
    st.lists(st.sampled_from([b"a", b"\0", b"\xff", b"ab" * 9, b"a" * 30]), max_size=30)
)
def test_sorts_suffixes_and_flags_group_starts(parts):
    data, depth = b"".join(parts), 50
    suffixes = sliding_window_view(np.frombuffer(data + bytes(depth), np.uint8), depth)[
        :-1
    ]
    order, is_group_start = deep_shallow_sort(suffixes, np.zeros(len(data), np.uint64))
    actual = [suffixes[start].tobytes() for start in order]
    assert sorted(order) == list(range(len(data))) and actual == sorted(actual)
    assert list(is_group_start) == [
        current != previous for current, previous in zip(actual, [None, *actual])
    ]


@pytest.mark.parametrize(
    "width, settings",
    [
        (50, {}),
        (50, {"block_bytes": 9000, "common_anchor": 6, "fan_out": 4}),
        (50, {"block_bytes": 9000, "common_anchor": 6, "fan_out": 3}),
        (17, {"block_bytes": 30_000, "common_anchor": 40}),
    ],
)
def test_removal_matches_brute_force(frame, rng, width, settings):
    base = generate_text(rng, 150, "east")
    footer = generate_text(rng, 12)
    long_text = generate_text(rng, 20_000)
    texts = [None, "", "short", "short", "a" * 3000, "a" * 50, "a" * 49]
    texts += ["ab" * 400, "\0" * 70, "\0" * 60]
    texts += [
        long_text,
        long_text[5000:90_000],
        long_text[:49],
        long_text[100:150],
        long_text[200:230],
        long_text[230:260],
    ]
    texts += (
        [base] * 15
        + [replace_random_words(rng, base, 4) for _ in range(15)]
        + [generate_text(rng, 30) * 3]
    )
    texts += [
        f"{generate_text(rng, 9)} {footer} {generate_text(rng, rng.randint(0, 9))}"
        for _ in range(60)
    ]
    texts += ["".join(rng.choices(["ab" * 8, "a" * 21, "é"], k=25)) for _ in range(30)]
    rng.shuffle(texts)
    duplicate = generate_text(rng, 40)
    rows = [
        *enumerate(texts, -20),
        (900, duplicate),
        (900, duplicate),
        (None, duplicate),
        (None, footer * 2),
    ]
    result_df = remove_repeated_passages(
        frame("doc_id long, text string", *rows), width, **settings
    )
    assert_same_rows(
        collect_as_tuples(result_df), brute_force_repeated_passages(rows, width)
    )


def test_handles_empty_input_and_column_name_collisions(frame):
    schema = "doc_id long, text string, receiver string, kept int"
    assert remove_repeated_passages(frame(schema)).collect() == []
    result_df = remove_repeated_passages(
        frame(schema, (1, None, "x", 1), (2, "a", None, 2))
    )
    assert_same_rows(collect_as_tuples(result_df), [(1, 0, [], b""), (2, 1, [], b"a")])
