"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import re
from itertools import combinations

import pytest

from ledgerloom.llm import near_duplicates
from ledgerloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.comparison import assert_same_rows
from tests.llm.prose import (
    replace_random_words,
    lower_ascii,
    generate_text,
    generate_words,
)


def brute_force_near_duplicates(
    texts: list, similarity: SimilarityConfig
) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
        width = similarity.shingle_words
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        return {tuple(words[start : start + width]) for start in starts}

    shingles, groups = list(map(get_shingles, texts)), list(range(len(texts)))
    for left, right in combinations(groups, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= similarity.percent * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted([groups[left], groups[right]])
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingles[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


@pytest.mark.parametrize(
    "similarity, block_places",
    [(SimilarityConfig(3, 85), 1000), (SimilarityConfig(), 8)],
)
def test_groups_match_brute_force(documents, rng, similarity, block_places):
    cluster_text = generate_text(rng, 200)
    shared_prefix = generate_text(rng, 100)
    long_text = generate_text(rng, 30_000)
    chain_words = generate_words(rng, 400)
    texts = [None, "", " \t\n", " \n", "One", "one", "É", "é"]
    texts += ["two  Words", "two\twords", "a\0", "a"]
    texts += [
        "x" * 100_000,
        "x" * 100_001,
        "la " * 500,
        "la " * 20,
        long_text,
        replace_random_words(rng, long_text, 50),
    ]
    texts += [cluster_text] * 30 + [
        replace_random_words(rng, cluster_text, rng.randint(1, 7)) for _ in range(60)
    ]
    # Two outliers that are similar to each other but too far from the cluster center to match it.
    outlier = replace_random_words(rng, cluster_text, 8)
    texts += [outlier, replace_random_words(rng, outlier, 1)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(5, 30))}" for _ in range(40)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [generate_text(rng, rng.randint(1, 80)) for _ in range(40)]
    rng.shuffle(texts)
    groups_df = group_near_duplicates(documents(texts), similarity, block_places)
    assert_same_rows(
        groups_df.collect(), brute_force_near_duplicates(texts, similarity)
    )


def test_similarity_threshold_is_inclusive(documents):
    def build_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 2))

    specs = [("a", 20), ("a", 17), ("b", 20), ("b", 16)]
    specs += [("c", 400), ("c", 340), ("d", 400), ("d", 339)]
    groups_df = group_near_duplicates(
        documents([build_text(*spec) for spec in specs]), SimilarityConfig(3, 85)
    )
    assert [row.component_id for row in sorted(groups_df.collect())] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
    ]


# Later pages match duplicates in separate candidate lists; the first page needs a cluster search.
@pytest.mark.parametrize(
    "twinned, tiles_per_page", [(slice(-10, None), 0), (slice(10), 2)]
)
def test_skips_pairwise_comparison_of_pages_sharing_only_a_template(
    documents, rng, monkeypatch, twinned, tiles_per_page
):
    template = generate_text(rng, 104)
    original_link = near_duplicates._link
    tile_row_counts = []
    unique_words = [
        [f"p{page}w{word}" for word in range(rng.randint(14, 40))]
        for page in range(150)
    ]
    texts = [" ".join([template, *words]) for words in unique_words]
    texts += [f"{text} again" for text in texts[twinned]]

    def spy_link(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_link(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_link", spy_link)
    groups_df = group_near_duplicates(documents(texts), block_places=8)
    assert_same_rows(
        groups_df.collect(), brute_force_near_duplicates(texts, SimilarityConfig())
    )
    assert tile_row_counts[0] > len(texts) and tile_row_counts[
        1
    ] <= tiles_per_page * len(texts)


def test_finds_cross_component_edges_at_similarity_threshold(frame):
    # Shared and unique word counts: equal-size and subset pairs at the threshold, then just below.
    specs = [("a", 80, 10), ("a", 80, 10), ("b", 80, 0), ("b", 80, 20)]
    specs += [("c", 80, 10), ("c", 80, 11), ("d", 80, 0), ("d", 80, 21)]
    texts = [
        " ".join(
            [
                *(f"{prefix}{n}" for n in range(num_shared)),
                *(f"{doc_id}.{n}" for n in range(num_unique)),
            ]
        )
        for doc_id, (prefix, num_shared, num_unique) in enumerate(specs)
    ]
    schema = "neighbourhood long, doc_id long, places long, node long, core long"
    candidates_df = frame(
        schema, *((0, doc_id, 1, doc_id, 3) for doc_id in range(len(texts)))
    )
    texts = frame(
        "doc_id long, text string", *enumerate(texts), (3, None), (3, "other words")
    )
    edges_df = near_duplicates._find_cross_component_edges(
        candidates_df, texts, SimilarityConfig(1, 80), block_places=2
    )
    assert set(map(tuple, edges_df.collect())) == {(0, 0), (1, 0), (2, 2), (3, 2)}


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(frame):
    rows = [
        (2, "a b", 1, "x"),
        (1, "A b", 2, None),
        (1, "A b", 2, None),
        (None, "a b", 3, "y"),
    ]
    rows += [(5, None, 4, "z"), (6, None, 5, "z")]
    rows += [(7, "c", 6, "u"), (7, "d", 7, "v"), (8, "c", 8, "w")]
    deduplicated_df = drop_near_duplicates(
        frame("doc_id long, text string, kept int, row_ string", *rows)
    )
    assert deduplicated_df.columns == ["doc_id", "text", "kept", "row_"]
    assert_same_rows(
        deduplicated_df.collect(), [rows[1], rows[3], rows[4], rows[5], rows[7]]
    )


def test_handles_empty_input(documents):
    assert group_near_duplicates(documents([])).collect() == []
