"""Test token budgets against hand-computed values, and sampling against a sequential reference."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from ledgerloom.llm import mixing
from ledgerloom.llm.mixing import Level, Recipe, allocate_leaf_budgets, mix_documents
from tests.comparison import assert_same_rows

LEVELS = (
    Level("domain", {"web": 3, "spam": 0}),
    Level("lang", {"de": 9, "web/de": 0.5}),
    Level("source"),
)


@pytest.mark.parametrize(
    "tokens, expected",
    [
        # Web gets 300 and German a third of that. Source b covers source a's shortfall.
        (400, [20, 80, 200, 100, 0]),
        # All German sources are exhausted, so English covers the shortfall. Books stay at 25%.
        (1200, [20, 200, 680, 300, 0]),
        # Books get a larger share only when all web sources are exhausted.
        (2000, [20, 200, 1000, 780, 0]),
        (9999, [20, 200, 1000, 2000, 0]),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(frame, tokens, expected):
    sizes = {
        "web/de/a": 10,
        "web/de/b": 100,
        "web/en/a": 500,
        "books/en/c": 1000,
        "spam/en/d": 900,
    }
    leaves = [(path.split("/"), size) for path, size in sizes.items()]
    recipe = Recipe(LEVELS, tokens, max_epochs=2)
    budgets_df = allocate_leaf_budgets(
        frame("path array<string>, available long", *leaves), recipe
    )
    actual = {"/".join(row.path): row.budget for row in budgets_df.collect()}
    assert actual == dict(zip(sizes, expected, strict=True))


def test_high_cardinality_siblings_are_allocated_in_few_buckets(spark, monkeypatch):
    captured_dfs = []
    original_allocate = mixing._share_among_bunches
    monkeypatch.setattr(
        mixing,
        "_share_among_bunches",
        lambda df: captured_dfs.append(df) or original_allocate(df),
    )
    leaves_df = spark.range(90_000).selectExpr(
        "array(string(id)) AS path", "array(2L, 7L, 50L)[int(id % 3)] AS available"
    )
    # The smallest hosts are capped at 2 tokens, which leaves 6.5 for each of the others.
    budgets_df = allocate_leaf_budgets(
        leaves_df, Recipe([Level("source")], tokens=450_000, max_epochs=1)
    )
    stats_df = budgets_df.groupBy("available").agg(
        F.min("budget"), F.max("budget"), F.sum("budget")
    )
    assert_same_rows(
        stats_df.collect(), [(2, 2, 2, 60_000), (7, 6, 7, 195_000), (50, 6, 7, 195_000)]
    )

    bucket_sizes = [bucket.nodes for bucket in captured_dfs[0].collect()]
    assert len(bucket_sizes) == 9 and max(bucket_sizes) < 1.1 * mixing.BUNCH_NODES


def test_budgets_match_water_filling_within_one_token(frame, rng, monkeypatch):
    monkeypatch.setattr(mixing, "BUNCH_NODES", 3)
    sizes = {f"host{i}": rng.choice([1, 5, 6, 9, 40, 300]) for i in range(200)}
    weights = {host: rng.choice([0.1, 0.55, 1, 3]) for host in sizes}
    recipe = Recipe([Level("source", weights)], tokens=3001, max_epochs=1)

    def compute_shares(water_level: float) -> dict[str, float]:
        return {
            host: min(size, water_level * weights[host]) for host, size in sizes.items()
        }

    low, high = 0.0, 3000.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if sum(compute_shares(mid).values()) < 3001 else (low, mid)
        )

    leaves_df = frame(
        "path array<string>, available long", *(([h], n) for h, n in sizes.items())
    )
    actual = {
        row.path[0]: row.budget
        for row in allocate_leaf_budgets(leaves_df, recipe).collect()
    }
    assert sum(actual.values()) == 3001
    assert all(
        abs(actual[host] - share) < 1 for host, share in compute_shares(low).items()
    )


def test_fills_each_leaf_budget_in_seeded_epoch_order(frame, rng, assert_built_in_only):
    sources = ["large"] * 500 + [None] * 150 + ["small"] * 10
    rows = [
        (doc_id, source, rng.randint(1, 40)) for doc_id, source in enumerate(sources)
    ]
    docs_df = frame("doc_id long, source string, size long", *rows)
    recipe = Recipe([Level("source")], tokens=15_001, max_epochs=3, seed=5)
    mixed_df = mix_documents(docs_df.repartition(5), recipe, col("size"))
    actual = mixed_df.select("doc_id", "source", "epoch", "n_taken").collect()

    budgets = Counter()
    for row in actual:
        budgets[row.source] += row.n_taken
    assert budgets.total() == 15_001 and abs(budgets["large"] - budgets[None]) <= 1
    assert budgets["small"] == 3 * sum(
        size for _, source, size in rows if source == "small"
    )

    expected = []
    for epoch in range(3):
        for doc_id, source, size in docs_df.sort(
            xxhash64(lit(5), lit(epoch), "doc_id")
        ).collect():
            if n_taken := min(size, budgets[source]):
                budgets[source] -= n_taken
                expected.append((doc_id, source, epoch, n_taken))
    assert_same_rows(actual, expected)
    assert_built_in_only(mixed_df)


def test_handles_edge_case_rows_and_column_name_collisions(frame):
    long_text = "word " * 100_000
    rows = [(1, None, "a"), (2, " ", "a"), (3, long_text, "b"), (None, "x\ty", "c")]
    rows += [(4, "1 2 3 4 5 6", "a")] * 2
    docs_df = frame("doc_id long, text string, source string", *rows)
    docs_df = docs_df.withColumns(
        {name: lit("old") for name in ("epoch", "path", "leaf_")}
    )
    mixed_df = mix_documents(docs_df, Recipe([Level("source")], tokens=12))
    expected = [
        (3, long_text, 0, 100_000, 4),
        (None, "x\ty", 0, 2, 2),
        (None, "x\ty", 1, 2, 2),
    ]
    expected += [(4, "1 2 3 4 5 6", 0, 6, 2)] * 2
    actual_df = mixed_df.select(
        "doc_id", "text", "epoch", "n_tokens", "n_taken", "path", "leaf_"
    )
    assert_same_rows(actual_df.collect(), [(*row, "old", "old") for row in expected])


def test_handles_empty_input(frame):
    docs_df = frame("doc_id long, text string, source string")
    assert mix_documents(docs_df, Recipe([Level("source")])).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        Level("source", {"a": -1})
