"""Test operators against brute-force implementations on random data with skew, ties and nulls."""

import random
import string
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from ledgerloom.functions.times import MICROS_PER_SECOND
from ledgerloom.operators import graph, ordered, temporal
from ledgerloom.operators.compare import diff_values, diff_rows
from ledgerloom.operators.joins import lookup_join, tiled_join
from ledgerloom.operators.similarity import (
    find_prefix_filter_candidates,
    find_similar_pairs,
)
from ledgerloom.operators.surrogate_keys import with_surrogate_key
from ledgerloom.operators.survivors import flag_latest, keep_latest
from tests.comparison import assert_same_rows
from tests.rows import after_noon

EVENT_SCHEMA = "id int, key string, second int, value int"


def generate_random_events(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    keys = ["hot"] * 5 + ["warm"] * 2 + [None, "a", "b", "c"]
    return [
        (n, rng.choice(keys), rng.randrange(40), rng.randrange(-9, 99))
        for n in range(count)
    ]


def with_timestamps(events: list[tuple]) -> list[tuple]:
    return [
        (n, key, after_noon(seconds=second), value) for n, key, second, value in events
    ]


@pytest.fixture(params=[7, 1000], ids=["sliced", "whole"])
def any_slicing(request, configure):
    configure({ordered.SLICE_ROWS_CONF_KEY: request.param})


def test_deduplication_keeps_latest_row_and_breaks_ties_by_greatest_value(frame):
    rows = [("a", 1, "z"), ("a", 2, None), ("a", 2, "b"), ("a", 2, "b")]
    rows += [(None, 1, "x"), (None, 3, "")]
    df = frame("key string, load int, text string", *rows).repartition(3)
    expected = [("a", 2, "b"), (None, 3, "")]
    assert_same_rows(keep_latest(df, ["key"], ["load"]).collect(), expected)
    flagged = flag_latest(df, ["key"], ["load"], "survives").collect()
    assert_same_rows((row[:3] for row in flagged), rows)
    assert_same_rows((row[:3] for row in flagged if row.survives), expected)


@pytest.mark.parametrize(
    ("how", "nulls_match", "expected"),
    [
        ("inner", False, [("a", 1)]),
        ("left", False, [("a", 1), ("b", None), (None, None)]),
        ("anti", False, [("b",), (None,)]),
        ("semi", True, [("a",), (None,)]),
        ("anti", True, [("b",)]),
    ],
)
def test_lookup_join_matches_null_keys_only_when_enabled(
    frame, how, nulls_match, expected
):
    df = frame("key string", ["a"], ["b"], [None])
    lookup_df = frame("key string, value int", ("a", 1), (None, 2), ("", 3))
    assert_same_rows(
        lookup_join(df, lookup_df, "key", how, nulls_match=nulls_match).collect(),
        expected,
    )


def test_tiled_join_matches_regular_join(frame):
    sizes = {"big": (23, 11), "small": (1, 2)}

    def make_join_side(index: int, name: str):
        rows = (
            (key, *size, n) for key, size in sizes.items() for n in range(size[index])
        )
        return frame(f"key string, lefts int, rights int, {name} int", *rows)

    joined_df = tiled_join(
        make_join_side(0, "a"),
        make_join_side(1, "b"),
        ["key"],
        "lefts",
        "rights",
        tile_rows=4,
    )
    expected = [
        (key, a, b) for key, (m, n) in sizes.items() for a in range(m) for b in range(n)
    ]
    assert_same_rows(joined_df.select("key", "a", "b").collect(), expected)


@pytest.mark.usefixtures("any_slicing")
@pytest.mark.parametrize("keys", [["key"], []])
def test_window_measures_match_brute_force(frame, keys):
    events = [
        (n, key, second or None, value or None)
        for n, key, second, value in generate_random_events(300, 1)
    ]
    result_df = ordered.with_window_measures(
        frame(EVENT_SCHEMA, *events),
        keys,
        ["second", "id"],
        position=ordered.row_number(),
        size=ordered.group_size(),
        total=ordered.running_sum("value"),
        least=ordered.running_min("value"),
        most=ordered.running_max("value"),
        before=ordered.previous_row("id"),
        after=ordered.next_row("id"),
    )
    expected = []
    for n, key, _, _ in events:
        group = sorted(
            (e[2] or 0, e[0], e[3]) for e in events if not keys or e[1] == key
        )
        ids = [None, *(member[1] for member in group), None]
        position = ids.index(n)
        values = [member[2] for member in group[:position] if member[2] is not None]
        running_stats = (
            sum(values),
            min(values, default=None),
            max(values, default=None),
        )
        expected.append(
            (
                n,
                position,
                len(group),
                *running_stats,
                ids[position - 1],
                ids[position + 1],
            )
        )
    columns = (
        "id",
        "position",
        "size",
        "total",
        "least",
        "most",
        "before.id",
        "after.id",
    )
    assert_same_rows(result_df.select(*columns).collect(), expected)
    assert not [name for name in result_df.columns if name.startswith("_")]


@pytest.mark.usefixtures("any_slicing")
def test_as_of_join_finds_latest_state_at_or_before_event(frame):
    events = generate_random_events(150, 2)
    states = generate_random_events(40, 3)
    time_col = col("second")
    joined_df = temporal.as_of_join(
        frame(EVENT_SCHEMA, *events),
        time_col,
        frame(EVENT_SCHEMA, *states),
        time_col,
        "key",
        ["id"],
    )

    def find_latest_state_id(key, second):
        candidates = [
            (s[2], s[0]) for s in states if key and s[1] == key and s[2] <= second
        ]
        return max(candidates)[1] if candidates else None

    expected = [(n, find_latest_state_id(key, second)) for n, key, second, _ in events]
    assert_same_rows(joined_df.select("id", "as_of.id").collect(), expected)


@pytest.mark.usefixtures("any_slicing")
def test_trailing_totals_include_both_window_bounds(frame):
    events = generate_random_events(200, 4)
    events_df = frame(
        "id int, key string, at timestamp_ntz, value int", *with_timestamps(events)
    )
    totals_df = temporal.with_trailing_totals(
        events_df, "key", "at", "value", 5 * MICROS_PER_SECOND
    )
    expected = []
    for n, key, second, _ in events:
        window = [e[3] for e in events if e[1] == key and second - 5 <= e[2] <= second]
        expected.append((n, len(window), sum(window)))
    assert_same_rows(
        totals_df.select("id", "trailing_count", "trailing_sum").collect(), expected
    )


@pytest.mark.usefixtures("any_slicing")
def test_forward_totals_include_start_and_exclude_end(frame):
    starts = generate_random_events(40, 5)
    events = generate_random_events(150, 6)
    schema = "id int, key string, at timestamp_ntz, value int"
    periods_df = frame(schema, *with_timestamps(starts))
    events_df = frame(schema, *with_timestamps(events))
    totals_df = temporal.with_forward_totals(
        periods_df, "at", 5 * MICROS_PER_SECOND, events_df, "at", "key", "value"
    )
    expected = []
    for n, key, second, _ in starts:
        window = [e for e in events if e[1] == key and second <= e[2] < second + 5]
        first_event_at = (
            after_noon(seconds=min(e[2] for e in window)) if window else None
        )
        expected.append((n, len(window), sum(e[3] for e in window), first_event_at))
    result_df = totals_df.select("id", "event_count", "event_sum", "first_event_at")
    assert_same_rows(result_df.collect(), expected)


def test_connected_components_handle_long_chains_and_hubs(frame):
    chain = random.Random(7).sample(range(200), 200)
    memberships = [
        *(
            (node, f"step-{n + offset}")
            for n, node in enumerate(chain)
            for offset in (0, 1)
        ),
        *((node, "hub") for node in range(1000, 1300)),
        *((node, "pair") for node in (2000, 2001, 2001)),
        (3000, "alone"),
    ]
    labels = dict(
        graph.connected_components(
            frame("node int, link string", *memberships)
        ).collect()
    )
    components = {
        frozenset(n for n in labels if labels[n] == label)
        for label in set(labels.values())
    }
    assert components == set(map(frozenset, [chain, range(1000, 1300), (2000, 2001)]))


def brute_force_earliest_arrivals(sources: dict, edges: list[tuple]) -> dict:
    arrival_times = dict(sources)
    for sender, receiver, time in sorted(edges, key=lambda edge: edge[2]):
        if sender in arrival_times and arrival_times[sender] < time:
            arrival_times[receiver] = min(arrival_times.get(receiver, time), time)
    return arrival_times


@pytest.mark.parametrize("chain_length", [0, 100])
def test_earliest_arrivals_match_brute_force(frame, monkeypatch, chain_length):
    monkeypatch.setattr(graph, "HOPS_BEFORE_SHORTCUTS", 2 if chain_length else 24)
    rng = random.Random(8)
    random_edges = [
        (rng.randrange(25), rng.randrange(25), rng.randrange(12)) for _ in range(90)
    ]
    chain = [(100 + n, 101 + n, 1 + n) for n in range(chain_length)]
    edges = [
        (a, b, after_noon(seconds=second)) for a, b, second in random_edges + chain
    ]
    sources = {
        0: after_noon(seconds=1),
        1: after_noon(seconds=11),
        100: after_noon(seconds=0),
    }
    result_df = graph.find_earliest_arrivals(
        frame("node int, reached_at timestamp_ntz", *sources.items()),
        frame("sender int, receiver int, time timestamp_ntz", *edges),
    )
    assert_same_rows(
        result_df.collect(), brute_force_earliest_arrivals(sources, edges).items()
    )


@pytest.mark.parametrize(
    "crowded_bucket", [50, 2], ids=["small buckets", "crowded buckets"]
)
def test_similar_pairs_match_brute_force(frame, crowded_bucket):
    rng = random.Random(9)
    base_sets = [set(rng.sample(range(200), 30)) for _ in range(6)]
    variants = [
        base ^ set(rng.sample(range(200), n % 6))
        for base in base_sets
        for n in range(12)
    ]
    sets = [*variants, set(), set()]
    sets_df = frame("id int, elements array<int>", *enumerate(map(sorted, sets)))
    pairs = combinations(enumerate(variants), 2)
    scored_pairs = [(m, n, len(a & b) / len(a | b)) for (m, a), (n, b) in pairs]
    expected = [pair for pair in scored_pairs if pair[2] >= 0.8]
    assert_same_rows(
        find_similar_pairs(sets_df, 0.8, crowded_bucket).collect(), expected
    )


def test_prefix_filter_keeps_similar_pairs_with_few_false_positives(frame):
    rng = random.Random(3)

    def generate_name_address_trigrams() -> set[int]:
        names = (
            "".join(rng.choices(string.ascii_lowercase, k=length)) for length in (6, 7)
        )
        text = f"{' '.join(names)} 12 long meadow road, springfield"
        return {int.from_bytes(text[n : n + 3].encode()) for n in range(len(text) - 2)}

    # Nested sets with sizes near the thresholds where the filter combines fewer elements.
    nested_sets = [
        set(range(size)) for size in (4, 5, 6, 7, 52, 64, 65, 80, 81, 250, 251, 312)
    ]
    sets = [*nested_sets, *(generate_name_address_trigrams() for _ in range(2000))]
    sets_df = frame("set_id int, elements array<int>", *enumerate(map(list, sets)))
    candidates = set(
        map(tuple, find_prefix_filter_candidates(sets_df, 0.8).distinct().collect())
    )
    pairs = combinations(enumerate(nested_sets), 2)
    assert {(m, n) for (m, a), (n, b) in pairs if len(a) / len(b) >= 0.8} <= candidates
    assert len(candidates) < len(sets)


def test_earliest_arrivals_prune_edges_between_iterations(frame, monkeypatch):
    edge_counts = []
    original_open_hops = graph._open_hops

    def spy_open_hops(hops_df, *args):
        edge_counts.append(hops_df.count())
        return original_open_hops(hops_df, *args)

    monkeypatch.setattr(graph, "_open_hops", spy_open_hops)
    chain = [(n, n + 1, after_noon(seconds=n + 1)) for n in range(8)]
    unreachable_edges = [(100 + n, 200 + n, after_noon(seconds=1)) for n in range(50)]
    result_df = graph.find_earliest_arrivals(
        frame("node int, reached_at timestamp_ntz", (0, after_noon(seconds=0))),
        frame(
            "sender int, receiver int, time timestamp_ntz", *chain, *unreachable_edges
        ),
    )
    assert result_df.count() == 9 and edge_counts == [58, 5]


def test_surrogate_keys_are_unique_above_offset_and_deterministic(spark):
    df = spark.range(10_000)
    keys = dict(with_surrogate_key(df, "id", "key", after=50).collect())
    assert max(Counter(keys.values()).values()) == 1 and min(keys.values()) > 50
    assert (
        dict(with_surrogate_key(df.repartition(3), "id", "key", after=50).collect())
        == keys
    )


def test_diff_values_classifies_inserts_updates_and_deletes(frame):
    schema = "key string, a string, b int"
    old_df = frame(
        schema,
        ("same", None, 1),
        ("edited", "x", 1),
        ("gone", "x", None),
        (None, "x", 1),
    )
    new_df = frame(
        schema, ("same", None, 1), ("edited", None, 1), ("new", None, 2), (None, "y", 1)
    )
    expected = [
        ("edited", "a", "updated", "x", None),
        ("gone", "a", "deleted", "x", None),
        ("new", "b", "inserted", None, "2"),
    ]
    assert_same_rows(diff_values(old_df, new_df, "key", ["a", "b"]).collect(), expected)


def test_diff_rows_counts_duplicates(frame):
    old_df = frame("n int", [1], [1], [2], [None])
    new_df = frame("n int", [1], [2], [3], [None])
    assert_same_rows(diff_rows(old_df, new_df).collect(), [[1], [3]])
