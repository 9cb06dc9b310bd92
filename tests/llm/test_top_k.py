"""Test top-k search on the bit-sliced index against brute-force inner products."""

import math

import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.llm.top_k import MAX_COMPONENT, BitSlicedIndex, quantise
from tests.comparison import assert_same_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"
QUERY_SCHEMA = "query_id long, vector array<long>"


def brute_force_top_k(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    rows, expected = [row for row in rows if None not in row], []
    for query_id, query_vector in queries:
        scored = [
            (-sum(map(math.prod, zip(query_vector, v))), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return expected


@pytest.mark.parametrize("reach, block_rows", [(1, 70), (40, 32_768), (10**8, 150)])
def test_search_matches_brute_force(frame, rng, reach, block_rows):
    def random_vector(length: int = 12) -> list[int]:
        return [rng.randint(-reach, reach) for _ in range(length)]

    common_vector = random_vector()
    vectors = [
        [],
        [0] * 12,
        [-reach] * 12,
        [reach] * 12,
        random_vector(3),
        random_vector(15),
        common_vector,
    ]
    vectors += [
        common_vector if rng.random() < 0.3 else random_vector() for _ in range(400)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(vectors)), vectors, strict=True))
    queries = rows[:40]
    rows += [rows[50], (None, common_vector), (777, None)]
    index = BitSlicedIndex.build(
        frame(VECTOR_SCHEMA, *rows).withColumn("block", lit("x")), block_rows
    )
    queries_df = frame(
        QUERY_SCHEMA, *queries, queries[9], (None, common_vector), (777, None)
    )
    result_df = index.search(queries_df, k=20, block_queries=16)
    assert_same_rows(result_df.collect(), brute_force_top_k(rows, queries, 20))


def test_handles_fewer_than_k_rows_and_score_overflow(frame):
    rows = [(1, [MAX_COMPONENT]), (2, [-MAX_COMPONENT]), (3, [2])]
    result_df = BitSlicedIndex.build(frame(VECTOR_SCHEMA, *rows)).search(
        frame(QUERY_SCHEMA, rows[0])
    )
    assert_same_rows(
        result_df.collect(), [(1, 1, 3, 2 * MAX_COMPONENT), (1, 2, 2, -(1 << 63))]
    )


def test_empty_tables(frame):
    assert (
        BitSlicedIndex.build(frame(VECTOR_SCHEMA))
        .search(frame(QUERY_SCHEMA, (1, [1])))
        .collect()
        == []
    )
    assert (
        BitSlicedIndex.build(frame(VECTOR_SCHEMA, (1, [])))
        .search(frame(QUERY_SCHEMA))
        .collect()
        == []
    )


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(frame):
    vectors = [[0.5, -0.001, 0.0, 1e30], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = frame("v array<float>", *((vector,) for vector in vectors))
    actual = [row[0] for row in df.select(quantise(col("v"))).collect()]
    assert actual == [[32, -1, 0, MAX_COMPONENT], [], None, None, None, None]
