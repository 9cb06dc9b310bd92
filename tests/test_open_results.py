"""Tests for queries with load times, surrogate keys or estimates: exact checks where possible, bounds otherwise."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from ledgerloom.plans.estimates import audit_sample
from ledgerloom.queries import estimates, ingest, reporting, risk, streams
from ledgerloom.queries.inputs import QueryInputs
from ledgerloom.queries.sql import build_sql_query
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def larger_extracts(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def postings(spark, larger_extracts) -> list:
    return QueryInputs(spark, larger_extracts).postings().collect()


def group_rows_by_key(rows, key_func) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups


def month(posting):
    return posting.transaction_date.date().replace(day=1)


def stratum(posting):
    return month(posting), posting.transaction_type


@pytest.mark.parametrize(
    ("query", "records"),
    [
        (ingest.bronze_customers, "landed_customers"),
        (ingest.bronze_accounts, "landed_accounts"),
        (ingest.bronze_transactions, "landed_transactions"),
    ],
)
def test_bronze_loads_all_records_with_one_ingestion_timestamp(
    spark, extracts, query, records
):
    bronze_df = query(spark, extracts)
    assert_matches_sql(
        bronze_df.drop("ingestion_timestamp"), build_sql_query(records), extracts
    )
    [(load_time,)] = bronze_df.select("ingestion_timestamp").distinct().collect()
    assert timedelta(0) < datetime.now() - load_time < timedelta(minutes=10)


def test_streaming_bronze_loads_all_records_with_one_ingestion_timestamp_per_file(
    spark, extracts
):
    bronze_df = streams.stream_bronze_append(spark, extracts)
    assert_matches_sql(
        bronze_df.drop("ingestion_timestamp"),
        build_sql_query("landed_transactions"),
        extracts,
    )
    file_timestamps = (
        bronze_df.select("source_file", "ingestion_timestamp").distinct().collect()
    )
    assert len(dict(file_timestamps)) == len(file_timestamps) and all(
        dict(file_timestamps).values()
    )


def test_fact_surrogate_keys_map_one_to_one_to_natural_keys(spark, extracts):
    facts_df = reporting.gold_star_schema(spark, extracts)
    attributes_df = facts_df.drop("account_key", "customer_key")
    assert_matches_sql(attributes_df, build_sql_query("described_postings"), extracts)
    for dimension in ("account", "customer"):
        key_pairs = (
            facts_df.select(f"{dimension}_key", f"{dimension}_id").distinct().collect()
        )
        surrogate_keys, natural_keys = map(set, zip(*key_pairs, strict=True))
        assert (
            len(key_pairs) == len(surrogate_keys) == len(natural_keys)
            and None not in surrogate_keys
        )


def test_account_keys_are_unique_and_stable_across_loads(spark, extracts):
    dim_account_df = reporting.gold_dim_account(spark, extracts)
    attributes_df = dim_account_df.drop("account_key", "first_load_key")
    assert_matches_sql(attributes_df, build_sql_query("account_members"), extracts)
    rows = dim_account_df.collect()
    assert len({row.account_key for row in rows} - {None}) == len(rows)
    for row in rows:
        assert row.first_load_key == (row.account_key if row.in_first_load else None)


def test_similar_customers_match_brute_force_comparison(spark, extracts):
    similar_pairs_df = risk.similar_customers(spark, extracts)
    assert_matches_sql(similar_pairs_df, build_sql_query("all_similar_pairs"), extracts)


def test_approx_active_accounts_are_within_five_percent(
    spark, larger_extracts, postings
):
    postings_by_period = {
        **group_rows_by_key(
            postings, lambda posting: ("day", posting.transaction_date.date())
        ),
        **group_rows_by_key(postings, lambda posting: ("month", month(posting))),
        ("all", None): postings,
    }
    rows = estimates.approx_active_accounts(spark, larger_extracts).collect()
    assert len(rows) == len(postings_by_period)
    for row in rows:
        period_postings = postings_by_period[row.grain, row.period_start]
        exact_count = len({posting.account_id for posting in period_postings})
        assert row.posting_count == len(period_postings)
        assert abs(row.active_accounts - exact_count) <= max(0.05 * exact_count, 2)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, larger_extracts, postings
):
    strata = group_rows_by_key(postings, stratum)
    rows = estimates.approx_amount_quantiles(spark, larger_extracts).collect()
    assert len(rows) == len(strata)
    for row in rows:
        amounts = [
            posting.amount for posting in strata[row.month, row.transaction_type]
        ]
        assert row.posting_count == len(amounts)
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in amounts
            assert (
                sum(amount < value for amount in amounts) / len(amounts)
                <= quantile + 0.002
            )
            assert (
                sum(amount <= value for amount in amounts) / len(amounts)
                >= quantile - 0.002
            )


def test_busiest_accounts_include_all_heavy_hitters_and_no_low_volume_accounts(
    spark, larger_extracts, postings
):
    exact_counts = Counter((month(posting), posting.account_id) for posting in postings)
    monthly_totals = Counter(map(month, postings))
    rows = estimates.approx_busiest_accounts(spark, larger_extracts).collect()
    rows_by_key = {(row.month, row.account_id): row for row in rows}
    assert len(rows_by_key) == len(rows)
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.002 * monthly_totals[key[0]]
    } <= set(rows_by_key)
    for key, row in rows_by_key.items():
        assert row.month_postings == monthly_totals[row.month]
        assert (
            abs(row.estimated_postings - exact_counts[key])
            <= 0.001 * row.month_postings
        )
        assert exact_counts[key] >= 0.001 * row.month_postings


def test_audit_sample_takes_one_percent_of_each_stratum(
    spark, larger_extracts, postings
):
    stratum_sizes = Counter(map(stratum, postings))
    postings_by_id = {posting.transaction_id: posting for posting in postings}
    sample = estimates.audit_sample(spark, larger_extracts).collect()
    sampled_postings = [postings_by_id.pop(row.transaction_id) for row in sample]
    assert Counter(map(stratum, sampled_postings)) == {
        key: math.ceil(n / 100) for key, n in stratum_sizes.items()
    }
    expected = (
        (
            posting.transaction_id,
            *stratum(posting),
            posting.account_id,
            posting.amount,
            stratum_sizes[stratum(posting)],
        )
        for posting in sampled_postings
    )
    assert_same_rows(sample, expected)


def test_audit_sample_depends_on_seed_but_not_row_order(spark, extracts):
    postings_df = QueryInputs(spark, extracts).postings()

    def draw_sample(df, seed):
        return set(audit_sample(df, one_in=10, seed=seed).collect())

    sample = draw_sample(postings_df, seed=1)
    assert draw_sample(postings_df.repartition(5), seed=1) == sample
    assert len(draw_sample(postings_df, seed=2) & sample) < len(sample) / 4
