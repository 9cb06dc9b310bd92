"""Unit tests for column expressions. The malformed text is synthetic."""

import csv
import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from ledgerloom.functions import money, parsing, text, times
from ledgerloom.functions.csv import is_well_quoted, split_fields
from tests.comparison import assert_same_rows


@pytest.fixture
def check(frame):
    """Provide a helper that asserts a column function maps each input to its expected value."""

    def assert_cases(column_func, cases: dict, input_type: str = "string") -> None:
        df = frame(f"n int, value {input_type}", *enumerate(cases))
        actual = df.select("n", column_func(col("value"))).collect()
        assert_same_rows(actual, enumerate(cases.values()))

    return assert_cases


def test_numbers_are_parsed_strictly(check):
    valid = {
        "1.50": 1.5,
        " -2 ": -2.0,
        "\t+.5\n": 0.5,
        "5.": 5.0,
        "1E3": 1000.0,
        "007": 7.0,
    }
    non_finite = {"nAn": math.nan, "INFINITY": math.inf, "-Infinity": -math.inf}
    invalid = dict.fromkeys(
        ["12d", "1f", "0x1p3", "inf", "12,5", "$1", "1 2", ".", "", None]
    )
    check(parsing.as_number, valid | non_finite | invalid)


def test_parses_only_valid_dates_and_timestamps_in_expected_format(check):
    invalid_dates = [
        "2025-02-29",
        "2025-1-5",
        "05/01/2025",
        " 2025-01-05",
        "2025-01-05 x",
        "2025",
    ]
    check(
        parsing.as_date,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates),
    )
    invalid_timestamps = [
        "2025-01-05",
        "2025-01-05T01:02:03",
        "2025-01-05 24:00:00",
        "2025-01-05 01:02:60",
    ]
    valid_timestamps = {"2025-01-05 23:59:59": datetime(2025, 1, 5, 23, 59, 59)}
    check(parsing.as_timestamp, valid_timestamps | dict.fromkeys(invalid_timestamps))


def test_cents_rounds_using_decimal_representation(check):
    rounded = {
        1.005: "1.01",
        2.675: "2.68",
        0.004: "0.00",
        999_999_999_999.99: "999999999999.99",
    }
    cases = {number: Decimal(cents) for number, cents in rounded.items()}
    check(
        money.cents, cases | dict.fromkeys([1e12, math.nan, math.inf, None]), "double"
    )


def test_stable_sum_of_cents_is_exact_for_any_partitioning(frame):
    rng = random.Random(1)
    cents = [rng.randrange(10**7) for _ in range(2000)]
    df = frame("amount double", *([value / 100] for value in cents))
    total = money.stable_sum(col("amount"))
    assert {df.repartition(n).agg(total).first()[0] for n in (1, 3, 7)} == {
        sum(cents) / 100
    }


def test_stable_sum_preserves_fractional_cents_and_special_values(frame):
    groups = [
        [1.005, 1e-9],
        [1e-300],
        [1.0, 1e300],
        [1.0, math.inf],
        [math.inf, math.nan],
    ]
    df = frame(
        "n int, amount double",
        *((n, x) for n, group in enumerate(groups) for x in group),
    )
    totals_df = df.groupBy("n").agg(money.stable_sum(col("amount")))
    assert_same_rows(totals_df.collect(), enumerate(map(sum, groups)))


def test_folded_lowercases_and_trims_spaces_but_not_tabs(check):
    check(text.folded, {"  A@B ": "a@b", "\t É@b \t": "\t é@b \t", None: None})


def test_each_line_break_becomes_one_comma(check):
    check(text.single_line, {"a\r\nb\nc\rd": "a, b, c, d", "a\n\nb": "a, , b"})


def test_trigrams_count_code_points(check):
    texts = ["", "ab", "abc", "banana", "a😀b😀c", "x\ny z"]
    check(
        text.trigrams,
        {t: sorted({t[i : i + 3] for i in range(len(t) - 2)}) for t in texts},
    )


def test_split_fields_matches_csv_reader(check):
    lines = [
        "a,b",
        ",",
        'a,"b,c",',
        '"say ""hi""",""',
        '"back\\", pad ',
        '""""',
        '"\uffff"',
    ]
    check(split_fields, {line: next(csv.reader([line])) for line in lines})
    malformed_lines = ['a,"b', 'a"b,c', '"a"b,c', ' "a",b']
    check(
        is_well_quoted,
        dict.fromkeys(lines, True) | dict.fromkeys(malformed_lines, False),
    )


def test_calendar_arithmetic_ignores_session_time_zone(frame, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 0, 7)
    since_epoch = dst_gap_timestamp - datetime(1970, 1, 1)
    exprs = (
        times.truncate_to_day("at"),
        times.truncate_to_month("at"),
        times.truncate_to_hour("at"),
        times.epoch_micros("at"),
    )
    assert frame("at timestamp_ntz", [dst_gap_timestamp]).select(*exprs).first() == (
        date(2025, 3, 9),
        date(2025, 3, 1),
        datetime(2025, 3, 9, 2),
        since_epoch // since_epoch.resolution,
    )
