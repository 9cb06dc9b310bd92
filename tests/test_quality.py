"""Test data quality reports on load histories with hand-computed expected results."""

from ledgerloom.plans.quality import find_corrections, build_load_calendar
from tests.comparison import assert_same_rows
from tests.rows import BRONZE_TRANSACTION_SCHEMA, after_noon, make_transaction


def test_corrections_compare_deduplicated_records_of_consecutive_loads(frame):
    # Each record is (amount, load number).
    histories = {
        "one load": [("1", 1), ("2", 1)],
        "loser resent": [("1", 1), ("2", 1), ("2.0", 2)],
        "back again": [("5", 1), ("0", 2), ("5", 3)],
        "raised": [("5", 1), ("5", 2), ("6", 4)],
        "never valid": [("0", 1), ("x", 2)],
        None: [("1", 1), ("2", 2)],
    }
    rows = (
        make_transaction(key, "a", amount, load=load)
        for key, records in histories.items()
        for amount, load in records
    )
    expected = [
        ("back again", "voided", 5.0, 0.0, after_noon(days=1), after_noon(days=2)),
        ("back again", "repaired", 0.0, 5.0, after_noon(days=2), after_noon(days=3)),
        ("raised", "amount", 5.0, 6.0, after_noon(days=2), after_noon(days=4)),
    ]
    assert_same_rows(
        find_corrections(frame(BRONZE_TRANSACTION_SCHEMA, *rows)).collect(), expected
    )


def test_large_initial_load_does_not_skew_baseline_and_stopped_feed_is_flagged(frame):
    row_counts = dict.fromkeys(range(40), 10) | {0: 1000, 8: 0, 15: 0, 30: 4, 31: 21}
    rows = (
        make_transaction("t", "a", "1", load=day)
        for day in row_counts
        for _ in range(row_counts[day])
    )
    calendar_df = build_load_calendar(
        frame(BRONZE_TRANSACTION_SCHEMA, *rows), after_noon(days=41).date()
    )
    statuses = [day.status for day in calendar_df.orderBy("load_date").collect()]
    anomalies = dict.fromkeys((8, 15, 40, 41), "missing") | {30: "low", 31: "high"}
    assert statuses == [anomalies.get(day, "usual") for day in range(42)]
