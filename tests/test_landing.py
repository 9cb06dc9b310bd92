"""Tests for landing file ingestion and exports. Customer data and malformed records are synthetic."""

import csv
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from ledgerloom.entities import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerloom.errors import SchemaMismatchError
from ledgerloom.jobs import bronze
from ledgerloom.jobs.bronze import Source
from ledgerloom.jobs.exports import export_customers, export_postings
from ledgerloom.plans import deliveries, ledger, silver
from ledgerloom.sources.exports import find_latest_export, new_export
from ledgerloom.sources.extracts import LANDING_LINES_SCHEMA
from ledgerloom.sources.landing import Deliveries, read_records, unpack_lines
from tests.comparison import assert_same_rows, assert_table_rows
from tests.rows import (
    ACCOUNT_HEADER,
    BRONZE_CUSTOMER_SCHEMA,
    BRONZE_TRANSACTION_SCHEMA,
    TRANSACTION_HEADER,
    make_customer,
    make_transaction,
)


def test_bronze_skips_missing_source_and_overwrites_on_rerun(lake, landing, deliver):
    deliver("accounts.csv", ACCOUNT_HEADER, "a,c,Savings,1,2025-01-01")
    deliver("transactions/header only.csv", TRANSACTION_HEADER)
    expected = [("customers", "skipped", 0, 0), ("accounts", "loaded", 1, 1)]
    for _ in range(2):
        assert bronze.run_bronze(lake, landing) == [
            *expected,
            ("transactions", "loaded", 0, 0),
        ]
    assert not lake.bronze("customers").exists()
    assert lake.bronze("accounts").read().select("source_file").collect() == [
        ("accounts.csv",)
    ]


def test_schema_is_inferred_when_not_provided(lake, landing, deliver):
    deliver(
        "cards.csv", "id,fee,issued,used", "x,1.5,2025-01-02,2025-01-02 03:04:05.678"
    )
    bronze.run_bronze(lake, landing, [Source("cards")])
    assert lake.bronze("cards").read().drop("ingestion_timestamp").first().asDict() == {
        "id": "x",
        "fee": 1.5,
        "issued": date(2025, 1, 2),
        "used": datetime(2025, 1, 2, 3, 4, 5, 678000),
        "source_file": "cards.csv",
    }


def test_each_file_is_appended_once(lake, landing, deliver):
    source = Source.of(ACCOUNTS)
    table = lake.bronze("accounts")
    assert bronze.append_new_files(lake, landing, source) is None
    deliver("accounts/1 + 50%.csv", ACCOUNT_HEADER, "a", "a")
    bronze.append_new_files(lake, landing, source)
    deliver("accounts/2.csv", ACCOUNT_HEADER, "a", "b", ",c")
    with pytest.raises(SchemaMismatchError):
        bronze.append_new_files(lake, landing, Source("accounts", CUSTOMERS.schema))
    bronze.append_new_files(lake, landing, source)
    assert bronze.append_new_files(lake, landing, source) is None
    load_stats = bronze.get_file_load_stats(table, ACCOUNTS.key).collect()
    assert_same_rows(load_stats, [("1 + 50%.csv", 0, 2, 1), ("2.csv", 1, 3, 2)])


def test_files_with_same_name_in_different_directories_are_each_appended_once(
    lake, landing, deliver
):
    source = Source.of(ACCOUNTS)
    table = lake.bronze("accounts")
    deliver("accounts/d1/tx.csv", ACCOUNT_HEADER, "a")
    bronze.append_new_files(lake, landing, source)
    deliver("accounts/d0/tx.csv", ACCOUNT_HEADER)
    for subdir in ("d2", "d 3/é"):
        deliver(f"accounts/{subdir}/tx.csv", ACCOUNT_HEADER, "b")
    expected = [("a", "d1/tx.csv"), ("b", "d2/tx.csv"), ("b", "d 3/é/tx.csv")]

    assert (
        bronze.append_new_files(lake, landing, source, files_per_version=1).version == 2
    )
    assert bronze.append_new_files(lake, landing, source) is None
    assert_table_rows(table, "account_id source_file", *expected)
    table.restore(0)
    bronze.append_new_files(lake, landing, source)
    assert_table_rows(table, "account_id source_file", *expected)


def test_only_line_feed_terminates_record(spark, landing, deliver):
    lines = [
        'a,"c\rd",,1,2025-01-02',
        "b,c\r",
        "\r",
        'c,,,1,"2025-01-02"\r',
        "d,,,1,\r",
    ]
    deliver("accounts.csv", f"{ACCOUNT_HEADER}\r", *lines)
    records_df = read_records(
        spark, f"{landing}/accounts.csv", ACCOUNTS.schema, full_paths=True
    )
    opened_at = date(2025, 1, 2)
    path = f"{landing}/accounts.csv"
    expected = [
        ("a", "c\rd", opened_at),
        ("b", "c", None),
        ("c", None, opened_at),
        ("d", None, None),
    ]
    actual = records_df.select(
        "account_id", "customer_id", "opened_at", "source_file"
    ).collect()
    assert_same_rows(actual, [(*row, path) for row in expected])
    landed_files = Deliveries.from_files(spark, landing, ["accounts"])
    assert (
        landed_files.records.count() == 4
        and deliveries.detect_header_drift(landed_files).isEmpty()
    )


def test_validated_load_accepts_or_quarantines_each_record(
    spark, lake, landing, deliver
):
    malformed_lines = {
        "a,c,Savings,1": "field_count",
        "a,c,Savings,1,,": "field_count",
        'a,c,"Sav"ings,1,': "field_count",
        '"",c,Savings,x,x': "missing_key",
        'a,c,Savings,"1,5",x': "bad_number",
        "a,c,Savings,1,2025-02-30": "bad_date",
    }
    deliver(
        "accounts/1.csv",
        "",
        ACCOUNT_HEADER,
        'a,,"x, y",-1e1,2025-01-02',
        " ",
        *malformed_lines,
    )
    landed_files = Deliveries.from_files(spark, landing, ["accounts"])
    assert bronze.load_with_validation(lake, landed_files, [ACCOUNTS]) == [
        ("accounts", 1, len(malformed_lines))
    ]
    accepted_df = lake.bronze("accounts_typed").read().select(ACCOUNTS.schema.names)
    assert accepted_df.collect() == [("a", None, "x, y", -10.0, date(2025, 1, 2))]
    quarantined_df = (
        lake.quarantine(bronze.MALFORMED_RECORDS).read().select("line_text", "reason")
    )
    assert dict(quarantined_df.collect()) == malformed_lines


def test_header_is_detected_when_file_spans_multiple_partitions(
    spark, landing, deliver, configure
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 200, "spark.sql.files.openCostInBytes": 1}
    )
    deliver(
        "accounts/1.csv",
        "\ufeffaccount_id,OWNER,ACCOUNT_TYPE,,opened_at,fee",
        *["1,2"] * 300,
    )
    landed_files = Deliveries.from_files(spark, landing, ["accounts"])
    drift_df = deliveries.detect_header_drift(landed_files).select("position", "drift")
    assert dict(drift_df.collect()) == {
        2: "renamed",
        3: "case",
        4: "missing",
        6: "extra",
    }
    assert landed_files.records.count() == 300


def test_large_file_is_split_into_parts_and_read_as_single_source_file(
    spark, frame, landing
):
    lines = ["", ACCOUNT_HEADER, *(f"a{n}" for n in range(40)), "\t", ACCOUNT_HEADER]
    rows = ((n, "accounts", "a/b.csv", line) for n, line in enumerate(lines))
    unpack_lines(
        frame(LANDING_LINES_SCHEMA, *rows), landing, ["accounts"], part_lines=10
    )
    records_df = read_records(spark, f"{landing}/accounts", ACCOUNTS.schema)
    assert len(records_df.inputFiles()) == 5
    expected = [(line.split(",")[0], "a/b.csv") for line in lines[2:]]
    assert_same_rows(records_df.select("account_id", "source_file").collect(), expected)


def test_customer_export_is_standard_csv_with_one_line_per_customer(
    spark, frame, tmp_path
):
    customer = make_customer(
        "c", "\ta@b.example", first=' "Q" ', last="\\", address="1, Ü St\r\nTown"
    )
    export_customers(frame(BRONZE_CUSTOMER_SCHEMA, customer), str(tmp_path))
    [csv_path] = Path(find_latest_export(spark, str(tmp_path))).glob("*.csv")
    assert list(csv.reader(csv_path.read_text(encoding="utf-8").splitlines())) == [
        CUSTOMERS.schema.names,
        ["c", ' "Q" ', "\\", "\ta@b.example", "1, Ü St, Town", "2025-01-01"],
    ]


def test_export_replaces_previous_export_only_when_complete(spark, frame, tmp_path):
    export_root = str(tmp_path)
    posted_at = datetime(2025, 4, 30, 23, 59, 59, 999999)

    def run_export(*rows):
        transactions_df = silver.build_silver_table(
            frame(BRONZE_TRANSACTION_SCHEMA, *rows), TRANSACTIONS
        )
        return export_postings(ledger.to_postings(transactions_df), export_root)

    run_export(make_transaction("old", "a", "1"))
    manifest_df = run_export(make_transaction("new", "a", "1e11", at=posted_at))
    with pytest.raises(InterruptedError), new_export(
        spark, export_root
    ) as incomplete_dir:
        Path(incomplete_dir).mkdir()
        raise InterruptedError
    assert manifest_df.collect() == [
        (date(2025, 4, 1), 1, 0, Decimal("1e11"), posted_at, posted_at)
    ]
    [csv_path] = Path(find_latest_export(spark, export_root)).glob("postings/*/*.csv")
    assert (
        csv_path.parent.name == "month=2025-04-01"
        and ",100000000000.00," in csv_path.read_text()
    )
