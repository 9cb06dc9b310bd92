"""Edge-case rows for every rule. All data is synthetic, including the corrupted text."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import (
    ACCOUNT_HEADER,
    CUSTOMER_HEADER,
    TRANSACTION_HEADER,
    make_account,
    make_account_change,
    after_noon,
    make_customer,
    make_customer_change,
    make_transaction,
)

_NUMERIC_STRINGS = (
    *(
        "0",
        "-0.0",
        "-1",
        "0.004",
        "0.005",
        "1.005",
        " 7 ",
        "\t8",
        "+.5",
        "5.",
        "1E2",
        "1e12",
    ),
    *(
        "NaN",
        "nan",
        "Infinity",
        "-Infinity",
        "12d",
        "0x1p3",
        "inf",
        "12,5",
        "$3",
        "",
        None,
    ),
)
_FIRST_ID = 10**12

_CUSTOMERS = [
    make_customer(None, "nobody@odd.example"),
    make_customer(None, "nobody-else@odd.example", load=400),
    make_customer("", "empty-id@odd.example"),
    make_customer("c-plain", "  Plain@ODD.example "),
    make_customer("c-plain", "  Plain@ODD.example "),
    make_customer("c-tabs", "\tÄRGER@odd.example\t", first=None, last="", created=None),
    make_customer("c-voided", "was-valid@odd.example"),
    make_customer("c-voided", "no at sign", load=2),
    make_customer("c-tie", "a@odd.example", first=None),
    make_customer("c-tie", "b@odd.example", first="Zed"),
    make_customer("c-null", None),
    make_customer(
        "c-text",
        "text@odd.example",
        ' "Q", ',
        "back\\",
        '1 "A" St\r\nB\rC\n\\"D ' * 200,
    ),
    make_customer("c-chain-1", "chain@odd.example", address="2 Chain Road"),
    make_customer("c-chain-2", "CHAIN@odd.example", address=" 3 chain road"),
    make_customer("c-chain-3", "other@odd.example", address="3 CHAIN ROAD "),
    make_customer("c-unlinked", "unlinked@odd.example", address="chain@odd.example"),
    make_customer("c-blank-1", "blank1@odd.example", address="  "),
    make_customer("c-blank-2", "blank2@odd.example", address="  "),
    *(
        make_customer(f"c-twin-{n}", f"{n}@odd.example", address="4 Twin 😀 Lane")
        for n in range(4)
    ),
]

_ACCOUNTS = [
    *(
        make_account(f"a-{n}", f"c-twin-{n % 4}", balance)
        for n, balance in enumerate(_NUMERIC_STRINGS)
    ),
    make_account(None, "c-plain", "5", load=400),
    make_account("a-hot", "c-plain", "10", kind=" SAVINGS "),
    make_account("a-hot", "c-plain", "10", kind=" SAVINGS "),
    make_account("a-untyped", "c-tabs", "0", kind=None, opened=None),
    make_account("a-old", "c-tie", "0", opened=date(2024, 12, 31)),
    make_account("a-padded", " C-PLAIN", "1"),
    make_account("a-ownerless", None, "1"),
    make_account("a-of-voided", "c-voided", "1"),
    make_account("a-back", "c-tie", "1"),
    make_account("a-back", "c-tie", "-1", load=35),
    make_account("a-back", "c-plain", "3", load=70),
    make_account("a-just-in-time", "c-tie", "1", load=8),
    make_account("a-too-late", "c-tie", "1", load=8.001),
]

_TRANSACTIONS = [
    *(
        make_transaction(f"t-{n}", "a-old", amount, at=after_noon(days=n), load=n + 1)
        for n, amount in enumerate(_NUMERIC_STRINGS)
    ),
    # Skewed key: one account has a third of all rows, many with the same timestamp.
    *(
        make_transaction(
            f"t-hot-{n}",
            "a-hot",
            str(n % 7 * 9 + 1),
            at=after_noon(minutes=n // 3 % 200),
        )
        for n in range(700)
    ),
    make_transaction("t-large", "a-hot", "9999", kind=" credit "),
    make_transaction(None, "a-hot", "3", load=400),
    make_transaction("t-voided", "a-old", "NaN"),
    make_transaction("t-voided", "a-old", "0", load=300),
    make_transaction("t-redated", "a-old", "4", kind="Lonely"),
    make_transaction(
        "t-redated",
        "a-old",
        "4.0",
        at=datetime(2025, 3, 1, 23, 59, 59, 999999),
        load=300,
    ),
    make_transaction("t-midnight", "a-old", "4", at=datetime(2025, 3, 2)),
    make_transaction("t-midnight", "a-old", "4", at=datetime(2025, 3, 2)),
    make_transaction(
        "t-clock-change", "a-old", "4", at=datetime(2025, 3, 9, 2, 30), load=9
    ),
    make_transaction("t-undated", "a-old", "4", kind=None, at=None),
    make_transaction(
        "t-before-1970", "a-untyped", "4", at=datetime(1969, 12, 31, 23, 30)
    ),
    make_transaction('t-"line"\r\nbreak', "a,\n", "4"),
    make_transaction("t-no-account", None, "4"),
    make_transaction("t-padded", "A-OLD ", "4"),
    make_transaction("t-waited", "a-just-in-time", "6", load=1),
    make_transaction("t-orphan", "a-too-late", "6", load=1),
    make_transaction("t-out", "a-hot", "77.77", at=after_noon(days=1)),
    make_transaction("t-in", "a-back", "77.77", kind="Credit", at=after_noon(days=1)),
    make_transaction("t-out-too-early", "a-back", "66.66", at=after_noon(days=1)),
    make_transaction(
        "t-in-too-early", "a-padded", "66.66", kind="Credit", at=after_noon(days=1)
    ),
]

_CUSTOMER_CHANGES = [
    make_customer_change(_FIRST_ID, None, "keyless@odd.example"),
    make_customer_change(_FIRST_ID, None, "keyless@odd.example"),
    make_customer_change(_FIRST_ID + 1, None, "keyless@odd.example"),
    make_customer_change(
        _FIRST_ID + 2, "c-plain", " PLAIN@odd.example", at=after_noon(minutes=10)
    ),
    make_customer_change(
        _FIRST_ID + 3, "c-plain", "thief@odd.example", at=after_noon(minutes=50)
    ),
    make_customer_change(
        _FIRST_ID + 4, "c-plain", None, first=None, at=after_noon(minutes=50), batch=2
    ),
    make_customer_change(_FIRST_ID + 5, "c-plain", "broken", at=None, batch=2),
    make_customer_change(
        _FIRST_ID + 6, "c-new", "new@odd.example", created="2025-02-30", batch=3
    ),
    make_customer_change(
        _FIRST_ID + 7, "c-new", "newer@odd.example", last="Later", batch=2
    ),
]

_ACCOUNT_CHANGES = [
    make_account_change(_FIRST_ID, "U", "a-hot", "c-tie", "20"),
    make_account_change(_FIRST_ID, "U", "a-hot", "c-tie", "20"),
    make_account_change(_FIRST_ID + 1, "d", "a-hot"),
    make_account_change(_FIRST_ID + 2, None, "a-hot"),
    make_account_change(_FIRST_ID + 3, "I", None, "c-tie", "1"),
    make_account_change(_FIRST_ID + 4, "U", "a-old", "c-tie", "5"),
    make_account_change(_FIRST_ID + 5, "D", "a-old"),
    make_account_change(_FIRST_ID + 6, "D", "a-back"),
    make_account_change(_FIRST_ID + 7, "U", "a-back", None, "NaN"),
    make_account_change(_FIRST_ID + 8, "U", "a-untyped", "c-tabs", "n/a"),
    make_account_change(_FIRST_ID + 9, "D", "a-never-seen"),
]

_FILES = {
    ("customers", "odd name+50% ü=1.csv"): [
        "",
        "   ",
        "\ufeff" + CUSTOMER_HEADER.upper(),
        'c-a,"Jo ""Q""", pad ,a@odd.example,"1, Back\\",2025-02-28',
        'c-b,"",,b@odd.example,,2025-02-29',
        "#c-c,short",
        "c-d,A,B,d@odd.example,X,2025-1-5,extra",
        ",,,,,",
        CUSTOMER_HEADER,
    ],
    ("accounts", "_hidden.csv"): [
        ACCOUNT_HEADER,
        "a-a,c-a,Savings,007,2025-01-01",
        "a-b,c-a,,12d,",
    ],
    ("accounts", "header-only.csv"): ["account_id,,type"],
    ("accounts", "mark-as-header.csv"): ["\ufeff", "a-c,c-a,Savings,1,2025-01-01"],
    ("accounts", "blank.csv"): [" "],
    ("transactions", "zz.csv"): [
        f"{TRANSACTION_HEADER},note,channel,channel",
        "t-large,a-hot,5,Debit,2026-01-01 23:59:59,n,web,app",
        "t-large,a-hot,5,Debit,2026-01-01 23:59:59,n,web,app",
        "t-in,a-back,-1,Credit,2026-01-01 24:00:00,,,",
        't-reserved,"\uffff",5,Debit,2026-01-01 00:00:00,\uffff,web,',
        ",a-hot,5,Debit,2026-01-01,,,",
    ],
    ("other", "codes.csv"): [
        "n,day,when",
        "007,2025-01-01,2025-01-01",
        "-1,,2025-01-01 00:00:01",
    ],
}
_LINES = [(*file, text) for file, lines in _FILES.items() for text in lines]

EDGE_CASE_ROWS = {
    "raw_customers": _CUSTOMERS,
    "raw_accounts": _ACCOUNTS,
    "raw_transactions": _TRANSACTIONS,
    "customer_updates": _CUSTOMER_CHANGES,
    "account_updates": _ACCOUNT_CHANGES,
    "landing_lines": [(_FIRST_ID + n, *line) for n, line in enumerate(_LINES)][::-1],
    "risk_labels": [
        ("c-plain", None, date(2026, 1, 1)),
        ("c-absent", True, date(2026, 1, 1)),
    ],
    "fraud_labels": [
        ("t-hot-0", True, date(2025, 3, 5)),
        ("t-absent", True, date(2025, 3, 5)),
    ],
}


def write_with_edge_case_rows(source_dir: Path, target_dir: Path) -> None:
    """Copy a directory of Parquet extracts, appending the edge-case rows to each."""
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        records = [dict(zip(table.column_names, row, strict=True)) for row in rows]
        edge_case_table = pa.Table.from_pylist(records, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), target_dir / f"{name}.parquet"
        )
