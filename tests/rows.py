"""Factories for bronze and change feed test rows. All people and accounts are fictional."""

from datetime import date, datetime, timedelta

from ledgerloom.entities import ACCOUNTS, CUSTOMERS, TRANSACTIONS, Entity

OPENING_DATE = date(2025, 1, 1)
NOON = datetime(2025, 3, 1, 12)


def _bronze_ddl(entity: Entity) -> str:
    return ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in entity.bronze_schema
    )


BRONZE_CUSTOMER_SCHEMA = _bronze_ddl(CUSTOMERS)
BRONZE_ACCOUNT_SCHEMA = _bronze_ddl(ACCOUNTS)
BRONZE_TRANSACTION_SCHEMA = _bronze_ddl(TRANSACTIONS)
CUSTOMER_HEADER = ",".join(CUSTOMERS.schema.names)
ACCOUNT_HEADER = ",".join(ACCOUNTS.schema.names)
TRANSACTION_HEADER = ",".join(TRANSACTIONS.schema.names)


def after_noon(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def make_lineage(load: float) -> tuple[datetime, str]:
    """Return the ingestion timestamp and source file for a load ``load`` days after ``NOON``."""
    return after_noon(days=load), f"load-{load}.csv"


def make_customer(
    customer_id,
    email,
    first="Ann",
    last="Ash",
    address=None,
    created=OPENING_DATE,
    load=1,
) -> tuple:
    return customer_id, first, last, email, address, created, *make_lineage(load)


def make_account(
    account_id, customer_id, balance, kind="Savings", opened=OPENING_DATE, load=1
) -> tuple:
    return account_id, customer_id, kind, balance, opened, *make_lineage(load)


def make_transaction(
    transaction_id, account_id, amount, kind="Debit", at=NOON, load=1
) -> tuple:
    return transaction_id, account_id, amount, kind, at, *make_lineage(load)


def make_customer_change(
    change_id,
    customer_id,
    email,
    first="Bea",
    last="Birch",
    created="2025-02-02",
    at=NOON,
    batch=1,
) -> tuple:
    return change_id, customer_id, email, first, last, created, at, batch


def make_account_change(
    change_id, op, account_id, customer_id=None, balance=None
) -> tuple:
    return (
        change_id,
        op,
        account_id,
        customer_id,
        "Checking",
        balance,
        OPENING_DATE,
        NOON,
        1,
    )
