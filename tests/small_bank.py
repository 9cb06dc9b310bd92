"""Generate a test landing zone of CSV files. All people, accounts and payments are fictional."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.rows import ACCOUNT_HEADER, CUSTOMER_HEADER, TRANSACTION_HEADER


def write_small_bank(landing_root: str, num_customers: int) -> None:
    """Write CSV files with 1-3 accounts per customer and 20 transactions in 2025 per account."""
    rng = random.Random(0)
    lines_by_entity = {
        "customers": [CUSTOMER_HEADER],
        "accounts": [ACCOUNT_HEADER],
        "transactions": [TRANSACTION_HEADER],
    }

    def add_row(entity: str, *fields: object) -> None:
        lines_by_entity[entity].append(",".join(map(str, fields)))

    def random_timestamp() -> datetime:
        return datetime(2025, 1, 1) + timedelta(seconds=rng.randrange(365 * 86_400))

    for i in range(num_customers):
        customer_id = f"c{i}"
        add_row(
            "customers",
            customer_id,
            "Ann",
            "Ash",
            f"{customer_id}@bank.example",
            i,
            random_timestamp().date(),
        )
        for account_id in (f"{customer_id}-{n}" for n in range(1 + i % 3)):
            add_row(
                "accounts",
                account_id,
                customer_id,
                "Savings",
                rng.randrange(10**6) / 100,
                random_timestamp().date(),
            )
            for n in range(20):
                amount = rng.randrange(500, 300_000) / 100
                transaction_type = rng.choice(["Debit", "Credit"])
                add_row(
                    "transactions",
                    f"{account_id}-{n}",
                    account_id,
                    amount,
                    transaction_type,
                    random_timestamp(),
                )

    for entity, lines in lines_by_entity.items():
        Path(landing_root, entity).mkdir(parents=True)
        Path(landing_root, entity, "all.csv").write_text(
            "".join(f"{line}\n" for line in lines)
        )
