"""Silver table definitions with stricter validation, for consumers that need well-formed rows.

In addition to a valid email or amount, the rules require a key, a known type and a date. Each
table gains a ``clean_text`` column: its email or type, lowercased and trimmed.
"""

from dataclasses import replace

from pyspark.sql.functions import isnotnull

from ledgerloom import entities
from ledgerloom.entities import (
    VALID_AMOUNT,
    VALID_BALANCE,
    VALID_EMAIL,
    Entity,
    ValidationRule,
)
from ledgerloom.functions.text import folded
from ledgerloom.sources.extracts import RISK_LABELS_SCHEMA


def _build_strict_entity(
    entity: Entity, text_column: str, *rules: ValidationRule
) -> Entity:
    return replace(
        entity,
        rules=(ValidationRule("has_key", entity.key, isnotnull), *rules),
        transform=lambda df: df.withColumn("clean_text", folded(text_column)),
    )


def _known_type_rule(*allowed_types: str) -> ValidationRule:
    return ValidationRule(
        "known_type", "clean_text", lambda column: column.isin(*allowed_types)
    )


CUSTOMERS = _build_strict_entity(
    entities.CUSTOMERS, "email", replace(VALID_EMAIL, name="valid_email")
)
ACCOUNTS = _build_strict_entity(
    entities.ACCOUNTS,
    "account_type",
    replace(VALID_BALANCE, name="valid_balance"),
    _known_type_rule("savings", "checking", "investment", "credit"),
)
TRANSACTIONS = _build_strict_entity(
    entities.TRANSACTIONS,
    "transaction_type",
    replace(VALID_AMOUNT, name="valid_amount"),
    _known_type_rule("debit", "credit"),
    ValidationRule("has_date", "transaction_date", isnotnull),
)
RISK_LABELS_ENTITY = Entity("risk_labels", "customer_id", RISK_LABELS_SCHEMA)

ENTITIES = (CUSTOMERS, ACCOUNTS, TRANSACTIONS, RISK_LABELS_ENTITY)
