"""Schemas, keys and data quality rules for the three business entities."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ledgerloom.functions.parsing import as_number
from ledgerloom.functions.text import folded

# Added to every row at ingestion. The latest record for a key sorts highest on these columns.
LINEAGE_COLUMNS = ("ingestion_timestamp", "source_file")


@dataclass(frozen=True)
class ValidationRule:
    """A constraint on one column's silver value. A null predicate result counts as a failure.

    ``name`` is reported for failing rows. The optional ``standardize`` converts the raw value to
    the silver value.
    """

    name: str
    column: str
    accepts: Callable[[Column], Column]
    standardize: Callable[[Column], Column] | None = None

    def is_broken(self) -> Column:
        """Return whether an already standardized row violates the rule; never null."""
        return ~coalesce(self.accepts(col(self.column)), lit(False))

    def value(self) -> Column:
        """Return the column's standardized value for a raw row."""
        return (
            self.standardize(col(self.column)) if self.standardize else col(self.column)
        )

    def passes(self) -> Column:
        """Return whether a raw row passes the rule; never null."""
        return coalesce(self.accepts(self.value()), lit(False))

    def reason(self) -> Column:
        """Return the failure reason for a raw row, or null if it passes."""
        return when(~self.passes(), self.failure(col(self.column), self.value()))

    def failure(self, raw: Column, standardized: Column) -> Column:
        """Return the reason code: the rule name, unless the value is missing or unparseable."""
        if not self.standardize:
            return lit(self.name)
        return (
            when(raw.isNull(), "missing_value")
            .when(standardized.isNull(), "unreadable_number")
            .otherwise(self.name)
        )


@dataclass(frozen=True)
class Entity:
    """Definition of a table loaded from the landing zone through to silver.

    ``schema`` lists the source fields in file order. To build silver, the ``rules`` standardize
    their columns, ``transform`` is applied, and the rules are checked in order. There may be any
    number of rules. A transform may add or change any column except the key, and must pass
    through unknown columns.

    The ``money`` field stays a string in bronze so that unparseable amounts can be inspected.
    An entity with an ``event_time`` is stored in silver by month and day.
    """

    name: str
    key: str
    schema: StructType
    rules: Sequence[ValidationRule] = ()
    transform: Callable[[DataFrame], DataFrame] | None = None
    money: str | None = None
    event_time: str | None = None

    @property
    def standardizing_rules(self) -> dict[str, ValidationRule]:
        """The rules that standardize a column, keyed by column name."""
        return {rule.column: rule for rule in self.rules if rule.standardize}

    @property
    def bronze_schema(self) -> StructType:
        """The source fields followed by the lineage columns."""
        lineage = _build_schema(
            ingestion_timestamp=TimestampNTZType(), source_file=StringType()
        )
        return StructType([*self.schema, *lineage])


def _build_schema(**types) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


VALID_EMAIL = ValidationRule(
    "no_at_sign", "email", lambda email: email.contains("@"), folded
)
VALID_BALANCE = ValidationRule(
    "negative_balance", "current_balance", lambda balance: balance >= 0, as_number
)
VALID_AMOUNT = ValidationRule(
    "non_positive_amount", "amount", lambda amount: amount > 0, as_number
)

CUSTOMERS = Entity(
    name="customers",
    key="customer_id",
    schema=_build_schema(
        customer_id=StringType(),
        first_name=StringType(),
        last_name=StringType(),
        email=StringType(),
        address=StringType(),
        created_at=DateType(),
    ),
    rules=(VALID_EMAIL,),
)

ACCOUNTS = Entity(
    name="accounts",
    key="account_id",
    schema=_build_schema(
        account_id=StringType(),
        customer_id=StringType(),
        account_type=StringType(),
        current_balance=StringType(),
        opened_at=DateType(),
    ),
    rules=(VALID_BALANCE,),
    money="current_balance",
)

TRANSACTIONS = Entity(
    name="transactions",
    key="transaction_id",
    schema=_build_schema(
        transaction_id=StringType(),
        account_id=StringType(),
        amount=StringType(),
        transaction_type=StringType(),
        transaction_date=TimestampNTZType(),
    ),
    rules=(VALID_AMOUNT,),
    money="amount",
    event_time="transaction_date",
)

ENTITIES = (CUSTOMERS, ACCOUNTS, TRANSACTIONS)
# Foreign key relationships as (child, parent) pairs, in dependency order.
CHILD_PARENT_PAIRS = ((ACCOUNTS, CUSTOMERS), (TRANSACTIONS, ACCOUNTS))
