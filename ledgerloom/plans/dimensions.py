"""The dimensional model: a posting fact table with date, account and customer dimensions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    explode,
    lit,
    month,
    quarter,
    sequence,
    weekday,
    year,
)

from ledgerloom.functions.times import truncate_to_day, truncate_to_month
from ledgerloom.operators.changes import MergeSpec, assign_from_source
from ledgerloom.operators.compare import join_snapshots
from ledgerloom.operators.frames import create_local_dataframe, union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.surrogate_keys import with_surrogate_key

# Surrogate key of the unknown member, used by facts whose account or customer is not in silver.
UNKNOWN_KEY = 0


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 1 dimension: attributes are overwritten and surrogate keys never change."""

    table: str
    natural_key: str
    key: str
    attributes: tuple[str, ...]

    @property
    def tracked(self) -> tuple[str, ...]:
        return (*self.attributes, "is_active")

    def members(self, rows: DataFrame) -> DataFrame:
        """Return the silver rows with a non-null natural key as active dimension members."""
        with_natural_key = rows.filter(col(self.natural_key).isNotNull())
        return with_natural_key.select(
            self.natural_key, *self.attributes, lit(True).alias("is_active")
        )

    def first_load(self, rows: DataFrame) -> DataFrame:
        """Return all members with new surrogate keys, plus the unknown member."""
        unknown_member = create_local_dataframe(
            rows.sparkSession, [(UNKNOWN_KEY,)], f"{self.key} bigint"
        )
        keyed_members = with_surrogate_key(
            self.members(rows), self.natural_key, self.key, UNKNOWN_KEY
        )
        return union_all([unknown_member, keyed_members])

    def changes(self, current: DataFrame, rows: DataFrame, max_key: int) -> DataFrame:
        """Return new, changed and soft-deleted members. Soft deletes keep their last attributes."""
        existing = current.filter(col(self.key) != UNKNOWN_KEY)
        joined = join_snapshots(
            existing, self.members(rows), [self.natural_key], self.tracked
        )
        new_state = coalesce("new", col("old").withField("is_active", lit(False)))
        changed = joined.withColumn("now", new_state).filter("now IS DISTINCT FROM old")
        changed = changed.select(self.natural_key, "now.*")
        return with_surrogate_key(changed, self.natural_key, self.key, max_key)

    def upsert(self) -> MergeSpec:
        """Return the merge spec for ``changes``. The surrogate key is only set on insert."""
        return MergeSpec(
            keys=[self.natural_key],
            update=assign_from_source(*self.tracked),
            insert=assign_from_source(self.key, self.natural_key, *self.tracked),
        )


ACCOUNT = Dimension(
    table="dim_account",
    natural_key="account_id",
    key="account_key",
    attributes=("customer_id", "account_type", "opened_at"),
)
CUSTOMER = Dimension(
    table="dim_customer",
    natural_key="customer_id",
    key="customer_key",
    attributes=("first_name", "last_name", "email", "created_at"),
)


def build_posting_facts(
    postings: DataFrame, dim_account: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Build one fact per posting. The dimensions are joined first, so postings are joined once."""
    customer_keys = dim_customer.filter("is_active").select(
        "customer_id", "customer_key"
    )
    key_lookup = lookup_join(
        dim_account.filter("is_active"), customer_keys, "customer_id", "left"
    )
    key_lookup = key_lookup.select("account_id", "account_key", "customer_key")
    return lookup_join(postings, key_lookup, "account_id", "left").select(
        "transaction_id",
        _date_key(truncate_to_day("transaction_date")),
        coalesce("account_key", lit(UNKNOWN_KEY)).alias("account_key"),
        coalesce("customer_key", lit(UNKNOWN_KEY)).alias("customer_key"),
        "transaction_date",
        "transaction_type",
        "signed_amount",
    )


def calendar(facts: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per day from the earliest fact to the latest."""
    day = truncate_to_day("transaction_date")
    date_range = facts.agg(sequence(F.min(day), F.max(day)).alias("days"))
    return date_range.select(explode("days").alias("calendar_date")).select(
        _date_key(col("calendar_date")),
        "calendar_date",
        (weekday("calendar_date") + 1).alias("weekday"),
        truncate_to_month("calendar_date").alias("month"),
        quarter("calendar_date").alias("quarter"),
        year("calendar_date").alias("year"),
    )


def find_missing_dimension_keys(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``key`` column and ``value`` of each foreign key missing from its dimension."""
    fact_keys = facts.unpivot([], list(dimensions), "key", "value").distinct()
    dimension_keys = union_all(
        df.unpivot([], key, "key", "value") for key, df in dimensions.items()
    )
    return fact_keys.join(dimension_keys, ["key", "value"], "anti")


def denormalize_facts(
    facts: DataFrame, days: DataFrame, dim_account: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Join the facts to their dimensions, as a reporting tool would."""
    for dimension in (
        days.select("date_key", "calendar_date", "weekday"),
        dim_account.select("account_key", "account_id", "account_type"),
        dim_customer.select("customer_key", "customer_id", "email"),
    ):
        facts = lookup_join(facts, dimension, dimension.columns[0])
    return facts.select(
        "transaction_id",
        "signed_amount",
        "calendar_date",
        "weekday",
        "account_key",
        "account_id",
        "account_type",
        "customer_key",
        "customer_id",
        "email",
    )


def _date_key(day: Column) -> Column:
    return (year(day) * 10000 + month(day) * 100 + dayofmonth(day)).alias("date_key")
