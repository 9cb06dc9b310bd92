"""Finding the few rows that a join or an aggregation concerns, without moving the others.

Only hashes of keys travel, eight bytes each. Equal hashes prove nothing, so the rows that a sieve
catches still go through the exact step; a collision only sends one more row there.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from ledgerloom.sources.scratch import materialize_with_count

# Up to this many keys are searched for by broadcasting their hashes, eight bytes each.
BROADCAST_KEYS = 5_000_000

_KEY_HASH_COLUMN = "_key_hash"


class KeySet(NamedTuple):
    """The key columns of at most ``size`` rows."""

    rows: DataFrame
    size: int


@dataclass(frozen=True)
class Sieve:
    """Catches the rows whose ``key_hash`` is one of ``count`` hashes. Null is a key like others."""

    key_hash: Column
    hashes: DataFrame
    count: int

    @classmethod
    def of(cls, keys: KeySet, other: KeySet | None = None) -> "Sieve":
        """For all of ``keys``, hashed in the types that they have in common with ``other``."""
        key_hash = _hash_of(keys.rows.unionByName(other.rows) if other else keys.rows)
        return cls(
            key_hash, keys.rows.select(key_hash.alias(_KEY_HASH_COLUMN)), keys.size
        )

    @classmethod
    def repeated(cls, keys: DataFrame, at_least: int = 2) -> "Sieve":
        """For the keys that occur ``at_least`` times. A job finds them."""
        key_hash = _hash_of(keys)
        repeats = (
            keys.groupBy(key_hash.alias(_KEY_HASH_COLUMN))
            .count()
            .filter(col("count") >= at_least)
        )
        return cls(key_hash, *materialize_with_count(repeats.select(_KEY_HASH_COLUMN)))

    @classmethod
    def shared(cls, left: KeySet, right: KeySet) -> "Sieve":
        """For the keys that occur on both sides. A job finds them."""
        fewer, more = _order_by_size(left, right)
        sieve = cls.of(fewer, more)
        if not sieve.count:
            return sieve
        found = more.rows.select(sieve.key_hash.alias(_KEY_HASH_COLUMN)).join(
            sieve._wanted(), _KEY_HASH_COLUMN, "semi"
        )
        return cls(sieve.key_hash, *materialize_with_count(found.distinct()))

    @classmethod
    def covering(cls, left: KeySet, right: KeySet) -> "Sieve":
        """For at least the ``shared`` keys: a side that can be broadcast serves without a job."""
        fewer, more = _order_by_size(left, right)
        return (
            cls.of(fewer, more)
            if fewer.size <= BROADCAST_KEYS
            else cls.shared(fewer, more)
        )

    def caught(self, rows: DataFrame) -> DataFrame:
        """The rows with one of the hashes. If those are too many to broadcast, this shuffles."""
        if not self.count:
            return rows.limit(0)
        return rows.join(self._wanted(), self.key_hash == col(_KEY_HASH_COLUMN), "semi")

    def near(self, rows: DataFrame) -> DataFrame:
        """The rows that may have one of the keys: all rows, if telling would take a shuffle."""
        return rows if self.count > BROADCAST_KEYS else self.caught(rows)

    def others(self, rows: DataFrame) -> DataFrame:
        """The rows that are not ``near``. None of them has one of the keys."""
        if self.count > BROADCAST_KEYS:
            return rows.limit(0)
        if not self.count:
            return rows
        return rows.join(self._wanted(), self.key_hash == col(_KEY_HASH_COLUMN), "anti")

    def _wanted(self) -> DataFrame:
        return broadcast(self.hashes) if self.count <= BROADCAST_KEYS else self.hashes


def _order_by_size(left: KeySet, right: KeySet) -> tuple[KeySet, KeySet]:
    return (left, right) if left.size <= right.size else (right, left)


def _hash_of(keys: DataFrame) -> Column:
    typed = (
        col(f"`{key.name}`").cast(key.dataType.simpleString()) for key in keys.schema
    )
    return xxhash64(*typed)
