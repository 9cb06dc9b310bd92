"""Skew-resistant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ledgerloom.session import get_shuffle_partitions

TILE_ROWS = 1000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    ``how`` is inner, left, semi or anti. Spark broadcasts the lookup table if it is small enough.
    Otherwise adaptive query execution splits skewed partitions, but only if each side has its own
    shuffle and nothing downstream relies on the join's partitioning. A lookup table produced
    directly by a ``groupBy`` on the join key would silently disable that. Null-safe equality
    hashes differently from the plain key, which keeps both conditions true for every input.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if not nulls_match:
        keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
        lookup_df = lookup_df.filter(keys_not_null)
        df = df.filter(keys_not_null) if how in ("inner", "semi") else df
    aliases = {key: f"_looked_up_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_count_col: str,
    right_count_col: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run a salted inner join for keys that are skewed on both sides.

    Both sides must have ``left_count_col`` and ``right_count_col``, the key's row count on each
    side. Each key's cross product is split into tiles of about ``tile_rows`` squared rows, which
    go to different tasks. Small keys fit in one tile and cost no more than in a plain join.
    """

    def num_salts(count_col: str) -> Column:
        return ceil(col(count_col) / tile_rows)

    def add_salts(
        df: DataFrame,
        salt_col: str,
        count_col: str,
        other_salt_col: str,
        other_count_col: str,
    ) -> DataFrame:
        salted_df = df.select(
            "*",
            pmod(xxhash64(*df.columns), num_salts(count_col)).alias(salt_col),
            explode(sequence(lit(0), num_salts(other_count_col) - 1)).alias(
                other_salt_col
            ),
        )
        # Tiles have small inputs but large outputs, so Spark must not coalesce their partitions.
        return salted_df.repartition(
            get_shuffle_partitions(df.sparkSession), *join_keys
        )

    join_keys = [*keys, "_tile_row", "_tile_column"]
    left = add_salts(left, "_tile_row", left_count_col, "_tile_column", right_count_col)
    right = add_salts(
        right, "_tile_column", right_count_col, "_tile_row", left_count_col
    )
    return left.join(right.drop(left_count_col, right_count_col), join_keys).drop(
        "_tile_row", "_tile_column"
    )
