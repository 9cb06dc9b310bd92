"""Bloom filter for dropping non-matching rows before a join's shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, get

from ledgerloom.llm.arrays import pack_lists

BITS_PER_KEY = 32
# Caps the bitmap at 16 MB. More keys cause more false positives, which the join then drops.
MAX_WORDS = 1 << 21


def bloom_filter_condition(keys_df: DataFrame, key_col: str) -> Column:
    """Build a predicate matching rows whose ``key_col`` is in the materialized ``keys_df``.

    It has no false negatives but may let a few false positives through. Keys are hashed into a
    bitmap that is sent to every task.
    """
    num_words = min(keys_df.count() * BITS_PER_KEY // 64 + 1, MAX_WORDS)
    key_hash = f"xxhash64(cast(`{key_col}` AS {keys_df.schema[key_col].dataType.simpleString()}))"
    word_index = expr(f"int(pmod(shiftright({key_hash}, 6), {num_words}))")
    bit_mask = expr(f"shiftleft(1L, int({key_hash} & 63))")
    nonzero_words = (
        keys_df.groupBy(word_index.alias("word"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bitmap = keys_df.sparkSession.createDataFrame(
        pa.table({"words": pack_lists(words, [num_words])})
    )
    return get(bitmap.scalar(), word_index).bitwiseAND(bit_mask) != 0
