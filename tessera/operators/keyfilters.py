"""Bit maps of keys, by which rows that a join would leave as they are stay out of its shuffle."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits for each key in a filter, and bits that a filter has at most (64 MB).
BITS_PER_KEY, MOST_BITS = 16, 1 << 29


def filter_of(keys: DataFrame, column: Column) -> np.ndarray:
    """A bit map that has the bit of every key; it lets some others through. Its size, a power of two, follows the number of ``keys``."""
    size = min(max(1 << (BITS_PER_KEY * keys.count()).bit_length(), 64), MOST_BITS)
    bit = F.pmod(column, F.lit(size))
    words = keys.select(F.shiftright(bit, 6).cast("int").alias("word"), F.expr("1L").alias("one"), F.pmod(bit, F.lit(64)).cast("int").alias("bit"))
    words = words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toArrow()
    out = np.zeros(size // 64, np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which ``keys`` may be among those of the filter."""
    bit = keys & (64 * len(bits) - 1)
    return (bits[bit >> 6] >> (bit & 63).astype(np.uint64)) & np.uint64(1) == 1


def split(rows: DataFrame, column: Column, bits: np.ndarray) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``column``, a long, is not among the keys of the filter, and those for which it may be."""
    chosen = rows.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def may_be(keys: pd.Series) -> pd.Series:
        return pd.Series(passes(chosen.value, keys.to_numpy()))

    return rows.where(~may_be(column)), rows.where(may_be(column))
