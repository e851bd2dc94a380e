"""A map of fixed size that tells which rows can find their key in another table.

It spares a join from moving rows that have no partner. A few rows pass by chance, so
the join still follows; with very many keys nearly all pass, and only time is lost.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the map (1 MB).
BITS = 1 << 23


def key_map(keys: DataFrame) -> np.ndarray:
    """The map of a table's only column, a long whose values are spread evenly."""
    slots = keys.toDF("key").select(F.pmod("key", F.lit(BITS)).alias("slot"))
    bits = F.bit_or(F.expr("shiftleft(1L, cast(slot % 32 as int))"))
    rows = slots.groupBy(F.expr("slot div 32").alias("word")).agg(bits.alias("bits")).where("word is not null").collect()
    words = np.zeros(BITS // 32, np.int64)
    words[[r["word"] for r in rows]] = [r["bits"] for r in rows]
    return words


def may_be_in(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key whether the map has its slot."""
    slots = keys % BITS
    return (words[slots // 32] >> (slots % 32)) & 1 == 1
