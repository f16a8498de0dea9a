"""A fixed-size Bloom filter of 64-bit keys, to drop most rows that a join on
these keys would drop anyway, before they are shuffled.

Its size never depends on the data: more keys only let more rows pass, and the
join that follows decides exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WIDTH = 24
BITS = 1 << _WIDTH
_BUCKET_BYTES = 4096


class KeyFilter:
    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def might_hold(self, keys: np.ndarray) -> np.ndarray:
        found = self._is_set(keys)
        found[found] = self._is_set(keys[found] >> np.uint64(_WIDTH))
        return found

    def _is_set(self, keys: np.ndarray) -> np.ndarray:
        at = keys & np.uint64(BITS - 1)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def key_filter(df: DataFrame, key: Column) -> KeyFilter:
    """The filter of all values of ``key``, which must be a hash: two groups of
    its bits each set one bit of the filter."""
    # Spark's bit maps count from 1.
    at = F.explode(F.array(*(F.shiftrightunsigned(key, k).bitwiseAND(F.lit(BITS - 1)) + 1 for k in (0, _WIDTH))))
    rows = (
        df.select(at.alias("at")).where(F.col("at").isNotNull())
        .groupBy(F.bitmap_bucket_number(F.col("at")).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("at"))).alias("bits"))
        .collect()  # at most BITS / 8 bytes
    )
    bits = np.zeros(BITS // 8, np.uint8)
    for r in rows:
        offset = (r["bucket"] - 1) * _BUCKET_BYTES
        bits[offset:offset + _BUCKET_BYTES] |= np.frombuffer(bytes(r["bits"]), np.uint8)
    return KeyFilter(bits)
