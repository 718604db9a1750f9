"""Tell tasks which of many hashes are wanted, in a bitmap of fixed size.

Two hashes may share a bit, so a bitmap can let through what isn't wanted, but never holds
back what is.  It has 2^26 bits, 8 MB, whatever the number of hashes; with very many of
them it fills up and only saves less work.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 26
_STEP = np.uint64(0x9E3779B97F4A7C15)  # spreads consecutive numbers over 64 bits


def spread(x: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


def bitmap_of(hashes: DataFrame) -> np.ndarray:
    """The column ``hash`` as a bitmap; at most 2^20 rows reach the driver."""
    place = F.shiftrightunsigned("hash", 64 - _BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(F.lit(63)).cast("int"))
    found = hashes.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bits = np.zeros(1 << (_BITS - 6), np.uint64)
    bits[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``hashes`` may be in the bitmap."""
    place = hashes >> np.uint64(64 - _BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
