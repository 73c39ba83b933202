"""A fixed-size bitmap over hashed keys, to drop most rows that cannot join before they move.

The bitmap never grows with the data: ``SLOTS`` bits are 1 MB. A key that is in the set is
always found; a key that is not may be found by chance, more often the larger the set. So
it only thins rows out, and an exact join decides afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOT_BITS = 23
SLOTS = 1 << _SLOT_BITS
_PER_BUCKET = 1 << 15


def key_bitmap(df: DataFrame, key: Column) -> bytes:
    """The bitmap of the long values of ``key``; at most ``SLOTS / 32768`` rows reach the driver."""
    slot = F.shiftrightunsigned(key, 64 - _SLOT_BITS) + 1
    buckets = (
        df.where(key.isNotNull())
        .groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        .collect()
    )
    whole = bytearray(SLOTS // 8)
    for row in buckets:
        start = (row["bucket"] - 1) * _PER_BUCKET // 8
        whole[start : start + len(row["bits"])] = row["bits"]
    return bytes(whole)


def maybe_present(bitmap: bytes, keys: np.ndarray) -> np.ndarray:
    """For each unsigned 64-bit key: False when it is surely not in the set."""
    slot = keys >> np.uint64(64 - _SLOT_BITS)
    octets = np.frombuffer(bitmap, np.uint8)[(slot >> np.uint64(3)).astype(np.int64)]
    return (octets >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
