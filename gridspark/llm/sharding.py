"""Placement of rows on shards by a lookup table that changes little when shards change.

As in Maglev hashing (Eisenbud et al., NSDI 2016), each shard has its own order of
preference over the slots of a prime-sized table, and the shards take turns claiming the
next free slot they prefer. Every shard gets an equal part of the slots to within one, and
when a shard leaves, nearly all rows of the others stay where they were.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A prime. The table has at most this many rows, so it is always small enough to broadcast.
SLOTS = 65_537


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot. ``slots`` must be a prime."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards must be distinct names, from one to as many as there are slots")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner, free = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            owner[place[shard]] = shard
            free -= 1
            if not free:
                return owner


def place_rows(df: DataFrame, keys: Sequence[str], shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard``, which depend only on the values of ``keys`` and on the shards.

    All rows and other columns stay; columns of these two names are replaced. Rows with
    equal keys, repeated rows among them, go to one shard. A null is a value like others.
    """
    table = df.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, slots))], "slot bigint, shard string"
    )
    placed = df.withColumn("slot", F.pmod(F.xxhash64(*keys), F.lit(slots))).drop("shard")
    return placed.join(F.broadcast(table), "slot").select(*[c for c in placed.columns if c != "slot"], "slot", "shard")
