"""Best-fit packing of tokenised documents into training sequences.

Documents are cut only where they exceed a sequence. The pieces are placed by *best-fit
decreasing*: longest first, each into the open sequence with the least room that still
holds it. Open sequences are kept by their remaining room in a segment tree, which finds
that sequence in logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.text import runs
from gridspark.llm.tokens import encoder, read_tokenizer
from gridspark.session import materialize

CAPACITY = 1024
# Pieces packed together in one task. More groups leave a few sequences more part-empty.
GROUP_PIECES = 50_000


def cut_points(length: int, capacity: int) -> list[int]:
    """Where pieces of a document begin: only the first may be shorter than ``capacity``."""
    first = length % capacity
    return ([0] if first else []) + list(range(first, length, capacity))


def _pieces(name: str, content: bytes, capacity: int, end_id: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(name, content)
        for whole in batches:
            for batch in runs(whole, "text"):
                made = []
                for at, ids in enumerate(encode(batch.column("text").fill_null("").to_pylist())):
                    ids = np.append(ids, end_id).astype("<u4")
                    for piece, start in enumerate(starts := cut_points(len(ids), capacity)):
                        stop = starts[piece + 1] if piece + 1 < len(starts) else len(ids)
                        made.append((at, piece, start, stop - start, zlib.crc32(ids[start:stop])))
                owner, piece, start, length, crc = zip(*made)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(owner)),
                        pa.array(piece, pa.int32()),
                        *[pa.array(c, pa.int64()) for c in (start, length, crc)],
                    ],
                    names=["id", "piece", "start", "length", "ids_crc32"],
                )

    return rows


class OpenSequences:
    """Open sequences by remaining room, in a segment tree that counts them."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.ids: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.ids[room].append(sequence)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``(room, sequence)`` with the least room of at least ``length``."""
        node, count = length + self.leaves, self.count
        while not count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.ids[room].pop()


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset there of each piece; ``lengths`` must not increase."""
    open_sequences, made = OpenSequences(capacity), 0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for at, length in enumerate(lengths.tolist()):
        found = open_sequences.take_tightest(length)
        if found is None:
            found, made = (capacity, made), made + 1
        room, sequence[at] = found
        offset[at] = capacity - room
        if room > length:
            open_sequences.add(room - length, found[1])
    return sequence, offset


def _pack(capacity: int):
    def placed(pieces: pa.Table) -> pa.Table:
        order = [("length", "descending"), ("ids_crc32", "ascending"), ("id", "ascending"), ("piece", "ascending")]
        pieces = pieces.take(pc.sort_indices(pieces, sort_keys=order))
        sequence, offset = best_fit(pieces.column("length").to_numpy(), capacity)
        base = pieces.column("part")[0].as_py() << 32
        return pieces.drop_columns(["part"]).append_column("sequence_id", pa.array(sequence + base)).append_column(
            "offset", pa.array(offset)
        )

    return placed


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    end_id: int = 2,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Place every document's tokens, followed by ``end_id``, in sequences of ``capacity`` tokens.

    Returns one row per piece: ``key, piece`` (from 0), ``start`` (tokens of the document
    before it), ``length, ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset`` there. Offsets of a sequence leave no gap. Other columns
    are ignored.

    A null or empty text is one piece that holds ``end_id`` alone. Repeated rows are packed
    each for itself. Pieces are dealt to groups of about ``group_pieces`` at random, so a
    task's work is bounded at any table size, and each group packs nearly as well as all.
    """
    kind = docs.schema[key].dataType.simpleString()
    columns = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    pieces = materialize(texts.mapInArrow(_pieces(*read_tokenizer(tokenizer), capacity, end_id), columns))
    parts = max(1, -(-pieces.count() // group_pieces))
    part = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(parts)).alias("part")
    packed = pieces.select("*", part).groupBy("part").applyInArrow(
        _pack(capacity), columns + ", sequence_id bigint, offset bigint"
    )
    return packed.withColumnRenamed("id", key)
