"""Words of many texts at once, as numpy arrays over the bytes of an Arrow string column.

The word classes used here only name ASCII characters, so a text can be cut into words on
its UTF-8 bytes: every byte of a longer character is 0x80 or above. A word's hash is a
polynomial over its bytes modulo 2^64, taken from running sums, so hashing costs a few
array operations for a whole batch instead of a Python step for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Texts are taken in runs of about this many bytes, so working memory stays flat.
RUN_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 1

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``df`` has such a column, whatever its case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def byte_class(keep) -> np.ndarray:
    """A lookup table of 256 booleans: ``keep(byte)`` after lower-casing A-Z."""
    return np.array([bool(keep(int(b))) for b in LOWER])


# Letters, digits and everything beyond ASCII.
ALNUM_BYTES = byte_class(lambda b: b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A)
# Everything but white space.
SOLID_BYTES = byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values: equal in, equal out, and every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))[LOWER]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and its inverse modulo 2^64 for ``i < size``."""
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the ``n + 1`` offsets of its texts. Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    buffers = texts.buffers()
    if len(texts) == 0 or buffers[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def runs(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``RUN_BYTES`` of text each; one text is never cut."""
    _, offsets = column_bytes(batch.column(text))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + RUN_BYTES, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


@dataclass
class Words:
    """The words of some texts in order: ``first[t]`` is the index of text ``t``'s first word."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def texts(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def hashed_words(texts: pa.Array, inside: np.ndarray) -> Words:
    """The words of each text, runs of bytes in ``inside``, with A-Z lower-cased."""
    data, offsets = column_bytes(texts)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    solid = inside[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.zeros(len(data), dtype=bool)
    before[1:] = solid[:-1]
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = solid[1:]
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    up, down = _powers(1 << max(21, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def gram_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """The hash of every ``size`` consecutive words; the words of two texts may meet in one."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, np.uint64((size + 31 * seed) * 0xC2B2AE3D27D4EB4F & (1 << 64) - 1))
    for j in range(size):
        total = total * np.uint64(_BASE + 2 * seed) + hashes[j : j + count]
    return mix(total)
