"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

Both tokenizers cut the same bytes, so two tokens are linked where their bytes overlap. How many
documents link a pair of ids tells a habit from an accident, for example when one model learns
from another model's outputs or embeddings.

Texts are encoded once, and their ids kept. The first pass over them counts each pair once a
document. The distinct pairs then get a minimal perfect hash, and the counts of all tasks become
dense vectors with one place for each pair, which are summed in a tree. The second pass aligns
the documents again and looks their pairs up.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.perfect_hash import PerfectHash
from gridspark.llm.text import RUN_BYTES, runs
from gridspark.llm.tokens import byte_characters, encoder, read_tokenizer
from gridspark.session import materialize

# Pairs in one table that is sent to all tasks, about 25 bytes each. More pairs take more tables,
# and another pass over the documents for each.
TABLE_PAIRS = 4_000_000
# Places of a count vector in one row, and vectors summed at once.
_CHUNK, _FAN = 1 << 16, 16
# Pieces of text whose tokens a Python worker keeps, about 250 bytes each.
_KEPT_PIECES = 500_000

# A space between two other characters always starts a token, so texts can be cut there.
_CUT = re.compile(r"(?<=\S) (?=\S)")

Tokenizer = tuple[str, bytes]


def _token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes that each token id stands for."""
    name, content = tokenizer
    if name.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        found = [pieces.id_to_piece(n) for n in range(pieces.vocab_size())]
        return [bytes([int(p[3:5], 16)]) if pieces.is_byte(n) else p.replace("▁", " ").encode() for n, p in enumerate(found)]
    spec = json.loads(content)
    if (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
        raise ValueError(f"{name} is neither a byte-level nor a sentencepiece vocabulary")
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    characters, found = byte_characters(), [b""] * (max(ids.values()) + 1)
    for token, n in ids.items():
        found[n] = bytes(characters[c] for c in token)
    return found


class _Side:
    """One of the two tokenizers. All texts get a space in front, which sentencepiece adds itself."""

    def __init__(self, tokenizer: Tokenizer):
        name, content = tokenizer
        self.prefix = "" if name.endswith(".model") else " "
        self.encode = encoder(name, content, special=False)
        self.tokens = _token_bytes(tokenizer)
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.cuts_at_spaces = self.prefix == " " or not any(re.search(rb"[^ ] ", t) for t in self.tokens)

    def spelled(self, text: str) -> np.ndarray | None:
        """The ids of a text's tokens, or None when they don't spell it."""
        (ids,) = self.encode([self.prefix + text])
        said = b"".join(map(self.tokens.__getitem__, ids.tolist()))
        return ids.astype(np.int32) if said == b" " + text.encode() else None


class _Ids:
    """The tokens of many pieces of text in one array."""

    def __init__(self, side: _Side):
        self.side, self.ids, self.ends = side, np.zeros(0, np.int32), np.zeros(1, np.int64)

    def add(self, pieces: int, ids: np.ndarray, ends: np.ndarray) -> None:
        used = int(self.ends[pieces])
        self.ids = _longer(self.ids, used, ids)
        self.ends = _longer(self.ends, pieces + 1, used + ends)

    def of(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of some pieces in a row, and how many each has."""
        start, count = self.ends[at], self.ends[at + 1] - self.ends[at]
        skipped = np.cumsum(count) - count
        return self.ids[np.repeat(start - skipped, count) + np.arange(count.sum())], count


def _longer(array: np.ndarray, used: int, more: np.ndarray) -> np.ndarray:
    """``array`` with ``more`` behind its first ``used`` places, in a larger array when full."""
    if used + len(more) > len(array):
        array = np.concatenate([array[:used], np.empty(used + 2 * len(more), array.dtype)])  # about doubled
    array[used : used + len(more)] = more
    return array


class TwoTokenizers:
    """Encodes texts by both, piece by piece, and keeps the pieces it has seen."""

    def __init__(self, first: Tokenizer, second: Tokenizer):
        self.sides = _Side(first), _Side(second)
        self.cuts = all(side.cuts_at_spaces for side in self.sides)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.kept = [_Ids(side) for side in self.sides]

    def _find(self, pieces: list[str]) -> np.ndarray:
        """The number under which each piece is kept."""
        if len(self.known) > _KEPT_PIECES:
            self._forget()
        at = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(at < 0).tolist()
        if missing:
            new = list(dict.fromkeys(pieces[n] for n in missing))
            # Pieces that don't begin or end in white space can be encoded as one text.
            plain = [p for p in new if self.cuts and not (p[0].isspace() or p[-1].isspace())]
            self._learn(plain)
            for piece in new if len(plain) < len(new) else ():
                if piece not in self.known:
                    self._learn([piece])
            at[missing] = [self.known[pieces[n]] for n in missing]
        return at

    def _learn(self, pieces: list[str]) -> None:
        if not pieces:
            return
        whole = " ".join(pieces)
        found = [side.spelled(whole) for side in self.sides]
        if any(ids is None for ids in found):
            if len(pieces) > 1:
                self._learn(pieces[: len(pieces) // 2])
                self._learn(pieces[len(pieces) // 2 :])
                return
            found = [np.zeros(0, np.int32)] * 2
        until = np.cumsum([1 + len(p.encode()) for p in pieces])
        for kept, ids in zip(self.kept, found):
            kept.add(len(self.known), ids, np.searchsorted(np.cumsum(kept.side.lengths[ids]), until, side="right"))
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer the ids of all texts in a row, and where each text's ids start."""
        cut = [(_CUT.split(t) if self.cuts else [t]) if t else [] for t in texts]
        at, first = self._find([p for pieces in cut for p in pieces]), np.cumsum([0, *map(len, cut)])
        unknown = self.kept[0].ends[at] == self.kept[0].ends[at + 1]
        wrong = _sums(unknown, first) > 0
        if wrong.any():
            sizes = np.diff(first)
            at = at[np.repeat(~wrong, sizes)]
            first = _starts(np.where(wrong, 0, sizes))
        return [(ids, _starts(count)[first]) for ids, count in (kept.of(at) for kept in self.kept)]


@lru_cache(maxsize=1)
def _tokenizers(first: Tokenizer, second: Tokenizer) -> TwoTokenizers:
    """The tokenizers of this Python worker, which later tasks find filled."""
    return TwoTokenizers(first, second)


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each text's values."""
    total = _starts(values)
    return total[first[1:]] - total[first[:-1]]


def _encode(first: Tokenizer, second: Tokenizer):
    """The ids of both tokenizers for each text, as bytes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(first, second)
        kinds = [np.min_scalar_type(len(side.tokens)) for side in both.sides]
        for whole in batches:
            for batch in runs(whole, "text"):
                found = both.encode(batch.column("text").to_pylist())
                columns = [
                    pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, *map(pa.py_buffer, (starts * kind.itemsize, ids.astype(kind)))])
                    for (ids, starts), kind in zip(found, kinds)
                ]
                yield pa.RecordBatch.from_arrays([batch.column("id"), *(c.cast(pa.binary()) for c in columns)], names=["id", "a", "b"])

    return rows


class Aligned:
    """The tokens ``a`` and ``b`` of some texts, laid over each other. Texts lie one after the other."""

    def __init__(self, batch: pa.RecordBatch, lengths: tuple[np.ndarray, np.ndarray]):
        (self.a, self.first_a), (self.b, self.first_b) = (_ids(batch.column(c), len(n)) for c, n in zip("ab", lengths))
        end_a, end_b = np.cumsum(lengths[0][self.a]), np.cumsum(lengths[1][self.b])
        # Which of the two has a token that ends at a byte: 1, 2, or 3 for both.
        marks = np.zeros(int(end_a.max(initial=0)) + 1, np.uint8)
        marks[end_a] = 1
        marks[end_b] |= 2
        # Between two neighbouring ends lies one overlap of one token with one other.
        ends = np.flatnonzero(marks != 0)
        self.kinds = marks[ends]
        self.until_a, self.until_b = (np.cumsum(ends_here, dtype=np.int64) for ends_here in (self.kinds & 1, self.kinds >> 1))
        self.links = self.a[self.until_a - (self.kinds & 1)].astype(np.int64) * len(lengths[1]) + self.b[self.until_b - (self.kinds >> 1)]
        self.first_link = np.searchsorted(ends, _starts(lengths[0][self.a])[self.first_a], side="right")

    def groups(self, said: list[np.ndarray]) -> tuple[np.ndarray, list[str]]:
        """How many stretches both cut alike in each text, and these with the ids as ``said``."""
        shared = self.kinds == 3
        until = _starts(shared)
        words = np.empty(len(self.a) + len(self.b), object)
        # Tokens of either side stand behind those that the other has in earlier stretches, or up to the same.
        for ids, names, own, other, same in ((self.a, said[0], 1, self.until_b, 0), (self.b, said[1], 2, self.until_a, 1)):
            here = np.flatnonzero(self.kinds & own)
            before = np.concatenate([[0], other[shared]])[until[here] + same]
            words[np.arange(len(ids)) + before] = names[ids + len(names) // 2 * shared[here]]
        words, first = words.tolist(), (self.first_a + self.first_b).tolist()
        return np.diff(until[self.first_link]), ["".join(words[i:j])[:-1] for i, j in zip(first, first[1:])]


def _ids(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column that :func:`_encode` made, and where each row's start."""
    kind = np.min_scalar_type(size)
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    content = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return content.view(kind), (offsets - offsets[0]) // kind.itemsize


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices that hold about ``RUN_BYTES`` of ids each."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column("a")).to_numpy(zero_copy_only=False))
        cuts = [0, *(np.flatnonzero(np.diff(size // RUN_BYTES)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(i, j - i) for i, j in zip(cuts, cuts[1:]) if j > i)


def _added(pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in pairs]), return_inverse=True)
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, at, np.concatenate([n for _, n in pairs]))
    return keys, total


def _pair_counts(lengths: tuple[np.ndarray, np.ndarray]):
    """How many of a task's documents link each pair, in a few rows for each pair."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = len(lengths[0]) * len(lengths[1])
        found, size = [], 0
        as_batch = lambda pairs: pa.RecordBatch.from_arrays([pa.array(x) for x in pairs], names=["pair", "n"])
        for batch in _runs(batches):
            text = Aligned(batch, lengths)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(text.first_link))
            found.append(np.unique(np.unique(owner * codes + text.links) % codes, return_counts=True))
            size += len(found[-1][0])
            if size > TABLE_PAIRS:
                found = [_added(found)]
                size = len(found[0][0])
                if size > TABLE_PAIRS // 2:
                    yield as_batch(found.pop())
                    size = 0
        if found:
            yield as_batch(_added(found))

    return rows


def _dense(slots: PerfectHash):
    """A task's counts as one vector with a place for each pair, in rows of ``_CHUNK`` places."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total = np.zeros(slots.size, np.int64)
        for batch in batches:
            np.add.at(total, slots.slots(batch.column("pair").to_numpy()), batch.column("n").to_numpy())
        for n, start in enumerate(range(0, slots.size, _CHUNK)):
            part = total[start : start + _CHUNK]
            if part.any():
                yield pa.RecordBatch.from_pydict({"branch": [TaskContext.get().partitionId()], "chunk": [n], "counts": [part.tobytes()]})

    return rows


def _summed(key, group):
    import pandas as pd

    total = reduce(np.add, (np.frombuffer(x, np.int64) for x in group["counts"]))
    return pd.DataFrame({"branch": [key[0]], "chunk": [key[1]], "counts": [total.tobytes()]})


def _tree_sum(counts: DataFrame, slots: PerfectHash) -> np.ndarray:
    """The count vectors of all tasks, added up ``_FAN`` at a time."""
    schema = "branch bigint, chunk bigint, counts binary"
    level = materialize(counts.mapInArrow(_dense(slots), schema))
    branches = (level.agg(F.max("branch")).first()[0] or 0) + 1
    while branches > 1:
        level = level.withColumn("branch", F.floor(F.col("branch") / _FAN)).groupBy("branch", "chunk").applyInPandas(_summed, schema)
        branches = -(-branches // _FAN)
    total = np.zeros(slots.size, np.int64)
    for row in level.toLocalIterator():
        part = np.frombuffer(row["counts"], np.int64)
        total[row["chunk"] * _CHUNK :][: len(part)] = part
    return total


class PairTable:
    """The document counts of some pairs, by perfect hash, and whether each is its first id's highest."""

    def __init__(self, counts: DataFrame, second_size: int):
        keys = counts.select("pair").distinct().toArrow().column("pair").to_numpy()
        self.slots = PerfectHash(keys)
        self.keys = np.zeros(len(keys), np.int64)
        self.keys[self.slots.slots(keys)] = keys
        self.counts = _tree_sum(counts, self.slots)
        owner = self.keys // second_size
        most = np.zeros(int(owner.max(initial=0)) + 1, np.int64)
        np.maximum.at(most, owner, self.counts)
        self.best = self.counts == most[owner]

    def look_up(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's count and whether it is the highest; zero for pairs of other tables."""
        if not len(self.keys):
            return np.zeros(len(links), np.int64), np.zeros(len(links), bool)
        at = self.slots.slots(links)
        here = (at >= 0) & (self.keys[at] == links)
        return np.where(here, self.counts[at], 0), here & self.best[at]


_RESULT = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"


def _describe(lengths: tuple[np.ndarray, np.ndarray], table):
    """Rows with the columns of ``_RESULT`` instead of the ids; sums already in the row are added to."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = table.value
        # Each id with a comma, then each as the last of its stretch.
        said = [np.array([f"{n}{mark}" for mark in ("," + last) for n in range(len(side))], object) for side, last in zip(lengths, "|;")]
        for batch in _runs(batches):
            text = Aligned(batch, lengths)
            counts, best = pairs.look_up(text.links)
            n_groups, groups = text.groups(said)
            sums = {
                "n_a": np.diff(text.first_a), "n_b": np.diff(text.first_b), "n_groups": n_groups, "n_links": np.diff(text.first_link),
                "n_best": _sums(best, text.first_link) + batch.column("n_best").to_numpy(),
                "count_sum": _sums(counts, text.first_link) + batch.column("count_sum").to_numpy(),
            }
            columns = [batch.column("id"), *map(pa.array, sums.values()), pa.array(groups, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", *sums, "groups"])

    return rows


def align_tokens(docs: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizer files lie over each other in every whole text.

    ``first`` and ``second`` are paths of byte-level BPE (``.json``) or sentencepiece
    (``.model``) files. Both encode each text with one space in front, special strings being
    plain text. Returns for each row ``key`` and

    - ``n_a``, ``n_b``: its tokens by either;
    - ``groups``: the smallest stretches that both cut alike, as ``a1,a2|b1;a3|b2,b3``, and their
      number ``n_groups``;
    - ``n_links``: pairs of tokens that overlap. A pair of ids counts as many as there are rows
      that link it; ``count_sum`` adds these counts up, and ``n_best`` is the number of links
      whose count is the highest of their first id.

    A null or empty text has no tokens, and neither has one that either tokenizer doesn't spell
    exactly, such as one that it normalises. Repeated rows all count. Other columns are ignored.
    """
    spark = docs.sparkSession
    sides = read_tokenizer(first), read_tokenizer(second)
    lengths = tuple(np.array([len(t) for t in _token_bytes(side)], np.int64) for side in sides)
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    encoded = texts.mapInArrow(_encode(*sides), f"id {kind}, a binary, b binary")
    encoded = materialize(encoded.withColumn("row", F.monotonically_increasing_id()))
    counts = materialize(encoded.select("a", "b").mapInArrow(_pair_counts(lengths), "pair bigint, n bigint"))
    tables = max(1, -(-counts.select("pair").distinct().count() // TABLE_PAIRS))
    part = F.pmod(F.floor(F.col("pair") / len(lengths[1])), F.lit(tables))

    def look_up(rows: DataFrame, row_id: str, kind: str, number: int) -> DataFrame:
        table = spark.sparkContext.broadcast(PairTable(counts.where(part == number), len(lengths[1])))
        return rows.select(F.col(row_id).alias("id"), "a", "b", "n_best", "count_sum").mapInArrow(_describe(lengths, table), f"id {kind}, {_RESULT}")

    nothing = {"n_best": F.lit(0).cast("bigint"), "count_sum": F.lit(0).cast("bigint")}
    rows = encoded.withColumns(nothing)
    if tables > 1:
        sums = [look_up(rows, "row", "bigint", n).select(F.col("id").alias("row"), "n_best", "count_sum") for n in range(1, tables)]
        sums = reduce(DataFrame.unionByName, sums).groupBy("row").agg(*(F.sum(c).alias(c) for c in nothing))
        rows = encoded.join(sums, "row")
    return look_up(rows, "id", kind, 0).withColumnRenamed("id", key)
