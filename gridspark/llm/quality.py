"""Quality scores from gradient-boosted trees over document statistics.

Each text is reduced to a row of statistics (length, shares of character classes, repeated
words). Trees are grown on binned statistics, so a split only needs a histogram of
gradients for each column. A fitted model is a few flat arrays, and scoring walks all trees
for a whole batch at once in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.text import SOLID_BYTES, column_bytes, hashed_words, runs, spare_name
from gridspark.session import materialize

# Labelled rows used for fitting; they are collected to fit the model in one place.
FIT_ROWS = 40_000
GOOD = 0.7

_CLASSES = {
    "upper": lambda b: 0x41 <= b <= 0x5A,
    "digit": lambda b: 0x30 <= b <= 0x39,
    "blank": lambda b: b in b" \t",
    "line": lambda b: b in b"\r\n",
    "stop": lambda b: b in b".,;:",
    "shout": lambda b: b in b"!?",
    "symbol": lambda b: b in b"#$%&*+/<=>@\\^_`{|}~",
    "wide": lambda b: b >= 0x80,
}
_TABLES = np.array([[keep(b) for b in range(256)] for keep in _CLASSES.values()])


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text; an empty text has zeros."""
    data, offsets = column_bytes(texts)
    length = np.diff(offsets)
    per_byte = 1 / np.maximum(length, 1)
    columns = [np.log1p(length)]
    for table in _TABLES:
        upto = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        columns.append((upto[offsets[1:]] - upto[offsets[:-1]]) * per_byte)
    words = hashed_words(texts, SOLID_BYTES)
    per_word = 1 / np.maximum(words.counts, 1)
    owner = words.texts
    tagged = np.sort((owner.astype(np.uint64) << np.uint64(42)) | (words.hashes >> np.uint64(22)))
    first = np.ones(len(tagged), dtype=bool)
    first[1:] = tagged[1:] != tagged[:-1]
    distinct = np.bincount((tagged[first] >> np.uint64(42)).astype(np.int64), minlength=len(length))
    again = owner[1:][(words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])]
    columns += [
        length * per_word,
        distinct * per_word,
        distinct / np.sqrt(np.maximum(words.counts, 1)),
        np.bincount(again, minlength=len(length)) * per_word,
    ]
    return np.stack(columns, axis=1).astype(np.float32)


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth. Node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    start: float
    column: np.ndarray
    border: np.ndarray
    leaf: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The chance that each row is of class 1."""
        trees, splits = self.column.shape
        node = np.zeros((len(rows), trees), dtype=np.int64)
        tree, row = np.arange(trees), np.arange(len(rows))[:, None]
        for _ in range(splits.bit_length() if trees else 0):
            right = rows[row, self.column[tree, node]] > self.border[tree, node]
            node = 2 * node + 1 + right
        total = self.leaf[tree, node - splits].sum(axis=1) if trees else 0
        return 1 / (1 + np.exp(-(self.start + total + np.zeros(len(rows)))))


def fit_trees(
    rows: np.ndarray, classes: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, calm: float = 5.0
) -> BoostedTrees:
    """Boost trees for the log-loss of ``classes`` (0 or 1).

    With no rows or only one class there are no trees, and every score is the smoothed
    share of class 1.
    """
    splits = (1 << depth) - 1
    share = (classes.sum() + 1) / (len(classes) + 2)
    start = float(np.log(share / (1 - share)))
    if len(np.unique(classes)) < 2:
        return BoostedTrees(start, np.zeros((0, splits), int), np.zeros((0, splits)), np.zeros((0, splits + 1)))
    borders = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])).astype(np.float32) for c in rows.T]
    binned = np.stack([np.searchsorted(b, c, side="left") for b, c in zip(borders, rows.T)])
    column = np.zeros((trees, splits), dtype=np.int64)
    border = np.full((trees, splits), np.inf)
    leaf = np.zeros((trees, splits + 1))
    total = np.full(len(rows), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = chance - classes, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            width, base = 1 << level, (1 << level) - 1
            gain = np.zeros((len(borders), width, bins))
            for c, own in enumerate(binned):
                place = node * bins + own
                g, h = (np.bincount(place, w, width * bins).reshape(width, bins) for w in (slope, bend))
                left_g, left_h = np.cumsum(g, axis=1), np.cumsum(h, axis=1)
                all_g, all_h = left_g[:, -1:], left_h[:, -1:]
                gain[c] = (
                    left_g**2 / (left_h + calm)
                    + (all_g - left_g) ** 2 / (all_h - left_h + calm)
                    - all_g**2 / (all_h + calm)
                )
                gain[c, :, len(borders[c]) :] = 0
            best = gain.transpose(1, 0, 2).reshape(width, -1)
            chosen = best.argmax(axis=1)
            which, at = chosen // bins, chosen % bins
            column[tree, base : base + width] = which
            cut = np.where(best.max(axis=1) > 1e-9, at, bins)
            border[tree, base : base + width] = [
                borders[c][b] if b < bins else np.inf for c, b in zip(which, cut)
            ]
            node = 2 * node + (binned[which[node], np.arange(len(rows))] > cut[node])
        g, h = (np.bincount(node, w, splits + 1) for w in (slope, bend))
        leaf[tree] = -rate * g / (h + calm)
        total += leaf[tree, node]
    return BoostedTrees(start, column, border, leaf)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in runs(whole, "text"):
            rows = text_statistics(batch.column("text"))
            values = pa.ListArray.from_arrays(
                pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel())
            )
            yield pa.RecordBatch.from_arrays([batch.column("id"), values], names=["id", "statistics"])


def _scores(model: BoostedTrees):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy()
            table = values.reshape(batch.num_rows, -1) if batch.num_rows else np.zeros((0, 1), np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(model.probability(table))], names=["id", "score"]
            )

    return rows


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    learn_from: Column | None = None,
    fit_rows: int = FIT_ROWS,
) -> DataFrame:
    """The chance that each document is labelled 1, from its whole text alone.

    ``labels`` holds ``key`` and ``label`` (0 or 1) for some documents. Only those for which
    ``learn_from``, a condition on ``key``, holds are learned from: all, or about
    ``fit_rows`` of them chosen by a hash of the key. Returns one row per row of ``docs``:
    ``key, score`` from 0 to 1. Other columns are ignored.

    A null or empty text is scored like any other. Null labels and keys are not learned
    from, and of a repeated label the lowest counts. Without labels every score is 0.5.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    described = materialize(texts.mapInArrow(_statistics, f"id {kind}, statistics array<float>"))
    known = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
    if learn_from is not None:
        known = known.where(learn_from)
    known = known.groupBy(F.col(key).alias("id")).agg(F.min(label).alias("label"))
    rate = min(1.0, fit_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(rate * (1 << 20)) + 1)
    sample = described.join(chosen, "id").orderBy("id").select("statistics", "label").toArrow()
    classes = sample.column("label").to_numpy().astype(np.int64)
    rows = sample.column("statistics").combine_chunks().flatten().to_numpy().reshape(len(classes), -1) if len(classes) else np.zeros((0, 1))
    model = fit_trees(rows, classes)
    return described.mapInArrow(_scores(model), f"id {kind}, score double").withColumnRenamed("id", key)


def good_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", least: float = 0.5, **options) -> DataFrame:
    """The documents that score at least ``least``, with all their columns.

    Of rows that share a key, all stay if one does.
    """
    bad = spare_name(docs, "_bad")
    scored = score_quality(docs, labels, key, **options).groupBy(F.col(key).alias(bad)).agg(F.max("score").alias("best"))
    return docs.join(scored.where(F.col("best") < least).select(bad), docs[key].eqNullSafe(F.col(bad)), "left_anti")
