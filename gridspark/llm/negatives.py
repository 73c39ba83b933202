"""Hard negatives for contrastive training, found by the threshold algorithm.

An anchor's positives are its best-scoring rows of the same label. Its hard negatives score high
too, but carry another label, and lie in a window below the positive's score, since rows that
score nearly as high are often mislabelled.

Scores are integer inner products. In each block of rows, every dimension has its own list of
rows, sorted by that component. An anchor reads all lists in step, from the end that its own sign
favours, and scores each row it meets. No unread row can score above the sum over the components
reached, so the anchor stops once that sum falls strictly below the last place in each window
(R. Fagin, A. Lotem, M. Naor, "Optimal aggregation algorithms for middleware", 2001).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.session import materialize

# Components of the anchors that are sent to all tasks at once, 8 bytes each. More anchors take
# another pass over the rows for each such part.
ANCHOR_COMPONENTS = 1_000_000
_BLOCK_ROWS = 4096
_FIRST_STEP = 4
_LEAST = -(1 << 63)


def _matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """A list column as a matrix; shorter vectors end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), max(width, int(sizes.max(initial=0)))), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


class SortedBlock:
    """Some rows with a list for each dimension, sorted by component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0)
        self.sorted = np.take_along_axis(vectors, self.order, axis=0)
        self.largest = max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)))
        self.exact = vectors.astype(np.float64)

    def read(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """The rows met at each further step, their scores, and a bound on all scores to come."""
        count, width = self.vectors.shape
        # Sums of products below 2^53 are exact as doubles, which multiply much faster.
        small = self.largest * max(map(abs, anchor.tolist()), default=0) * width < 1 << 53
        rows, weights = (self.exact, anchor.astype(np.float64)) if small else (self.vectors, anchor)
        met = np.zeros(count, bool)
        dims, falling = np.arange(width), anchor >= 0
        start, stop = 0, min(_FIRST_STEP, count)
        while start < count:
            depth = np.arange(start, stop)[:, None]
            now = np.zeros(count, bool)
            now[self.order[np.where(falling, count - 1 - depth, depth), dims]] = True
            now &= ~met
            met |= now
            bound = _LEAST
            if met.all():
                stop = count
            else:
                bound = int((self.sorted[np.where(falling, count - stop, stop - 1), dims] * anchor).sum())
            fresh = np.flatnonzero(now)
            yield fresh, (rows[fresh] @ weights).astype(np.int64), bound
            start, stop = stop, min(2 * stop, count)


class _Best:
    """The ``size`` best (score, id) of what was offered within ``low..high``; ties go to smaller ids."""

    def __init__(self, size: int, low: int = _LEAST + 1, high: int = -_LEAST - 1):
        self.size, self.low, self.high = size, low, high
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        inside = (scores >= self.needed) & (scores <= self.high) if self.low <= self.high else np.zeros(len(scores), bool)
        if inside.any():
            scores, ids = np.concatenate([self.scores, scores[inside]]), np.concatenate([self.ids, ids[inside]])
            first = np.lexsort((ids, -scores))[: self.size]
            self.scores, self.ids = scores[first], ids[first]

    @property
    def needed(self) -> int:
        """Rows that score less can't come in any more."""
        if self.low > self.high:
            return -_LEAST
        return int(self.scores[-1]) if len(self.scores) == self.size else self.low


def _search(anchors, same_label: bool, size: int):
    """Each anchor's best rows in a task, for each of its windows."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, windows = anchors.value
        best = [[_Best(size, *w) for w in mine] for mine in windows]
        for whole in batches:
            for start in range(0, whole.num_rows, _BLOCK_ROWS):
                batch = whole.slice(start, _BLOCK_ROWS)
                label = batch.column("label").to_numpy()
                for value in np.unique(label):
                    part = batch.filter(pa.array(label == value))
                    row_ids, block = part.column("id").to_numpy(), SortedBlock(_matrix(part.column("vector"), vectors.shape[1]))
                    for n in np.flatnonzero((labels == value) == same_label):
                        anchor = np.pad(vectors[n], (0, block.vectors.shape[1] - vectors.shape[1]))
                        for fresh, scores, bound in block.read(anchor) if best[n] else ():
                            other = row_ids[fresh] != ids[n]
                            for window in best[n]:
                                window.offer(scores[other], row_ids[fresh][other])
                            if all(bound < window.needed for window in best[n]):
                                break
        for n, mine in enumerate(best):
            for place, window in enumerate(mine):
                if len(window.ids):
                    size_ = len(window.ids)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(size_, x)) for x in (ids[n], place)] + [pa.array(window.ids), pa.array(window.scores)],
                        names=["anchor_id", "place", "id", "score"],
                    )

    return rows


def _ranked(found: DataFrame, size: int) -> DataFrame:
    """The best ``size`` rows of each anchor and window over all tasks, with their rank."""
    order = Window.partitionBy("anchor_id", "place").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score well below the positive.

    ``anchors`` is a condition on ``rows``. Components are multiplied by ``scale`` and rounded
    down, and scores must fit 64 bits. A positive is one of the anchor's ``positives`` best rows of its own label; a negative
    scores between ``low`` and ``high`` percent of it. Ties go to the smaller ``key``. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows take no part when ``key``, ``label`` or the vector is null, or when a component is null
    or isn't finite. Of rows with the same key, the one with the smallest label and vector
    counts. Shorter vectors count as if they ended in zeros. Anchors without positives or
    negatives have no rows, and neither has an empty table.
    """
    spark = rows.sparkSession
    component = lambda x: F.floor(x.cast("double") * scale)
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = (
        rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & usable)
        .groupBy(F.col(key).cast("bigint").alias("id"))
        .agg(F.min(F.struct(F.col(label).alias("label"), F.transform(vector, component).alias("vector"), anchors.alias("anchor"))).alias("row"))
        .select("id", F.col("row.label").cast("bigint").alias("label"), "row.vector", "row.anchor")
    )
    # Blocks of one label are the only ones that its anchors' positives can lie in.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    whole = materialize(whole.repartitionByRange(parts, "label", "id").sortWithinPartitions("label", "id"))
    chosen = whole.where("anchor")
    components = chosen.agg(F.sum(F.size("vector") + 2)).first()[0] or 0
    passes = components // ANCHOR_COMPONENTS + 1
    one_pass = lambda n: _negatives_of(whole, chosen.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == n), positives, negatives, low, high)
    return reduce(DataFrame.unionByName, map(one_pass, range(passes)))


def _negatives_of(whole: DataFrame, chosen: DataFrame, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """The result for one part of the anchors, whose size ``ANCHOR_COMPONENTS`` bounds."""
    spark = whole.sparkSession
    found_schema = "anchor_id bigint, place bigint, id bigint, score bigint"
    table = chosen.select("id", "label", "vector").toArrow()
    ids, labels = (table.column(c).to_numpy() for c in ("id", "label"))
    vectors = _matrix(table.column("vector"))
    candidates = whole.select("id", "label", "vector")

    def search(windows: list, same_label: bool, size: int) -> DataFrame:
        sent = spark.sparkContext.broadcast((ids, labels, vectors, windows))
        return _ranked(candidates.mapInArrow(_search(sent, same_label, size), found_schema), size)

    best = search([[()]] * len(ids), True, positives).collect()
    places = {n: place for place, n in enumerate(ids.tolist())}
    windows: list[list[tuple[int, int]]] = [[] for _ in places]
    pairs = []
    for row in best:
        mine = windows[places[row["anchor_id"]]]
        pairs.append((row["anchor_id"], len(mine), row["id"], row["score"]))
        mine.append((-(-low * row["score"] // 100), high * row["score"] // 100))
    of_anchor = spark.createDataFrame(pairs, "anchor_id bigint, place bigint, positive_id bigint, positive_score bigint")
    return materialize(
        search(windows, False, negatives).join(of_anchor, ["anchor_id", "place"]).select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        )
    )
