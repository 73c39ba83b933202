"""Similarity join of documents on their word n-grams, by a tree of count vectors.

A document's n-gram hashes fall into ``GROUPS`` fixed groups. The counts per group are a
point, and two documents can share at most the sum of their coordinate-wise smaller counts.
Points are gathered into leaves with a bounding box; pairs of leaves, then pairs of points,
whose bound is too small for the asked similarity are skipped, and the n-gram sets of the
others are compared exactly.

What brings similar documents into one leaf without comparing all with all:

* Equal sets are one point, however many copies there are.
* Similar sets differ in few n-grams. Cut into more hash ranges than that number, two such
  sets agree wholly on at least one range. Documents that agree on a range are candidates.
* With more ranges still, they agree on several. Each set can then leave out as many of its most
  frequent ranges, less one, and the rarest common one stays. So passages that many documents
  share don't bring those together.
* Sets of up to ``SMALL_BLOCK`` candidates are bounded pair by pair, by the number of ranges on
  which two sets agree and by their count vectors; larger ones are kept
  together by links to their smallest member.
* Candidates that hang together form a cluster. Large ones are cut into leaves of points with
  the same smallest candidate, and only leaves that hold a range in common are compared.
  Leaves whose points already belong to one component are not compared again, so a large
  group of near copies costs about one comparison for each leaf.

Range keys and n-gram sets can be as large as the texts. They are never stored: they are
derived and shuffled in one or more passes over the texts, each for its own part of them. The
lower the asked similarity, the more range keys a text has, and the more passes are made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.llm.bitmap import key_bitmap, maybe_present
from gridspark.llm.text import SOLID_BYTES, gram_hashes, hashed_words, mix, runs
from gridspark.operators.components import component_stars
from gridspark.session import materialize

NGRAM_WORDS = 5
PERCENT = 80
GROUPS = 64
LEAF_POINTS = 256
SMALL_BLOCK = 16
PERCENT_A_PASS = 10
MORE_RANGES = 0.25
_SIZE_STEP = 1.5
_COLUMNS = 4096


def _grams(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-gram hashes, ascending. A shorter text is one n-gram."""
    found = hashed_words(texts, SOLID_BYTES)
    grams = gram_hashes(found.hashes, words)
    for start, stop in zip(found.first[:-1], found.first[1:]):
        own = gram_hashes(found.hashes[start:stop], int(stop - start)) if 0 < stop - start < words else grams[start : max(start, stop - words + 1)]
        own = np.sort(own)
        yield own[np.concatenate([own[:1] == own[:1], own[1:] != own[:-1]])]


@lru_cache(maxsize=4096)
def _borders(ranges: int) -> np.ndarray:
    """The inner borders of equal ranges over all 64-bit hashes."""
    return np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=np.uint64)


def _spare_ranges(size: int, differ: int) -> int:
    """How many ranges more than ``differ`` are needed so that a set of ``size`` rarely leaves that many empty."""
    spare = 3
    while True:
        ranges = differ + spare
        bare = (1 - 1 / ranges) ** size
        spread = sqrt(max(0.0, ranges * bare * (1 - (1 + size / ranges) * bare)))
        if ranges * bare + 3 * spread < spare:
            return spare
        spare += 1 + spare // 32


@lru_cache(maxsize=4096)
def _level(at: int, percent: int) -> tuple[int, int, int]:
    """A level's least set size, the most n-grams in which two similar sets there differ, and spare ranges."""
    least, most = ceil(_SIZE_STEP**at - 1e-6), ceil(_SIZE_STEP ** (at + 1) - 1e-6) - 1
    differ = 2 * most * (100 - percent) // (100 + percent)
    return least, differ, _spare_ranges(ceil(percent * least / 100), differ) + ceil(differ * MORE_RANGES) if differ else 0


@lru_cache(maxsize=4096)
def _places(level: int, again: int, ranges: int) -> np.ndarray:
    """A number for each range, so that equal ranges at different places have different keys."""
    return mix(np.uint64((level << 40) + (again << 32)) + np.arange(ranges, dtype=np.uint64))


def _running(grams: np.ndarray) -> np.ndarray:
    """Running sums of the hashes, from 0, of which any range's sum is a difference."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams))])


def _cut(grams: np.ndarray, ranges: int) -> np.ndarray:
    cut = np.empty(ranges + 1, dtype=np.int64)
    cut[0], cut[-1] = 0, len(grams)
    cut[1:-1] = np.searchsorted(grams, _borders(ranges))
    return cut


def _range_keys(grams: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two similar, unequal sets share at least one, and how many can be left out.

    Set sizes are split into levels. A set uses its own level, and the next one when a
    similar set may be large enough to lie there, so both sets of a pair use the level of
    the larger. Sets of sizes a and b that are similar differ in at most
    ``(a + b) * (100 - percent) / (100 + percent)`` n-grams, so of ``spare`` ranges more,
    ``spare`` are the same in both. Should all of these be empty, both sets have ``spare``
    empty ranges, and both are cut again after hashing anew.

    A set with fewer empty ranges can leave out all but one of the rest of ``spare``, if all sets
    prefer the same keys. The second array numbers each key's cut, times 2**32, plus that count.
    """
    size, sums, keys, cuts = len(grams), _running(grams), [], []
    level = int(log(size) / log(_SIZE_STEP) + 1e-9)
    for at in (level, level + 1):
        least, differ, spare = _level(at, percent)
        if at > level and size * 100 < percent * least or not differ:
            continue
        ranges, cut_set, cut_sums, again = differ + spare, grams, sums, 0
        while True:
            cut = _cut(cut_set, ranges)
            full = np.flatnonzero(cut[1:] > cut[:-1])
            keys.append(mix((cut_sums[cut[full + 1]] - cut_sums[cut[full]]) ^ _places(at, again, ranges)[full]))
            cuts.append(np.full(len(full), (len(cuts) << 32) + max(0, spare - (ranges - len(full)) - 1)))
            if ranges - len(full) < spare:
                break
            cut_set, again = np.sort(mix(cut_set + np.uint64(1))), again + 1
            cut_sums = _running(cut_set)
    return (np.concatenate(keys), np.concatenate(cuts)) if keys else (grams[:0], np.empty(0, np.int64))


def _describe(words: int):
    """Arrow function: each text's set size, digest and count vector."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in runs(whole, "text"):
                size, low, high, points = [], [], [], []
                for grams in _grams(batch.column("text"), words):
                    size.append(len(grams))
                    low.append(int(mix(grams).sum().astype(np.int64)))
                    high.append(int(mix(grams + np.uint64(7)).sum().astype(np.int64)))
                    points.append(np.diff(_cut(grams, GROUPS)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"),
                        *[pa.array(c, pa.int64()) for c in (size, low, high)],
                        pa.array(points, pa.list_(pa.int32())),
                    ],
                    names=["id", "size", "low", "high", "point"],
                )

    return rows


def _passes(percent: int) -> int:
    """Passes over the texts: one for each 10 percent in which similar sets may differ."""
    return ceil((100 - percent) / PERCENT_A_PASS)


def _keys(words: int, percent: int, part: int):
    """Arrow function: those range keys of each text that belong to one pass."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in runs(whole, "text"):
                own, own_cuts = [], []
                for grams in _grams(batch.column("text"), words):
                    keys, cuts = _range_keys(grams, percent) if len(grams) else (grams, grams)
                    now = keys % np.uint64(_passes(percent)) == part
                    own.append(keys[now].view(np.int64))
                    own_cuts.append(cuts[now].view(np.int64))
                lists = [pa.array(c, pa.list_(pa.int64())) for c in (own, own_cuts)]
                yield pa.RecordBatch.from_arrays([batch.column("id"), *lists], names=["node", "key", "cut"])

    return rows


def _gram_sets(words: int, bitmap: bytes):
    """Arrow function: the n-gram sets of the texts whose id may be in the bitmap."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            hashes = whole.column("hash").to_numpy(zero_copy_only=False).view(np.uint64)
            wanted = whole.filter(pa.array(maybe_present(bitmap, hashes)))
            for batch in runs(wanted, "text"):
                sets = [grams.view(np.int64) for grams in _grams(batch.column("text"), words)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], names=["node", "grams"]
                )

    return rows


def _bounded_pairs(points: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of points could share enough: summed coordinate minima against their sizes."""
    bound = np.zeros((len(points), len(points)), dtype=np.int64)
    for counts in points.T:
        bound += np.minimum.outer(counts, counts)
    return bound * (100 + percent) >= percent * np.add.outer(sizes, sizes)


def _overlaps(offsets: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Exact intersection sizes of all pairs of sets, as a product of their incidence matrix."""
    _, column, seen = np.unique(grams, return_inverse=True, return_counts=True)
    shared = seen > 1
    place = (np.cumsum(shared) - 1)[column]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    row, place = row[shared[column]], place[shared[column]]
    order = np.argsort(place, kind="stable")
    row, place = row[order], place[order]
    total = np.zeros((len(offsets) - 1,) * 2, dtype=np.float64)
    for start in range(0, int(shared.sum()), _COLUMNS):
        part = slice(*np.searchsorted(place, [start, start + _COLUMNS]))
        table = np.zeros((len(offsets) - 1, _COLUMNS), dtype=np.float32)
        table[row[part], place[part] - start] = 1
        total += table @ table.T
    return total.astype(np.int64)


def _near_points(percent: int):
    """Arrow function for one unit of points: those that could be similar to one of another component there."""

    def rows(unit: pa.Table) -> pa.Table:
        unit = unit.combine_chunks()
        sizes = unit.column("size").to_numpy()
        points = unit.column("point").combine_chunks().flatten().to_numpy().reshape(len(sizes), GROUPS)
        root = unit.column("root").combine_chunks().dictionary_encode().indices.to_numpy()
        near = _bounded_pairs(points, sizes, percent) & np.not_equal.outer(root, root)
        return unit.select(["unit", "node", "size"]).filter(pa.array(near.any(axis=1)))

    return rows


def _compare(percent: int):
    """Arrow function for one unit of points: edges from each point to its linked group's smallest id."""

    def edges(unit: pa.Table) -> pa.Table:
        nodes, sizes = unit.column("node").combine_chunks(), unit.column("size").to_numpy()
        sets = unit.column("grams").combine_chunks()
        shared = _overlaps(np.concatenate([[0], np.cumsum(sizes)]), sets.flatten().to_numpy())
        linked = shared * (100 + percent) >= percent * np.add.outer(sizes, sizes)
        np.fill_diagonal(linked, True)
        label = np.arange(len(sizes))
        while True:
            lower = np.where(linked, label[None, :], len(label)).min(axis=1)
            if np.array_equal(lower, label):
                break
            label = lower[lower]
        moved = pa.array(np.flatnonzero(label != np.arange(len(label))))
        return pa.table({"u": nodes.take(moved), "v": nodes.take(pa.array(label).take(moved))})

    return edges


def _bound(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.least(x, y)), F.lit(0).cast("bigint"), lambda total, x: total + x)


def _may_go(cut: Column) -> Column:
    return cut.bitwiseAND((1 << 32) - 1)


def _blocks(keyed: DataFrame) -> DataFrame:
    """Small sets of nodes that share keys, as ``ids``, each with its cut, and how many keys. Of larger ones, each node with its ``key``."""
    met = keyed.select("*", F.expr("count(1) OVER (PARTITION BY key)").alias("members")).where("members > 1")
    large = F.col("members") > SMALL_BLOCK
    return (
        met.groupBy("key", F.when(large, F.col("node")).alias("member"))
        .agg(F.sort_array(F.collect_set(F.struct("node", "cut"))).alias("ids"), F.max("members").alias("members"))
        .groupBy("ids", *[F.when(large, F.col(c)).alias(c) for c in ("key", "members")])
        .agg(F.count(F.lit(1)).alias("keys"))
    )


def _held(blocks: DataFrame) -> DataFrame:
    """The members of large blocks, as ``key, node``, without the keys that a set can leave out."""
    by_use = Window.partitionBy("node", F.shiftright("cut", 32)).orderBy(F.col("members").desc(), "key")
    held = blocks.where("key IS NOT NULL").select("key", "members", F.inline("ids"))
    return held.withColumn("at", F.row_number().over(by_use)).where(F.col("at") > _may_go(F.col("cut"))).select("key", "node").distinct()


def _pairs(blocks: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes that meet in small blocks and could share enough.

    Similar sets share one key more than either can leave out. Those of them that aren't keys
    of large blocks must be met here, so sets that only share a passage or two are no pair.
    """
    pairs = (
        blocks.where("key IS NULL")
        .select("ids", "keys", F.posexplode("ids").alias("at", "u"))
        .select("u", "keys", F.explode(F.slice("ids", F.col("at") + 2, F.size("ids"))).alias("v"))
        .groupBy("u", "v").agg(F.sum("keys").alias("common"))
        .select("common", *[F.col(side)[c].alias(f"{side}_{c}") for side in ("u", "v") for c in ("node", "cut")])
        .where("u_node != v_node")
    )
    large = materialize(blocks.where("key IS NOT NULL").select(F.inline("ids")).groupBy("node", "cut").agg(F.count(F.lit(1)).alias("large")))
    for side in ("u", "v"):
        pairs = pairs.join(large.toDF(f"{side}_node", f"{side}_cut", f"{side}_large"), [f"{side}_node", f"{side}_cut"], "left")
        pairs = pairs.where(F.col("common") + F.coalesce(f"{side}_large", F.lit(0)) > _may_go(F.col(f"{side}_cut")))
    pairs = pairs.select(F.col("u_node").alias("u"), F.col("v_node").alias("v")).distinct()
    for side in ("u", "v"):
        pairs = pairs.join(points.toDF(side, f"{side}_size", f"{side}_point"), side)
    enough = _bound("u_point", "v_point") * (100 + percent) >= percent * (F.col("u_size") + F.col("v_size"))
    return pairs.where(enough).select("u", "v")


def _leaves(points: DataFrame) -> DataFrame:
    """Points with their leaf. Small clusters share leaves; large ones are split by each point's smallest candidate."""
    clusters = points.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))
    points = points.join(clusters, "cluster").withColumn("large", F.col("members") > LEAF_POINTS)
    shared_leaves = max(1, points.where("NOT large").count() // LEAF_POINTS)
    around = points.where("large").groupBy("hub").agg(F.count(F.lit(1)).alias("around"))
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("around") / LEAF_POINTS))
    shared = F.pmod(F.xxhash64("cluster"), F.lit(shared_leaves))
    return points.join(around, "hub", "left").withColumn("leaf", F.when(F.col("large"), F.xxhash64("hub", part)).otherwise(shared))


def _leaf_pairs(points: DataFrame, keyed: DataFrame, percent: int, first: bool) -> DataFrame:
    """Pairs of leaves of large clusters that hold a key in common, and whose boxes may hold a similar pair not yet connected.

    At ``first``, each leaf is only paired with the one that it shares most keys with, of those
    that are the smallest leaf of a key. That connects most of a group spread over many leaves,
    and afterwards a key's leaves are only paired where one of them is not in its main component.
    """
    boxes = materialize(
        points.groupBy("leaf").agg(
            F.min("size").alias("least"), F.array(*[F.max(F.col("point")[g]) for g in range(GROUPS)]).alias("top")
        )
    )
    held = materialize(
        keyed.join(points.select("node", "leaf", "root"), "node").groupBy("key", "leaf")
        .agg(F.count(F.lit(1)).alias("nodes"), F.min("root").alias("low"), F.max("root").alias("high"))
    )
    if first:
        smallest = held.groupBy("key").agg(F.min("leaf").alias("other"))
        common = held.join(smallest, "key").where("leaf != other").groupBy("leaf", "other").agg(F.count(F.lit(1)).alias("keys"))
        met = common.groupBy("leaf").agg(F.max_by("other", F.struct("keys", "other")).alias("other"))
    else:
        main = held.groupBy("key").agg(F.max_by("low", F.struct("nodes", "leaf")).alias("main"))
        apart = held.join(main, "key").where("low != main OR high != main")
        met = held.join(apart.select("key", F.col("leaf").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high")), "key")
        met = met.where("leaf != other AND NOT (low = high AND low = other_low AND low = other_high)")
    pairs = met.select(F.least("leaf", "other").alias("a_leaf"), F.greatest("leaf", "other").alias("b_leaf")).distinct()
    for side in "ab":
        pairs = pairs.join(boxes.toDF(*[f"{side}_{c}" for c in boxes.columns]), f"{side}_leaf")
    enough = _bound("a_top", "b_top") * (100 + percent) >= percent * (F.col("a_least") + F.col("b_least"))
    return pairs.where(enough).select("a_leaf", "b_leaf")


def _links(points: DataFrame, keyed: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Star edges of the points' components under exact similarity.

    ``keyed`` tells which points are candidates of each other: those that hold the same key.

    Units of leaves are first thinned out by their points' count vectors and the components
    found so far. Only for what is left does ``sets_of`` derive the much larger n-gram sets.
    """
    kind = points.schema["node"].dataType.simpleString()

    def compared(units: DataFrame) -> DataFrame:
        bounded = units.select("unit", "node", "size", "point", "root").groupBy("unit")
        near = materialize(bounded.applyInArrow(_near_points(percent), f"unit bigint, node {kind}, size bigint"))
        edges = []
        for part in range(_passes(percent)):
            own = near.where(F.pmod("unit", F.lit(_passes(percent))) == part)
            held = own.join(sets_of(own), "node").where(F.size("grams") == F.col("size"))
            edges.append(materialize(held.groupBy("unit").applyInArrow(_compare(percent), f"u {kind}, v {kind}")))
        return reduce(DataFrame.unionByName, edges)

    stars = materialize(component_stars(compared(points.withColumn("unit", F.col("leaf")).withColumn("root", F.col("node")))))
    large = points.where("large")
    if large.limit(1).count() == 0:
        return stars
    keyed = materialize(keyed.join(large.select("node"), "node"))
    for first in (True, False):
        rooted = large.join(stars.toDF("node", "root"), "node", "left").withColumn("root", F.coalesce("root", "node"))
        units = _leaf_pairs(rooted, keyed, percent, first).select(
            F.xxhash64("a_leaf", "b_leaf").alias("unit"), F.explode(F.array("a_leaf", "b_leaf")).alias("leaf")
        )
        stars = materialize(component_stars(stars.unionByName(compared(rooted.join(units, "leaf")))))
    return stars


def linked_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = NGRAM_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Groups of documents connected by links between similar texts.

    A document's set holds the distinct ``words``-word n-grams of its whole text, split at
    white space, with A-Z lower-cased; a text of fewer words is one n-gram. Two documents
    link when their sets share at least ``percent`` (70 to 99) percent of their union.

    Returns one row per row of ``docs``: ``key, n_shingles`` (the set's size) and
    ``component_id``, the smallest ``key`` reachable over links. No link is lost, and
    links are never listed. Other columns are ignored.

    A null or empty text has an empty set and is linked with nothing. A row with a null key
    is linked with nothing and has a null component. Repeated rows are one document.
    """
    if not 70 <= percent <= 99:
        raise ValueError("percent must be from 70 to 99")
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    digest = ["size", "low", "high"]
    described = materialize(
        texts.mapInArrow(_describe(words), f"id {kind}, size bigint, low bigint, high bigint, point array<int>")
    )
    equal = materialize(
        described.where("size > 0 AND id IS NOT NULL").groupBy(*digest).agg(F.min("id").alias("node"), F.any_value("point").alias("point"))
    )
    named = texts.where("id IS NOT NULL")

    def blocks(part: int) -> DataFrame:
        keys = named.mapInArrow(_keys(words, percent, part), f"node {kind}, key array<bigint>, cut array<bigint>")
        return _blocks(keys.join(equal.select("node"), "node", "left_semi").select("node", F.inline(F.arrays_zip("key", "cut"))))

    def sets_of(nodes: DataFrame) -> DataFrame:
        wanted = key_bitmap(nodes, F.xxhash64("node"))
        return named.withColumn("hash", F.xxhash64("id")).mapInArrow(_gram_sets(words, wanted), f"node {kind}, grams array<bigint>")

    sets = equal.select("node", "size", "point")
    together = reduce(DataFrame.unionByName, [materialize(blocks(part)) for part in range(_passes(percent))])
    held, pairs = materialize(_held(together)), materialize(_pairs(together, sets, percent))
    edges = held.join(held.groupBy("key").agg(F.min("node").alias("v")), "key").select(F.col("node").alias("u"), "v").unionByName(pairs)
    candidates = materialize(component_stars(edges))
    clusters = candidates.select(F.col("u").alias("node"), F.col("v").alias("cluster")).unionByName(
        candidates.select(F.col("v").alias("node"), F.col("v").alias("cluster")).distinct()
    )
    members = F.explode(F.array("u", "v")).alias("node")
    hubs = edges.select(F.least("u", "v").alias("hub"), members).groupBy("node").agg(F.min("hub").alias("hub"))
    points = materialize(_leaves(materialize(sets.join(clusters, "node").join(hubs, "node"))))
    keyed = held.unionByName(pairs.select(F.xxhash64("u", "v").alias("key"), members))
    stars = _links(points, keyed, sets_of, percent)
    roots = equal.join(stars.toDF("node", "root"), "node", "left").select(*digest, F.coalesce("root", "node").alias("root"))
    return described.select("id", *digest).join(roots, digest, "left").select(
        F.col("id").alias(key),
        F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("root", "id")).alias("component_id"),
    )


def one_of_each_group(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """One document of each linked group, that with the smallest key, with all its columns.

    Rows with a null key all stay.
    """
    groups = linked_groups(docs, key, **options)
    first = materialize(groups.where(F.col(key) == F.col("component_id")).groupBy(key).agg(F.count(F.lit(1)).alias("rows")))
    single, repeated = (docs.join(first.where(rows).select(key), key, "left_semi") for rows in ("rows = 1", "rows > 1"))
    return single.unionByName(repeated.dropDuplicates([key])).unionByName(docs.where(F.col(key).isNull()))
