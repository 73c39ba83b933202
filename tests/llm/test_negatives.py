"""Hard negatives against scoring every row, over vectors made up for the test."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from gridspark.llm import negatives
from gridspark.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row string, id int"


def brute_force(rows, every: int, positives: int = 5, wanted: int = 10):
    usable = {}
    for n, vector, label, *_ in rows:
        if n is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable[n] = min(usable.get(n, (99, [])), (label, [math.floor(256 * x) for x in vector]))
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][1], usable[b][1]))
    for anchor in (n for n in usable if n % every == 0):
        best = sorted((-score(anchor, n), n) for n in usable if n != anchor)
        for positive, p in [(-s, n) for s, n in best if usable[n][0] == usable[anchor][0]][:positives]:
            inside = [(n, -s) for s, n in best if usable[n][0] != usable[anchor][0] and 30 * positive <= -100 * s <= 90 * positive]
            for rank, (n, s) in enumerate(inside[:wanted], 1):
                yield anchor, p, rank, n, positive, s


def vectors(count: int, width: int, steps: int, seed: int = 1) -> list[tuple]:
    """Vectors around one centre for each label, with few distinct components, so that many scores tie."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(width)] for _ in range(4)]
    made = []
    for n in range(count):
        label = rng.randrange(4)
        made.append((n, [round((x + rng.gauss(0, 0.5)) * steps) / steps for x in centres[label]], label, "x", n % 3))
    return made


ODD = [
    (900, None, 1, "x", 0), (901, [0.5] * 8, None, "x", 0), (902, [0.5, None] * 4, 1, "x", 0), (903, [float("nan")] * 8, 1, "x", 0),
    (904, [float("-inf")] * 8, 1, "x", 0), (910, [], 1, "x", 0), (920, [0.0] * 8, 2, "x", 0), (930, [1.0, -1.0], 3, "x", 0),
    (940, [0.5] * 8, 9, "x", 0), (5, [9.0] * 8, 3, "x", 0), (0, [0.25] * 8, 0, "x", 0),
]


@pytest.mark.parametrize("components", [negatives.ANCHOR_COMPONENTS, 150])
def test_results_equal_scoring_every_row(spark, monkeypatch, components):
    """Also with several parts of anchors; some rows repeat, or their keys do."""
    monkeypatch.setattr(negatives, "ANCHOR_COMPONENTS", components)
    monkeypatch.setattr(negatives, "_BLOCK_ROWS", 64)
    rows = [*vectors(500, 8, 4), *ODD, *vectors(30, 8, 4)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    want = set(brute_force(rows, 10))
    assert len(got) == len(want) and {tuple(r) for r in got} == want and len(want) > 500


def test_many_equal_vectors_and_very_large_components(spark):
    rows = [(n, [1e6, -3e5], n % 2, "x", 0) for n in range(60)] + [(n, [float(2**22), 7.0 * n], n % 2, "x", 0) for n in range(60, 90)]
    rows += [(n, [6e5, -1e5], n % 3, "x", 0) for n in range(90, 120)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    assert {tuple(r) for r in got} == set(brute_force(rows, 20))


def test_reading_stops_early_when_few_rows_can_win():
    import numpy as np

    rng = np.random.default_rng(4)
    block = negatives.SortedBlock((rng.pareto(1.5, (4000, 3)) * 100).astype(np.int64))
    anchor, best, met = np.array([3, 2, 1]), negatives._Best(5), 0
    for fresh, scores, bound in block.read(anchor):
        best.offer(scores, fresh)
        met += len(fresh)
        if bound < best.needed:
            break
    every = block.vectors @ anchor
    assert best.scores.tolist() == sorted(every.tolist(), reverse=True)[:5] and met < 400


def test_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(spark.createDataFrame(ODD, SCHEMA), F.lit(False)).count() == 0
