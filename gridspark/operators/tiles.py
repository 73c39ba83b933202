"""Many neighbourhood passes per shuffle: boards cut into tiles with halo rows and columns.

A position's state after ``k`` synchronous passes depends only on positions within
distance ``k``. So a ``tile x tile`` core, shipped together with a ``halo``-wide border of
its neighbours' cells, can be advanced ``halo`` passes on its own and its core is exact.
Spark does the cutting: each cell is copied to the (at most nine) tiles whose extended
region holds it, one shuffle groups each tile, a small numpy stencil advances it, and the
core cells come back as the next state. A board no larger than one tile needs no halo and
runs all its passes in one round.

This replaces one shuffle per pass by one shuffle per ``halo`` passes. Every group is
bounded by ``(tile + 2*halo)^2`` positions however large the data or a grid grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.session import materialize, shuffle_tasks

TILE = 256
HALO = 32


def _tile_runner(keys: list[str], fill: Sequence[int], keep: Sequence[int], tile: int, track: bool):
    """The per-tile function. It is self-contained (nested helpers, imports inside) so it
    is shipped to Python workers by value and needs nothing installed there."""
    fill_set, keep_set = tuple(int(n) for n in fill), tuple(int(n) for n in keep)

    def run(pdf):
        import numpy as np
        import pandas as pd

        fill_t = np.zeros(9, dtype=bool)
        fill_t[list(fill_set)] = True
        keep_t = np.zeros(9, dtype=bool)
        keep_t[list(keep_set)] = True

        def advance(alive):
            padded = np.zeros((alive.shape[0] + 2, alive.shape[1] + 2), dtype=np.uint8)
            padded[1:-1, 1:-1] = alive
            n = (
                padded[:-2, :-2] + padded[:-2, 1:-1] + padded[:-2, 2:]
                + padded[1:-1, :-2] + padded[1:-1, 2:]
                + padded[2:, :-2] + padded[2:, 1:-1] + padded[2:, 2:]
            )
            return np.where(alive, keep_t[n], fill_t[n])

        first = pdf.iloc[0]
        ti, tj, h = int(first["ti"]), int(first["tj"]), int(first["h"])
        rows, cols, k, done = int(first["rows"]), int(first["cols"]), int(first["k"]), int(first["done"])
        r0, r1 = max(1, ti * tile + 1 - h), min(rows, ti * tile + tile + h)
        c0, c1 = max(1, tj * tile + 1 - h), min(cols, tj * tile + tile + h)
        alive = np.zeros((r1 - r0 + 1, c1 - c0 + 1), dtype=bool)
        origin = pdf["origin"].to_numpy()
        i, j = pdf["i"].to_numpy(), pdf["j"].to_numpy()
        alive[i[~origin] - r0, j[~origin] - c0] = True
        core = (
            slice(ti * tile + 1 - r0, min(rows, ti * tile + tile) - r0 + 1),
            slice(tj * tile + 1 - c0, min(cols, tj * tile + tile) - c0 + 1),
        )
        start = np.zeros_like(alive)
        start[i[origin] - r0, j[origin] - c0] = True
        start = start[core]
        stats = []
        for step in range(1, k + 1):
            alive = advance(alive)
            if track:
                now = alive[core]
                stats.append((done + step, int(now.sum()), int((now != start).sum())))
        ci, cj = (np.concatenate(part) for part in zip(np.nonzero(alive[core]), np.nonzero(start)))
        out = pd.DataFrame(
            {
                "i": pd.array(ci + ti * tile + 1, dtype="Int64"),
                "j": pd.array(cj + tj * tile + 1, dtype="Int64"),
                "step": pd.array([None] * len(ci), dtype="Int32"),
                "population": pd.array([None] * len(ci), dtype="Int64"),
                "mismatch": pd.array([None] * len(ci), dtype="Int64"),
                "origin": np.arange(len(ci)) >= len(ci) - int(start.sum()),
            }
        )
        if stats:
            extra = pd.DataFrame(
                {
                    "i": pd.array([None] * len(stats), dtype="Int64"),
                    "j": pd.array([None] * len(stats), dtype="Int64"),
                    "step": pd.array([s for s, _, _ in stats], dtype="Int32"),
                    "population": pd.array([p for _, p, _ in stats], dtype="Int64"),
                    "mismatch": pd.array([m for _, _, m in stats], dtype="Int64"),
                    "origin": False,
                }
            )
            out = pd.concat([out, extra], ignore_index=True)
        for key in keys:
            out[key] = first[key]
        out["rows"], out["cols"], out["remaining"] = rows, cols, int(first["remaining"]) - k
        out["done"] = done + k
        return out

    return run


def _round(state: DataFrame, keys: list[str], fill, keep, tile: int, halo: int, track: bool) -> DataFrame:
    single = (F.col("rows") <= tile) & (F.col("cols") <= tile)
    staged = state.withColumn("k", F.when(single, F.col("remaining")).otherwise(F.least("remaining", F.lit(halo))))
    staged = staged.withColumn("h", F.when(single, F.lit(0)).otherwise(F.lit(halo)))
    ti0 = F.floor((F.col("i") - 1) / tile).cast("long")
    tj0 = F.floor((F.col("j") - 1) / tile).cast("long")
    around = F.array(
        *[F.struct(F.lit(a).cast("long").alias("dti"), F.lit(b).cast("long").alias("dtj")) for a in (-1, 0, 1) for b in (-1, 0, 1)]
    )
    copies = staged.select("*", F.inline(around)).withColumn("ti", ti0 + F.col("dti")).withColumn("tj", tj0 + F.col("dtj"))
    low_i, low_j = F.col("ti") * tile + 1 - F.col("h"), F.col("tj") * tile + 1 - F.col("h")
    copies = copies.where(
        (F.col("ti") >= 0) & (F.col("tj") >= 0)
        & (~F.col("origin") | ((F.col("dti") == 0) & (F.col("dtj") == 0)))
        & F.col("i").between(low_i, low_i + tile - 1 + 2 * F.col("h"))
        & F.col("j").between(low_j, low_j + tile - 1 + 2 * F.col("h"))
    )
    key_fields = [state.schema[k] for k in keys]
    schema = T.StructType(
        [
            T.StructField("i", T.LongType()), T.StructField("j", T.LongType()),
            T.StructField("step", T.IntegerType()), T.StructField("population", T.LongType()),
            T.StructField("mismatch", T.LongType()), T.StructField("origin", T.BooleanType()),
            *key_fields,
            T.StructField("rows", T.LongType()), T.StructField("cols", T.LongType()),
            T.StructField("remaining", T.LongType()), T.StructField("done", T.LongType()),
        ]
    )
    grouped = copies.select(*keys, "ti", "tj", "i", "j", "rows", "cols", "remaining", "done", "k", "h", "origin")
    # Tiles are small rows that expand into real work, so they are spread over a fixed
    # number of tasks that adaptive execution does not merge into one.
    partitions = shuffle_tasks(state.sparkSession)
    grouped = grouped.repartition(partitions, *keys, "ti", "tj")
    return grouped.groupBy(*keys, "ti", "tj").applyInPandas(_tile_runner(keys, fill, keep, tile, track), schema)


def tiled_passes(
    cells: DataFrame,
    keys: Sequence[str],
    fill: Sequence[int],
    keep: Sequence[int],
    passes: F.Column | int,
    track: bool = False,
    tile: int = TILE,
    halo: int = HALO,
) -> tuple[DataFrame, DataFrame | None]:
    """Apply a ``(fill, keep)`` rule ``passes`` times to every board, many passes per shuffle.

    ``cells`` has the board ``keys``, ``i, j, rows, cols``; ``passes`` may differ per board
    (a column constant per board). Returns the final cells (``keys, i, j, rows, cols``) and,
    with ``track``, per board and pass ``step`` the ``population`` and the ``mismatch`` count
    against the starting cells, which tracked tiles carry along as rows marked ``origin``.
    """
    if 0 in fill:
        raise ValueError("0 in fill would turn every empty position of the board into a cell")
    keys = list(keys)
    passes_col = passes if isinstance(passes, F.Column) else F.lit(passes)
    state = cells.select(*keys, "i", "j", "rows", "cols").withColumn("remaining", passes_col.cast("long"))
    origins = F.array(F.lit(False), F.lit(True)) if track else F.array(F.lit(False))
    state = materialize(state.withColumn("done", F.lit(0).cast("long")).withColumn("origin", F.explode(origins)))
    finished: list[DataFrame] = []
    stats: list[DataFrame] = []
    while True:
        finished.append(state.where((F.col("remaining") <= 0) & ~F.col("origin")).select(*keys, "i", "j", "rows", "cols"))
        state = state.where(F.col("remaining") > 0)
        if state.limit(1).count() == 0:
            break
        out = materialize(_round(state, keys, fill, keep, tile, halo, track))
        if track:
            stats.append(
                out.where(F.col("step").isNotNull())
                .groupBy(*keys, "step")
                .agg(F.sum("population").alias("population"), F.sum("mismatch").alias("mismatch"))
            )
        state = out.where(F.col("step").isNull()).select(*keys, "i", "j", "rows", "cols", "remaining", "done", "origin")
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    tracked = None
    if track:
        tracked = stats[0] if stats else None
        for part in stats[1:]:
            tracked = tracked.unionByName(part)
    return result, tracked
