"""Sums over wide square windows, at a cost that doesn't depend on their width.

A window's sum follows from four running sums, each over all positions up to one of its corners.
Running sums are computed tile by tile. What lies outside a tile reaches it as a border of carried
sums, stored like cells: first along rows, then along columns, which takes the corner along.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.session import materialize

TILE = 512


def _carried(cells: DataFrame, tile: str, place: str, across: list[str], last: Column) -> DataFrame:
    """``cells`` and, at place 0 of each later tile up to ``last``, what came before it along one axis."""
    line = Window.partitionBy("grid_id", *across).orderBy(tile)
    sums = cells.groupBy("grid_id", *across, tile).agg(
        F.sum("v").alias("own"), F.max("rows").alias("rows"), F.max("cols").alias("cols")
    )
    so_far = sums.select(
        "*",
        F.sum("own").over(line.rowsBetween(Window.unboundedPreceding, 0)).alias("v"),
        F.coalesce(F.lead(tile).over(line), last).alias("until"),
    ).where(F.col("until") > F.col(tile))
    later = so_far.withColumn(tile, F.explode(F.sequence(F.col(tile) + 1, "until"))).withColumn(place, F.lit(0).cast("long"))
    return cells.unionByName(later.select(*cells.columns))


def _running_sums(tile: int):
    """Arrow function for one tile: the running sum at each asked place."""

    def sums(rows: pa.Table) -> pa.Table:
        a, b, v = (rows.column(c).to_numpy() for c in ("a", "b", "v"))
        asked = rows.column("asked").to_numpy()
        table = np.zeros((int(a.max()) + 1, int(b.max()) + 1), dtype=np.int64)
        np.add.at(table, (a, b), v)
        table = table.cumsum(axis=0).cumsum(axis=1)
        a, b = a[asked], b[asked]
        corner = rows.select(["grid_id", "ti", "tj"]).filter(pa.array(asked))
        x, y = (corner.column(t).to_numpy() * tile + at for t, at in (("ti", a), ("tj", b)))
        return pa.table({"grid_id": corner.column("grid_id"), "x": x, "y": y, "upto": table[a, b]})

    return sums


def window_sums(cells: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Sum ``v`` over the positions at most ``radius`` rows and columns away from each cell.

    ``cells`` has ``grid_id, i, j, v, rows, cols``, one row per position and all inside the extent.
    Adds ``w``, the number of positions of the extent in the window, and ``s``, their sum.

    Carried sums take at most one row per tile for each row and column with cells. A tile's task
    holds at most ``tile * tile`` positions, since corners that many windows share are asked once.
    """
    if radius < 0:
        raise ValueError("radius must be 0 or more")
    cells = materialize(cells)
    tile_of = lambda c: F.floor((F.col(c) - 1) / tile).cast("long")
    place_of = lambda c: F.pmod(F.col(c) - 1, F.lit(tile)).cast("long") + 1
    placed = cells.select(
        "grid_id", "rows", "cols", tile_of("i").alias("ti"), tile_of("j").alias("tj"), place_of("i").alias("a"), place_of("j").alias("b"),
        F.col("v").cast("long").alias("v"),
    )
    along_rows = _carried(placed, "tj", "b", ["ti", "a"], tile_of("cols"))
    known = _carried(along_rows, "ti", "a", ["tj", "b"], tile_of("rows"))

    top, left = (F.greatest(F.col(c) - radius, F.lit(1)) - 1 for c in "ij")
    bottom, right = (F.least(F.col(c) + radius, F.col(most)) for c, most in (("i", "rows"), ("j", "cols")))
    corner = lambda x, y, sign: F.struct(x.cast("long").alias("x"), y.cast("long").alias("y"), F.lit(sign).alias("sign"))
    corners = cells.select(
        "grid_id", "i", "j",
        F.inline(F.array(corner(bottom, right, 1), corner(top, right, -1), corner(bottom, left, -1), corner(top, left, 1))),
    ).where("x > 0 AND y > 0")
    asked = corners.select("grid_id", "x", "y").distinct().select(
        "grid_id", tile_of("x").alias("ti"), tile_of("y").alias("tj"), place_of("x").alias("a"), place_of("y").alias("b"),
        F.lit(0).cast("long").alias("v"), F.lit(True).alias("asked"),
    )
    both = known.select("grid_id", "ti", "tj", "a", "b", "v", F.lit(False).alias("asked")).unionByName(asked)
    kind = cells.schema["grid_id"].dataType.simpleString()
    upto = both.groupBy("grid_id", "ti", "tj").applyInArrow(
        _running_sums(tile), f"grid_id {kind}, x bigint, y bigint, upto bigint"
    )
    sums = corners.join(upto, ["grid_id", "x", "y"]).groupBy("grid_id", "i", "j").agg(F.sum(F.col("sign") * F.col("upto")).alias("s"))
    return cells.withColumn("w", ((bottom - top) * (right - left)).cast("long")).join(sums, ["grid_id", "i", "j"])


def window_scores(cells: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """``window_sums`` with ``z``: how far each sum exceeds what the grid's average gives, in standard deviations.

    The deviation is that of a sum over ``w`` positions drawn without replacement from the whole
    extent. ``z`` is null where a window covers the extent, or all its positions have one value.
    """
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    totals = cells.groupBy("grid_id").agg(
        F.sum("v").alias("t"), F.sum(F.col("v") * F.col("v")).alias("q"), F.max(F.col("rows") * F.col("cols")).alias("n")
    )
    above = (exact("n") * exact("s") - exact("w") * exact("t")).cast("double")
    spread = (exact("n") * exact("q") - exact("t") * exact("t")).cast("double")
    n, w = F.col("n").cast("double"), F.col("w").cast("double")
    z = F.when((F.col("w") < F.col("n")) & (spread > 0), above / F.sqrt(spread * w * (n - w) / (n - 1)))
    return window_sums(cells, radius, tile).join(totals, "grid_id").withColumn("z", z).drop("t", "q", "n")
