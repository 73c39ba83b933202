"""Empty areas enclosed by a mask, found without listing empty positions.

The gaps between the cells of a row are the units: there are at most as many as cells. Gaps of
neighbouring rows that share a column belong together. An area is a hole unless one of its gaps
reaches the border of the extent, or a row without any cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.operators.components import component_stars
from gridspark.session import materialize


def _outside() -> Column:
    """What stands for all open gaps of a grid, and lies before any position."""
    return F.struct(F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j"))


def row_gaps(cells: DataFrame) -> DataFrame:
    """The runs of empty positions in every row that has cells: ``grid_id, i, j, end, gap``.

    ``gap`` names a run by its first position. Runs that reach the first or last row or column of
    the extent are open, and share one name.
    """
    row = Window.partitionBy("grid_id", "i").orderBy("j")
    beside = cells.withColumns({"last": F.lag("j").over(row), "after": F.lead("j").over(row)})
    run = lambda start, end: F.struct(start.alias("j"), end.alias("end"))
    behind = run(F.col("j") + 1, F.coalesce(F.col("after") - 1, F.col("cols")))
    before = F.when(F.col("last").isNull(), run(F.lit(1).cast("long"), F.col("j") - 1))
    found = beside.select("grid_id", "i", "rows", "cols", F.inline(F.array_compact(F.array(before, behind)))).where("j <= end")
    at_border = (F.col("i") == 1) | (F.col("i") == F.col("rows")) | (F.col("j") == 1) | (F.col("end") == F.col("cols"))
    return found.select("grid_id", "i", "j", "end", F.when(at_border, _outside()).otherwise(F.struct("i", "j")).alias("gap"))


def _touching(gaps: DataFrame, cells: DataFrame) -> DataFrame:
    """Pairs ``u, v`` of gaps that share a column in neighbouring rows.

    One of the two begins within the other, so each gap asks either neighbouring row for the gap
    around its first column. A row without any cell is outside.
    """
    asks = gaps.select("grid_id", "j", F.col("gap").alias("u"), F.explode(F.array(F.col("i") - 1, F.col("i") + 1)).alias("i"))
    nothing = cells.select("grid_id", "i").distinct().withColumns({"j": F.lit(0).cast("long"), "end": F.lit(0).cast("long"), "gap": _outside()})
    told = nothing.unionByName(gaps).select("grid_id", "i", "j", F.struct("end", "gap").alias("told"))
    both = told.unionByName(asks, allowMissingColumns=True)
    # At the same column a gap comes before who asks.
    row = Window.partitionBy("grid_id", "i").orderBy("j", F.col("u").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("last", F.last("told", ignorenulls=True).over(row)).where("u IS NOT NULL AND (last IS NULL OR last.end >= j)")
    v = F.coalesce("last.gap", _outside())
    return found.select("grid_id", F.least("u", v).alias("u"), F.greatest("u", v).alias("v")).where("u != v").distinct()


def enclosed_holes(cells: DataFrame, labelled: DataFrame) -> DataFrame:
    """Every enclosed area with its size, bounding box, and the region around it.

    ``cells`` has ``grid_id, i, j, rows, cols``, and ``labelled`` the same cells with their regions.
    Empty positions belong together when they share a side. ``hole_i, hole_j`` is the first of them;
    the cell above it belongs to the region around the hole.
    """
    gaps = materialize(row_gaps(cells))
    areas = component_stars(_touching(gaps, cells), ["grid_id"]).select("grid_id", F.col("u").alias("gap"), F.col("v").alias("area"))
    holes = (
        gaps.where("gap.i > 0").join(areas, ["grid_id", "gap"], "left")
        .groupBy("grid_id", F.coalesce("area", "gap").alias("hole"))
        .agg(
            F.sum(F.col("end") - F.col("j") + 1).alias("positions"),
            F.min("i").alias("min_i"), F.max("i").alias("max_i"), F.min("j").alias("min_j"), F.max("end").alias("max_j"),
        )
        .where("hole.i > 0")
    )
    above = labelled.select("grid_id", (F.col("i") + 1).alias("hole_i"), F.col("j").alias("hole_j"), "region_i", "region_j")
    named = holes.withColumns({"hole_i": F.col("hole.i"), "hole_j": F.col("hole.j")})
    return named.join(above, ["grid_id", "hole_i", "hole_j"]).select(
        "grid_id", "hole_i", "hole_j", "region_i", "region_j", "positions", "min_i", "max_i", "min_j", "max_j"
    )
