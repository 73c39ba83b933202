"""Shapes of regions, and what becomes of regions from one state of a mask to the next.

Both work on labelled cells (``grid_id, i, j, region_i, region_j``, from
:func:`gridspark.operators.regions.region_labels`) and only ever add up cells, so a region may be
as large as a whole grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.session import materialize

REGION = ["grid_id", "region_i", "region_j"]


def region_boxes(labelled: DataFrame) -> DataFrame:
    """Each region's number of cells and bounding box."""
    return labelled.groupBy(*REGION).agg(
        F.count(F.lit(1)).alias("cells"),
        F.min("i").alias("min_i"), F.max("i").alias("max_i"), F.min("j").alias("min_j"), F.max("j").alias("max_j"),
    )


def _position_sums(down: Column, right: Column) -> Column:
    """Sums of hashes over a region's positions, 128 bits in parts that can't overflow."""
    halves = []
    for seed in (1, 2):
        value = F.xxhash64(F.lit(seed), down, right)
        halves += [F.sum(value.bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftrightunsigned(value, 32))]
    return F.struct(*(half.alias(f"s{n}") for n, half in enumerate(halves)))


def region_shapes(labelled: DataFrame) -> DataFrame:
    """Each region's ``cells``, ``short_side``, ``long_side`` and ``shape``.

    Regions have equal shapes when a shift, quarter turns and mirroring carry one onto the other.
    A region can lie in eight ways in its bounding box. Each way has a sum of position hashes,
    and the smallest of the eight stands for the shape.
    """
    boxes = region_boxes(labelled)
    placed = labelled.select(*REGION, "i", "j").join(boxes, REGION)
    up, down = F.col("i") - F.col("min_i"), F.col("max_i") - F.col("i")
    left, right = F.col("j") - F.col("min_j"), F.col("max_j") - F.col("j")
    ways = [way for a in (up, down) for b in (left, right) for way in ((a, b), (b, a))]
    sums = placed.groupBy(*REGION, "cells", "min_i", "max_i", "min_j", "max_j").agg(
        *(_position_sums(*way).alias(f"way{n}") for n, way in enumerate(ways))
    )
    height, width = F.col("max_i") - F.col("min_i") + 1, F.col("max_j") - F.col("min_j") + 1
    return sums.select(
        *REGION, "cells", F.least(height, width).alias("short_side"), F.greatest(height, width).alias("long_side"),
        F.least(*(f"way{n}" for n in range(len(ways)))).alias("shape"),
    )


def shape_census(labelled: DataFrame) -> DataFrame:
    """One row per shape: an example region, its size, and the number of ``regions`` and ``grids`` that have it.

    The example is the first by ``grid_id, region_i, region_j``. Counts are combined per grid
    first, so a very common shape, such as a single cell, doesn't fill one task.
    """
    shape = ["cells", "short_side", "long_side", "shape"]
    in_grid = region_shapes(labelled).groupBy(*shape, "grid_id").agg(
        F.count(F.lit(1)).alias("regions"), F.min(F.struct("region_i", "region_j")).alias("first")
    )
    found = in_grid.groupBy(*shape).agg(
        F.sum("regions").alias("regions"), F.count(F.lit(1)).alias("grids"), F.min(F.struct("grid_id", "first")).alias("example")
    )
    return found.select(
        "example.grid_id", "example.first.region_i", "example.first.region_j", "cells", "short_side", "long_side", "regions", "grids"
    )


def region_changes(labelled: DataFrame, last: int) -> DataFrame:
    """How the regions of successive states follow from each other.

    ``labelled`` also has ``pass``, the number of the state, from 0 to ``last``. Returns for each
    region ``cells``, the number of regions of the state before that share a position with it
    (``parents``, null in the first state), and of the state after (``children``, null in the last).

    A position has at most one cell in each state, so looking back from a cell costs one shuffle
    by position, and only regions that overlap give a link. Links are counted from both ends, so they
    are written once.
    """
    region = ["grid_id", "pass", "region_i", "region_j"]
    at = Window.partitionBy("grid_id", "i", "j").orderBy("pass")
    before = F.lag(F.struct("pass", "region_i", "region_j")).over(at)
    links = labelled.withColumn("before", before).where(F.col("before.pass") == F.col("pass") - 1).select(*region, "before").distinct()
    links = materialize(links)
    parents = links.groupBy(*region).agg(F.count(F.lit(1)).alias("parents"))
    children = links.select("grid_id", "before.*").groupBy(*region).agg(F.count(F.lit(1)).alias("children"))
    sizes = labelled.groupBy(*region).agg(F.count(F.lit(1)).alias("cells"))
    known = lambda name, missing: F.when(F.col("pass") != missing, F.coalesce(name, F.lit(0))).alias(name)
    return sizes.join(parents, region, "left").join(children, region, "left").select(
        "grid_id", "pass", "region_i", "region_j", "cells", known("parents", 0), known("children", last)
    )
