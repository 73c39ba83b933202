"""Connected components of an edge table, without per-node lists.

The alternating *large-star* / *small-star* edge rewrites of Kiveris, Lattanzi, Mirrokni,
Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond" (SoCC 2014).
Each rewrite keeps the connectivity of the edge set and moves every node closer to the
smallest node of its component; after O(log^2 n) rounds every component is a star around
its smallest node.

Every round is a pair of aggregates and joins on the node key: a centre that collects many
leaves only makes one join key hot, which adaptive execution splits. Each round's edges are
written once below the checkpoint folder, which cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.session import materialize


def _large_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    both = edges.unionByName(edges.select(*keys, F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy(*keys, "u").agg(F.min("v").alias("m"))
    low = low.select(*keys, "u", F.least("u", "m").alias("m"))
    moved = both.where(F.col("v") > F.col("u")).join(low, [*keys, "u"])
    return moved.select(*keys, F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    down = edges.select(*keys, F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = down.groupBy(*keys, "u").agg(F.min("v").alias("m"))
    leaves = down.join(low, [*keys, "u"]).select(*keys, F.col("v").alias("u"), F.col("m").alias("v"))
    centre = low.select(*keys, "u", F.col("m").alias("v"))
    return leaves.unionByName(centre).where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame, keys: list[str]) -> bool:
    """True when each child has one parent and no parent is itself a child (one job)."""
    child = edges.select(*keys, F.col("u").alias("node"), F.lit(1).alias("child"), F.lit(0).alias("parent"))
    parent = edges.select(*keys, F.col("v").alias("node"), F.lit(0).alias("child"), F.lit(1).alias("parent"))
    per_node = child.unionByName(parent).groupBy(*keys, "node").agg(
        F.sum("child").alias("c"), F.max("parent").alias("p")
    )
    broken = per_node.where((F.col("c") > 1) | ((F.col("c") >= 1) & (F.col("p") == 1)))
    return broken.limit(1).count() == 0


def component_stars(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Star edges ``(keys, u, v)``: every non-smallest node ``u`` with its component's minimum ``v``.

    ``edges`` holds undirected edges ``(keys, u, v)`` with ``u`` and ``v`` of one orderable
    type, never null; ``keys`` name columns within which components are separate. Runs
    until the edges are a star forest, however many rounds that takes.
    """
    keys = list(keys)
    edges = materialize(edges.where(F.col("u") != F.col("v")))
    while not _is_star_forest(edges, keys):
        edges = materialize(_small_star(_large_star(edges, keys), keys))
    # A forest of stars may still point at a larger centre.
    low = edges.groupBy(*keys, "v").agg(F.min("u").alias("m"))
    turned = edges.join(low, [*keys, "v"]).select(*keys, "u", "v", F.least("v", "m").alias("m"))
    leaves = turned.select(*keys, "u", F.col("m").alias("v"))
    centres = turned.select(*keys, F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    return leaves.unionByName(centres).where(F.col("u") != F.col("v"))
