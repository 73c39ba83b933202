"""Exact distance of every position of a grid to its nearest cell.

The squared distance splits into rows and columns: first the nearest cell within each row, then,
down each column, the best of all rows. Blocks of whole columns are computed on their own. Of a
row, a block needs only its cells inside and the nearest one on either side, so cells are sent and
never the dense distances.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_POSITIONS = 1 << 19

# Squares up to this distance can be added in 16 bits.
REACH = 127


def _in_row(at: np.ndarray, j: np.ndarray, columns: np.ndarray, cols: int) -> np.ndarray:
    """For each row with cells and each column, the distance to the row's nearest cell."""
    shape = (int(at.max()) + 1, len(columns))
    before, after = np.full(shape, -2 * cols), np.full(shape, 3 * cols)
    left, right = j <= columns[-1], j >= columns[0]
    np.maximum.at(before, (at[left], np.maximum(j[left] - columns[0], 0)), j[left])
    np.minimum.at(after, (at[right], np.minimum(j[right] - columns[0], len(columns) - 1)), j[right])
    before = np.maximum.accumulate(before, axis=1)
    after = np.minimum.accumulate(after[:, ::-1], axis=1)[:, ::-1]
    return np.minimum(columns - before, after - columns)


def _down_columns(sources: np.ndarray, squares: np.ndarray, rows: int) -> np.ndarray:
    """For rows 1 to ``rows`` of each column, the least ``(row - source)**2 + square`` over all source rows.

    The best source never moves up as the row moves down. So the rows halfway between solved ones
    only try the sources between those of their neighbours, which takes few tries in all.
    """
    width = squares.shape[1]
    best = np.zeros((rows + 1, width), dtype=np.int64)
    least = np.empty((rows + 1, width), dtype=np.int64)
    step = 1 << rows.bit_length()
    while step > 1:
        step //= 2
        row = np.arange(step, rows + 1, 2 * step)
        low = best[row - step]
        high = np.full_like(low, len(sources) - 1)
        bounded = row + step <= rows
        high[bounded] = best[row[bounded] + step]
        tries = (high - low + 1).ravel()
        first = np.cumsum(tries) - tries
        asker = np.repeat(np.arange(len(tries)), tries)
        source = np.arange(len(asker)) - first[asker] + low.ravel()[asker]
        cost = (row[asker // width] - sources[source]) ** 2 + squares[source, asker % width]
        lowest = np.minimum.reduceat(cost, first)
        hit = np.flatnonzero(cost == lowest[asker])[::-1]
        chosen = np.empty(len(tries), dtype=np.int64)
        chosen[asker[hit]] = source[hit]
        best[row], least[row] = chosen.reshape(low.shape), lowest.reshape(low.shape)
    return least[1:]


def _within_reach(sources: np.ndarray, squares: np.ndarray, rows: int) -> np.ndarray:
    """Like ``_down_columns``, but exact only up to ``REACH**2``; what is farther gets ``REACH**2 + 1``.

    Tries the rows at distance 1, 2 and so on for all positions at once, until none can come nearer.
    """
    beyond = REACH**2 + 1
    own = np.full((rows, squares.shape[1]), beyond, dtype=np.int16)
    own[sources - 1] = np.minimum(squares, beyond)
    least = own.copy()
    for away in range(1, min(REACH, rows - 1) + 1):
        square = np.int16(away * away)
        if square >= least.max():
            break
        np.minimum(least[away:], own[:-away] + square, out=least[away:])
        np.minimum(least[:-away], own[away:] + square, out=least[:-away])
    return least


def _nearest(sources: np.ndarray, squares: np.ndarray, rows: int) -> np.ndarray:
    """The result of ``_down_columns``, which only works on columns with far positions."""
    width = squares.shape[1]
    least = np.empty((rows, width), dtype=np.int64)
    some = max(1, (1 << 16) // rows)
    for at in range(0, width, some):
        least[:, at:at + some] = _within_reach(sources, squares[:, at:at + some], rows)
    far = np.flatnonzero(least.max(axis=0) > REACH**2)
    if len(far):
        least[:, far] = _down_columns(sources, squares[:, far], rows)
    return least


def _block_distances(cells: pa.Table) -> pa.Table:
    """Arrow function for one block of columns: for each row, the squared distances from column ``first`` on."""
    rows, cols, width, block = (cells.column(c)[0].as_py() for c in ("rows", "cols", "width", "block"))
    columns = np.arange(block * width + 1, min(block * width + width, cols) + 1)
    sources, at = np.unique(cells.column("i").to_numpy(), return_inverse=True)
    found = _nearest(sources, _in_row(at, cells.column("j").to_numpy(), columns, cols) ** 2, rows)
    each_row = pa.array(np.arange(rows + 1) * len(columns), pa.int32())
    return pa.table(
        {
            "grid_id": pa.repeat(cells.column("grid_id")[0], rows),
            "i": np.arange(1, rows + 1),
            "first": np.full(rows, columns[0]),
            "dist2": pa.ListArray.from_arrays(each_row, found.ravel()),
        }
    )


def distance_to_cells(cells: DataFrame, partitions: int, positions: int = BLOCK_POSITIONS) -> DataFrame:
    """The squared straight-line distance from every position of each grid to its nearest cell.

    ``cells`` has ``grid_id, i, j, rows, cols``, one row per position and all inside the extent.
    Returns ``grid_id, i, j, dist2`` for the whole extent of each grid in ``cells``. A task holds
    one block of at most ``positions`` positions, or one column where that is longer.
    """
    row = Window.partitionBy("grid_id", "i").orderBy("j")
    block_of = lambda c: F.floor((c - 1) / F.col("width")).cast("long")
    near: Column = F.sequence(
        block_of(F.coalesce(F.lag("j").over(row), F.lit(1))), block_of(F.coalesce(F.lead("j").over(row), F.col("cols")))
    )
    sized = cells.withColumn("width", F.greatest(F.lit(1), F.floor(F.lit(positions) / F.col("rows"))).cast("long"))
    sent = sized.select("grid_id", "i", "j", "rows", "cols", "width", near.alias("near"))
    blocks = sent.withColumn("block", F.explode("near")).drop("near").repartition(partitions, "grid_id", "block")
    kind = cells.schema["grid_id"].dataType.simpleString()
    found = blocks.groupBy("grid_id", "block").applyInArrow(
        _block_distances, f"grid_id {kind}, i bigint, first bigint, dist2 array<bigint>"
    )
    return found.select("grid_id", "i", "first", F.posexplode("dist2").alias("at", "dist2")).select(
        "grid_id", "i", (F.col("first") + F.col("at")).alias("j"), "dist2"
    )
