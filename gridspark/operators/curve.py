"""Cells stored along a space-filling curve, so that a rectangle is a few ranges of one column.

The key interleaves the bits of row and column (the Z-order curve). Neighbouring cells mostly get
neighbouring keys, so a table sorted by key holds any rectangle in few places, and the smallest
and largest keys of each file, row group and page tell a reader which places to skip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.session import shuffle_tasks

_BITS = 31
# Masks that spread 31 bits over every second place of 62, in five steps.
_SPREAD = [(16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)]


def _spread(x: Column) -> Column:
    x = F.greatest(F.lit(0), F.least(x, F.lit((1 << _BITS) - 1))).cast("long")
    for shift, mask in _SPREAD:
        x = x.bitwiseOR(F.shiftleft(x, shift)).bitwiseAND(F.lit(mask))
    return x


def curve_key(i: Column, j: Column) -> Column:
    """The place of a position on the curve. Coordinates beyond 31 bits share the last place."""
    return F.shiftleft(_spread(i), 1).bitwiseOR(_spread(j))


def curve_ranges(min_i: int, max_i: int, min_j: int, max_j: int, limit: int = 16) -> list[tuple[int, int]]:
    """At most ``limit`` key ranges that hold every position of a rectangle, and few others.

    Squares of the curve are split while there is room, those with most positions outside first.
    """
    top = (1 << _BITS) - 1
    low, high = [min(max(x, 0), top) for x in (min_i, min_j)], [min(max(x, 0), top) for x in (max_i, max_j)]
    if min_i > max_i or min_j > max_j:
        return []

    def inside(square: tuple[int, int, int, int]) -> int:
        _, size, *corner = square
        sides = [min(c + size - 1, h) - max(c, l) + 1 for c, l, h in zip(corner, low, high)]
        return max(0, sides[0]) * max(0, sides[1])

    def merged(squares: list) -> list[tuple[int, int]]:
        ranges: list[tuple[int, int]] = []
        for first, size, *_ in sorted(squares):
            last = first + size * size - 1
            if ranges and ranges[-1][1] + 1 == first:
                first = ranges.pop()[0]
            ranges.append((first, last))
        return ranges

    squares = [(0, 1 << _BITS, 0, 0)]
    while True:
        square = max(squares, key=lambda s: s[1] ** 2 - inside(s))
        first, size, i, j = square
        if size * size == inside(square):
            return merged(squares)
        half = size // 2
        parts = [(first + n * half * half, half, i + (n >> 1) * half, j + (n & 1) * half) for n in range(4)]
        split = [s for s in squares if s != square] + [p for p in parts if inside(p)]
        if len(merged(split)) > limit or len(split) > 8 * limit:
            return merged(squares)
        squares = split


def write_along_curve(cells: DataFrame, path: str) -> None:
    """Store cells of all grids by grid and place on the curve; a hot grid is spread over many files."""
    tasks = shuffle_tasks(cells.sparkSession)
    keyed = cells.withColumn("place", curve_key(F.col("i"), F.col("j")))
    keyed.repartitionByRange(tasks, "grid_id", "place").sortWithinPartitions("grid_id", "place").write.parquet(path)


def read_window(store: DataFrame, grid_id: str, min_i: int, max_i: int, min_j: int, max_j: int) -> DataFrame:
    """The cells of one grid within a rectangle, borders included, from a table that :func:`write_along_curve` wrote."""
    near = F.lit(False)
    for first, last in curve_ranges(min_i, max_i, min_j, max_j):
        near = near | F.col("place").between(first, last)
    window = F.col("i").between(min_i, max_i) & F.col("j").between(min_j, max_j)
    return store.where((F.col("grid_id") == grid_id) & near & window).drop("place")
