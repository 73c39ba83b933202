"""Neighbour counts against plain sums, over boards wider than one block of columns."""

from __future__ import annotations

import numpy as np

from gridspark.operators import neighborhood as N


def test_counts_across_blocks_of_columns(spark):
    random = np.random.default_rng(5)
    shapes = {"wide": (5, 190), "one block": (7, 62), "just over": (6, 63), "row": (1, 130), "column": (70, 1)}
    boards = {name: random.random(shape) < 0.4 for name, shape in shapes.items()}
    rows = [(g, int(i) + 1, int(j) + 1, *b.shape) for g, b in boards.items() for i, j in zip(*np.nonzero(b))]
    cells = spark.createDataFrame(rows, "grid_id string, i long, j long, rows long, cols long")
    expected = set()
    for name, board in boards.items():
        height, width = board.shape
        around = np.pad(board.astype(int), 1)
        n = sum(around[a:a + height, b:b + width] for a in range(3) for b in range(3)) - board
        expected |= {(name, int(i) + 1, int(j) + 1, int(n[i, j]), bool(board[i, j])) for i, j in zip(*np.nonzero(n + board))}
    found = [tuple(r) for r in N.neighborhood_stats(cells).select("grid_id", "i", "j", "n", "occupied").collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_a_full_board_needs_few_rows_per_pass(spark):
    """Aggregates hold rows of blocks, so closing a dense mask doesn't grow with its positions."""
    side = 124
    cells = spark.range(side * side).selectExpr(
        "'full' AS grid_id", f"id div {side} + 1 AS i", f"id % {side} + 1 AS j", f"{side}L AS rows", f"{side}L AS cols"
    )
    closed = N.neighborhood_refine(cells, [N.PRESETS["dilate"], N.PRESETS["erode"]])
    assert closed.count() == (side - 2) ** 2
    plan = closed._jdf.queryExecution().optimizedPlan().toString()
    assert "bit_or" in plan and "count_if" not in plan


def test_values_are_added_up_once_across_squares(spark):
    """Only cells are shuffled, and positions at the border of two squares get the values of both."""
    random = np.random.default_rng(8)
    board = random.integers(1, 9, (130, 67)) * (random.random((130, 67)) < 0.3)
    rows = [("made", int(i) + 1, int(j) + 1, int(board[i, j]), *board.shape) for i, j in zip(*np.nonzero(board))]
    stats = N.value_stats(spark.createDataFrame(rows, "grid_id string, i long, j long, v long, rows long, cols long"))
    around = np.pad(board, 1)
    s = sum(around[a:a + 130, b:b + 67] for a in range(3) for b in range(3)) - board
    expected = {(int(i) + 1, int(j) + 1, int(board[i, j]), int(s[i, j])) for i, j in zip(*np.nonzero(s + board))}
    found = [tuple(r) for r in stats.select("i", "j", "own_v", "s").collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert stats._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
