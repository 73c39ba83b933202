"""Window sums and distances against plain sums and minima over every position."""

from __future__ import annotations

import numpy as np
import pytest

from gridspark.operators import distance
from gridspark.operators.distance import distance_to_cells
from gridspark.operators.window_sums import window_scores, window_sums
from gridspark.plans import grid_jobs

CELLS = "grid_id string, i long, j long, v long, rows long, cols long"


def boards(seed: int) -> dict[str, np.ndarray]:
    """Boards made up for the test: full, sparse, one cell in a corner, a single row, a single position."""
    random = np.random.default_rng(seed)
    made = {"full": np.ones((9, 14)), "sparse": random.random((23, 17)) < 0.03, "line": random.random((1, 30)) < 0.2}
    made |= {"corner": np.zeros((20, 21)), "one": np.ones((1, 1)), "mixed": random.random((16, 33)) < 0.4}
    made["corner"][19, 20] = made["sparse"][3, 3] = made["line"][0, 8] = 1
    return {name: board.astype(int) * random.integers(1, 9, board.shape) for name, board in made.items()} | {
        "full": made["full"].astype(int)
    }


def as_cells(spark, made: dict[str, np.ndarray]):
    rows = [(g, int(i) + 1, int(j) + 1, int(b[i, j]), *b.shape) for g, b in made.items() for i, j in zip(*np.nonzero(b))]
    return spark.createDataFrame(rows, CELLS)


def nearest(board: np.ndarray) -> np.ndarray:
    """The least squared distance at each position, row by row over all cells."""
    a, b = np.nonzero(board)
    j = np.arange(board.shape[1])[:, None]
    return np.stack([((i - a) ** 2 + (j - b) ** 2).min(axis=1) for i in range(board.shape[0])])


@pytest.mark.parametrize("radius", [0, 2, 7, 1000])
def test_window_sums_over_tiles(spark, radius):
    made = boards(radius)
    got = {(r.grid_id, r.i, r.j): (r.w, r.s) for r in window_sums(as_cells(spark, made), radius, tile=5).collect()}
    expected = {}
    for grid, board in made.items():
        for i, j in zip(*np.nonzero(board)):
            part = board[max(0, i - radius) : i + radius + 1, max(0, j - radius) : j + radius + 1]
            expected[grid, i + 1, j + 1] = part.size, part.sum()
    assert got == expected


def test_scores_are_null_where_nothing_can_stand_out(spark):
    scores = {(r.grid_id, r.z is None) for r in window_scores(as_cells(spark, boards(1)), 3).collect()}
    assert scores == {("full", True), ("one", True), ("sparse", False), ("line", False), ("corner", False), ("mixed", False)}


@pytest.mark.parametrize("positions", [1, 60, 1 << 19])
def test_distances_over_blocks(spark, positions):
    made = boards(positions)
    got = {(r.grid_id, r.i, r.j): r.dist2 for r in distance_to_cells(as_cells(spark, made), 4, positions).collect()}
    assert got == {(g, i + 1, j + 1): d for g, b in made.items() for (i, j), d in np.ndenumerate(nearest(b))}


def test_distance_job_over_all_grids(spark, odd_dir):
    cells = grid_jobs.load_cells(spark, odd_dir).collect()
    made = {c.grid_id: np.zeros((c.rows, c.cols), dtype=int) for c in cells}
    for c in cells:
        made[c.grid_id][c.i - 1, c.j - 1] = 1
    found = {grid: np.full(board.shape, -1) for grid, board in made.items()}
    rows = grid_jobs.distance_to_mask(spark, odd_dir).toPandas()
    assert len(rows) == sum(board.size for board in made.values())
    for grid, part in rows.groupby("grid_id"):
        found[grid][part.i - 1, part.j - 1] = part.dist2
    assert all(np.array_equal(found[grid], nearest(board)) for grid, board in made.items())


def test_few_columns_need_the_search_for_far_cells(monkeypatch):
    """Only columns with positions out of reach are searched, and all distances are exact."""
    rows, columns, searched = 400, np.arange(1, 301), []
    board = np.zeros((rows, 300), dtype=bool)
    board[::90, 40:] = True
    board[0, 0] = True
    i, j = np.nonzero(board)
    sources, at = np.unique(i + 1, return_inverse=True)
    squares = distance._in_row(at, j + 1, columns, 300) ** 2
    search = distance._down_columns
    monkeypatch.setattr(distance, "_down_columns", lambda s, q, r: searched.append(q.shape[1]) or search(s, q, r))
    every = (np.arange(1, rows + 1)[:, None, None] - sources[None, :, None]) ** 2 + squares[None]
    assert (distance._nearest(sources, squares, rows) == every.min(axis=1)).all()
    assert sum(searched) == 0
    far = distance._in_row(np.array([0]), np.array([150]), columns, 300) ** 2
    assert (distance._nearest(np.array([1]), far, rows) == (np.arange(rows) ** 2)[:, None] + far).all()
    assert sum(searched) == 300
