"""Jobs over cells read and shuffle large tables by more tasks, not by larger ones, with the same results."""

from __future__ import annotations

import numpy as np
import pytest

from gridspark import session
from gridspark.plans import grid_jobs
from gridspark.session import FIRST_PARTITIONS_CONF, MERGED_SIZE_CONF, SCAN_TASKS_CONF
from gridspark.sources.tables import SCHEMAS, table_path

SIDE, RECORDS = 12, 200
BOARD = np.zeros((SIDE, SIDE), dtype=bool)
BOARD.flat[np.random.default_rng(3).integers(0, SIDE * SIDE, 40)] = True
BOARD[:3, :3] = True
N = sum(np.pad(BOARD.astype(int), 1)[a:a + SIDE, b:b + SIDE] for a in range(3) for b in range(3)) - BOARD
B3S23 = (N == 3) | (BOARD & (N == 2))


def _positions(mask, *values):
    """Rows ``grid_id, i, j`` of the positions in ``mask``, with their ``values``."""
    return {("made", int(i) + 1, int(j) + 1, *(v[i, j].item() for v in values)) for i, j in zip(*np.nonzero(mask))}


# What each job returns for the board.
EXPECTED = {
    "neighborhood_filter_majority": _positions(np.where(BOARD, N >= 4, N >= 5)),
    "mask_cleanup_by_rule": _positions(np.where(BOARD, N >= 4, N >= 5)),
    "buffer_ring": _positions(~BOARD & (N > 0), N),
    "mask_edge_cells": _positions(BOARD & (N < 8), N),
    "neighborhood_filter_b3s23": _positions(B3S23),
    "neighborhood_filter_despeckle": _positions(BOARD & (N > 0)),
    "neighborhood_filter_dilate": _positions(BOARD | (N > 0)),
    "neighborhood_filter_erode": _positions(BOARD & (N == 8)),
    "generation_changes": _positions(B3S23 != BOARD, np.where(BOARD, "death", "birth")),
    "neighbor_count": _positions(N > 0, N),
}


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Tables made up for these tests: one grid, its records in many small files."""
    root = str(tmp_path_factory.mktemp("made-up"))
    cells = [(int(i) + 1, int(j) + 1) for i, j in zip(*np.nonzero(BOARD))]
    records = [(n, "made", *cells[n % len(cells)], None, None, None, "made up") for n in range(RECORDS)]
    spark.createDataFrame(records, SCHEMAS["cell_records"]).repartition(40).write.parquet(table_path(root, "cell_records"))
    grids = [("made", None, SIDE, SIDE, "Majority", None, None)]
    spark.createDataFrame(grids, SCHEMAS["grids"]).write.parquet(table_path(root, "grids"))
    presets = [("majority", [5, 6, 7, 8], [4, 5, 6, 7, 8], None)]
    spark.createDataFrame(presets, SCHEMAS["rule_presets"]).write.parquet(table_path(root, "rule_presets"))
    return root


@pytest.mark.parametrize("job", EXPECTED)
def test_more_records_are_read_and_shuffled_by_more_tasks(spark, made_up, monkeypatch, job):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    context = spark.sparkContext
    context.setJobGroup(f"task sizes of {job}", job)
    try:
        found = [tuple(r) for r in getattr(grid_jobs, job)(spark, made_up).collect()]
        assert session.shuffle_tasks(spark) == RECORDS // 10
    finally:
        for name in (FIRST_PARTITIONS_CONF, MERGED_SIZE_CONF):
            spark.conf.unset(name)
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(found) == len(EXPECTED[job]) and set(found) == EXPECTED[job]
    status = context.statusTracker()
    stages = [s for j in status.getJobIdsForGroup(f"task sizes of {job}") for s in status.getJobInfo(j).stageIds]
    assert max(status.getStageInfo(s).numTasks for s in stages if status.getStageInfo(s)) == RECORDS // 10
