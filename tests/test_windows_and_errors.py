"""Rectangles fetched from stored cells, and runs going at errors."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gridspark.operators.curve import curve_key, curve_ranges, read_window, write_along_curve
from gridspark.operators.ordered import intervals_at
from gridspark.plans import grid_jobs, run_jobs
from gridspark.plans.sql import sql_by_query
from tests.compare import diff, duckdb_over
from tests.test_hand_made import TABLES, at, write_tables


def key(i: int, j: int) -> int:
    return sum((i >> n & 1) << 2 * n + 1 | (j >> n & 1) << 2 * n for n in range(31))


@pytest.mark.parametrize("window", [(513, 1024, 513, 1024), (1, 1, 1, 1), (5, 90, 7, 8), (-4, 3, 0, 60), (60, 63, 1, 2**40), (2, 1, 1, 9)])
def test_ranges_hold_the_whole_rectangle(window):
    low_i, high_i, low_j, high_j = window
    ranges = curve_ranges(*window)
    assert len(ranges) <= 16 and all(a <= b for a, b in ranges)
    for i in range(max(low_i, 0), min(high_i, 1100) + 1, 7):
        for j in range(max(low_j, 0), min(high_j, 1100) + 1, 5):
            assert any(a <= key(i, j) <= b for a, b in ranges)
    assert curve_ranges(512, 1023, 512, 1023) == [(key(512, 512), key(1023, 1023))]


def test_windows_split_a_grid_and_only_read_their_ranges(spark, tmp_path):
    positions = [("g", i, j) for i in range(1, 130, 2) for j in range(1, 130, 3)] + [("G", 5, 5), ("g", 2**40, 7), ("g", 3, 2**33)]
    cells = spark.createDataFrame(positions, "grid_id string, i long, j long")
    assert {r[0]: r[1] for r in cells.where("i < 9 AND j < 9").select(F.struct("i", "j"), curve_key(F.col("i"), F.col("j"))).collect()} == {
        (i, j): key(i, j) for _, i, j in positions if i < 9 and j < 9
    }
    write_along_curve(cells, str(tmp_path / "cells"))
    store = spark.read.parquet(str(tmp_path / "cells"))
    parts = [read_window(store, "g", *rows, *cols) for rows in ((1, 64), (65, 2**50)) for cols in ((-9, 40), (41, 2**60))]
    assert sorted(tuple(r) for part in parts for r in part.collect()) == sorted(p for p in positions if p[0] == "g")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    one_range = read_window(store, "g", 32, 63, 32, 63)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert f"GreaterThanOrEqual(place,{key(32, 32)})" in one_range.split("PushedFilters")[1]
    assert read_window(store, "g", 9, 1, 1, 9).count() == read_window(store, "none", 1, 9, 1, 9).count() == 0


def test_window_of_the_hot_grid(spark, small_dir):
    want = f"SELECT * FROM ({sql_by_query()['cell_ingest']}) WHERE grid_id = 'grd-hot-main' AND i BETWEEN 513 AND 1024 AND j BETWEEN 513 AND 1024"
    want = duckdb_over(small_dir).execute(want).fetchall()
    assert want and diff(grid_jobs.cells_in_window(spark, small_dir).collect(), want) is None


def test_intervals_of_all_lengths(spark):
    rng = random.Random(2)
    spans = [(n, s := rng.randrange(-(10**6), 10**6), s + rng.choice([0, 1, 2, 4, 5, 100, 10**4, 10**6, 2**40])) for n in range(400)]
    points = [(n, rng.choice([rng.randrange(-(10**6), 10**6), *spans[n][1:]])) for n in range(300)]
    got = intervals_at(spark.createDataFrame(spans, "id long, start long, end long"), spark.createDataFrame(points, "point long, at long"))
    want = sorted((p, n) for p, x in points for n, start, end in spans if start <= x < end)
    assert sorted(tuple(r) for r in got.select("point", "id").collect()) == want


def test_runs_during_errors(spark, tmp_path):
    """A run that has ended, one that never does, one going since yesterday, and errors logged twice or with no run."""
    spans = {1: (0, 10), 2: (5, None), 3: (-86400, 7), 4: (8, 8), 5: (None, 20)}
    marks = [(run, mark, at(s), "pod") for run, span in spans.items() for mark, s in zip((0, 2), span) if s is not None]
    events = [(1, 0, "job_error"), (2, 6, "spark_error"), (2, 6, "spark_error"), (3, 10, "job_error"), (4, 125, "job_error"), (5, 6, "reply"), (6, 6, "Job_error")]
    folder = write_tables(
        spark, tmp_path,
        engine_runs=(TABLES["engine_runs"][0], [(run, 10 * run, "mpi", 3, 8, "pod", at(0)) for run in spans]),
        run_marks=(TABLES["run_marks"][0], marks),
        log_events=(TABLES["log_events"][0], [(n, at(s), event, None, "h") for n, s, event in events]),
    )
    got = sorted((r.event_id, r.run_id, r.request_id, r.finished) for r in run_jobs.runs_during_errors(spark, folder).where("run_id > 0").collect())
    assert got == [(1, 1, 10, True), (1, 3, 30, True), (2, 1, 10, True), (2, 2, 20, False), (2, 3, 30, True), (3, 2, 20, False)]
    assert [tuple(r) for r in run_jobs.runs_during_errors(spark, folder).where("run_id IS NULL").select("event_id", "engine", "finished").collect()] == [(4, None, None)]
