"""Jobs over a few rows made up for the test, with results worked out by hand."""

from __future__ import annotations

import datetime
import glob

import pytest

from gridspark.operators import neighborhood as N
from gridspark.operators import runlog as R
from gridspark.operators.tiles import tiled_passes
from gridspark.plans import grid_jobs, run_jobs
from gridspark.session import table_home


def at(seconds: float) -> datetime.datetime:
    return datetime.datetime(2026, 3, 5, 10, tzinfo=datetime.timezone.utc) + datetime.timedelta(seconds=seconds)


def rows(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


TABLES = {
    "grids": ("grid_id string, rows long, cols long, rule string", [
        ("block", 9, 9, "despeckle"), ("line", 9, 9, " Erode "), ("bare", 9, 9, "open"), ("flat", 0, 9, "erode"),
    ]),
    "cell_records": ("record_id long, grid_id string, i long, j long, w long, source string", [
        *[(n, "block", i, j, 2, "a") for n, (i, j) in enumerate([(4, 4), (4, 5), (5, 4), (5, 5)])],
        (3, "block", 5, 5, 2, "a"), (4, "block", 5, 5, None, "a"),
        *[(10 + j, "line", 5, j, 1, "b") for j in (4, 5, 6)], (17, "line", 10, 1, 1, "b"),
        (20, "bare", None, 3, 1, "c"), (21, "flat", 1, 1, 1, "c"), (22, "gone", 1, 1, 1, "c"), (23, None, 1, 1, 1, "c"),
    ]),
    "rule_presets": ("rule string, fill array<int>, keep array<int>, note string", [
        (name, list(fill), list(keep), "") for name, (fill, keep) in N.PRESETS.items()
    ]),
    "gateway_requests": (
        "request_id long, received_at timestamp, logged_at timestamp, endpoint string, client string, gateway_host string, line string",
        [(1, at(0), at(0), "gateway", "c", "h", "spark,9,9"), (2, at(0), at(0), "gateway", "c", "h", "mpi,2,2")],
    ),
    "engine_runs": ("run_id long, request_id long, engine string, p int, side long, host string, submitted_at timestamp", [
        (1, 1, "spark", 3, 8, "pod", at(0)), (2, 2, "mpi", 2, 4, "pod", at(5)), (3, 2, "mpi", 2, 4, "pod", at(4000)),
    ]),
    "run_marks": ("run_id long, mark int, ts timestamp, host string", [
        (1, 0, at(0), "pod"), (1, 1, at(1), "pod"), (1, 2, at(3), "pod"), (2, 0, at(5), "pod"),
    ]),
    "engine_responses": ("response_id long, request_id long, captured_at timestamp, report string", [
        (1, 1, at(9), "**RESULTADO SPARK**\ntam=8; tempos: init=99999999999999.000, comp=2.000, tot=3.000\n"), (2, 2, at(9), "ERRO: none"),
    ]),
    "log_events": ("event_id long, ts timestamp, event string, data string, host string", [
        (n, at(n), "reply", text, "h")
        for n, text in enumerate(['{"bytes":1,"ms":2.5}', '{"bytes":1} x', '{"bytes":1}}', '{"bytes":1}, {"a":2}', "[1]", None, ' {"ms": 3} '])
    ]),
}


def write_tables(spark, folder, **tables) -> str:
    for name, (schema, content) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("made"), **TABLES)


def test_ingest_counts_records_once_and_quarantines_the_rest(spark, made):
    before = set(glob.glob(f"{spark.conf.get('gridspark.output.dir')}/cell_ingest-*"))
    cells = rows(grid_jobs.cell_ingest(spark, made))
    assert cells == {("block", 4, 4, 1, 2), ("block", 4, 5, 1, 2), ("block", 5, 4, 1, 2), ("block", 5, 5, 2, 2)} | {
        ("line", 5, j, 1, 1) for j in (4, 5, 6)
    }
    (out,) = set(glob.glob(f"{spark.conf.get('gridspark.output.dir')}/cell_ingest-*")) - before
    assert rows(spark.read.parquet(f"{out}/quarantine").select("record_id", "reason")) == {
        (17, "outside_extent"), (20, "null_key"), (21, "bad_extent"), (22, "unknown_grid"), (23, "null_key"),
    }
    assert spark.read.parquet(f"{out}/cells").count() == 7


def test_cleanup_by_rule_writes_unknown_rules_aside(spark, made):
    assert rows(grid_jobs.mask_cleanup_by_rule(spark, made)) == {("block", i, j) for i in (4, 5) for j in (4, 5)}


def test_periods_of_a_block_and_a_line(spark, made):
    assert rows(grid_jobs.pattern_period(spark, made)) == {("block", 1, True), ("line", 2, False)}


def test_region_and_focal_sums(spark, made):
    assert ("block", 4, 4, 4, 5, 4, 5, 4, 5) in rows(grid_jobs.region_stats(spark, made))
    focal = {(g, i, j): (v, s) for g, i, j, v, s in rows(grid_jobs.focal_sum(spark, made))}
    assert len(focal) == 2 * 81 and focal["block", 4, 4] == (1, 4) and focal["line", 5, 5] == (1, 2) and focal["line", 1, 1] == (0, 0)
    best = [r for r in grid_jobs.focal_hotspots_topk(spark, made, 1).collect() if r.grid_id == "block"]
    assert [(r.i, r.j, r.s) for r in best] == [(4, 4, 4)]


def test_quality_report_and_estimates_list_every_grid(spark, made):
    report = {r.grid_id: tuple(r)[1:] for r in grid_jobs.grid_quality_report(spark, made).collect()}
    assert report == {
        "block": (6, 5, 1, 0, 0, 5, 4, True), "line": (4, 4, 0, 0, 1, 3, 3, True), "bare": (1, 1, 0, 1, 0, 0, 0, True),
        "flat": (1, 1, 0, 0, 1, 0, 0, True), "gone": (1, 1, 0, 0, 1, 0, 0, False),
    }
    assert ("bare", 0, 0) in rows(grid_jobs.approx_distinct_cells(spark, made))


def test_hot_grid_is_spread_by_position_after_the_catalogue_join(spark, made):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = grid_jobs.neighbor_count(spark, made)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    above_join = plan[: plan.index("SortMergeJoin")]
    assert above_join.count("Exchange hashpartitioning(grid_id") == 2
    assert "i#" in above_join.split("Exchange hashpartitioning(grid_id")[-1].splitlines()[0]


def test_mismatch_counts_from_the_start_over_many_rounds(spark):
    cells = spark.createDataFrame([("g", 20, j, 40, 40) for j in (7, 8, 9)], "grid_id string, i long, j long, rows long, cols long")
    _, stats = tiled_passes(cells, ["grid_id"], *N.PRESETS["b3s23"], 40, track=True, tile=8, halo=4)
    assert {r.step: (r.population, r.mismatch) for r in stats.collect()} == {k: (3, 4 * (k % 2)) for k in range(1, 41)}


def test_dispatch_keeps_requests_whose_runs_are_all_out_of_range(spark, made):
    got = {r.request_id: (r.sizes, r.answered, r.reply) for r in run_jobs.request_dispatch(spark, made).collect()}
    assert got == {1: (1, 0, None), 2: (1, 0, None)}


def test_over_long_numbers_in_a_reply_are_null(spark, made):
    reply = R.parse_timing_report(spark.read.parquet(f"{made}/engine_responses.parquet")).where("response_id = 1").first()
    assert (reply.init_us, reply.comp_us, reply.tot_us, reply.status) == (None, 2_000_000, 3_000_000, "ok")


def test_payloads_with_trailing_text_are_unreadable(spark, made):
    got = {r.event_id: (r.parsed, r.bytes, r.ms) for r in run_jobs.log_event_payloads(spark, made).collect()}
    assert got == {0: (True, 1, 2.5), 6: (True, None, 3.0)} | {n: (False, None, None) for n in range(1, 6)}


def test_host_health(spark, made):
    hour = at(0).replace(minute=0)
    got = {(r.host, r.runs, r.failed_replies, r.incomplete_share) for r in run_jobs.engine_host_health(spark, made).collect()}
    assert got == {("pod", 2, 1, 0.5), ("pod", 1, 1, 1.0)} and hour.minute == 0


def test_tables_stay_where_a_later_session_finds_them(spark, made):
    before = spark.conf.get("gridspark.output.dir")
    spark.conf.unset("gridspark.output.dir")
    try:
        home = table_home(spark, "cell_state", made)
    finally:
        spark.conf.set("gridspark.output.dir", before)
    assert home.startswith(f"{spark.conf.get('spark.checkpoint.dir')}/tables/cell_state-")


def test_concurrency_over_hours_without_starts_or_ends(spark, tmp_path):
    spans = [(0, 9000), (10, 20), (20, 30), (3600, 3601), (50, 50), (40, None)]
    marks = [(run, mark, at(s), "pod") for run, span in enumerate(spans) for mark, s in zip((0, 2), span) if s is not None]
    folder = write_tables(
        spark, tmp_path,
        engine_runs=(TABLES["engine_runs"][0], [(run, 1, "mpi", 3, 8, "pod", at(0)) for run in range(len(spans))]),
        run_marks=(TABLES["run_marks"][0], marks),
    )
    hour = 3600 * 10**6
    found = run_jobs.engine_concurrency(spark, folder).selectExpr("unix_seconds(hour_start)", "runs", "peak", "busy_us")
    first = int(at(0).timestamp())
    assert rows(found) == {(first, 3, 2, hour), (first + 3600, 2, 2, hour), (first + 7200, 1, 1, 1800 * 10**6)}


def test_turnover_counts_returning_cells_and_fills_weeks(spark, tmp_path):
    day = 86400
    seen = [(1, 1, 0), (1, 1, 0), (1, 2, 0), (1, 1, 7), (1, 2, 28), (0, 1, 35)]
    folder = write_tables(
        spark, tmp_path,
        grids=(TABLES["grids"][0], [("g", 9, 9, "open")]),
        cell_records=("record_id long, grid_id string, i long, j long, w long, observed_at timestamp, source string", [
            (n, "g", i, j, 1, at(days * day), "a") for n, (i, j, days) in enumerate(seen)
        ]),
    )
    found = grid_jobs.weekly_cell_turnover(spark, folder).selectExpr("unix_seconds(week_start)", "active", "appeared", "vanished")
    monday = int(datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc).timestamp())
    weeks = [(2, 2, 0), (1, 0, 1), (0, 0, 1), (0, 0, 0), (1, 1, 0)]
    assert rows(found) == {(monday + n * 7 * day, *counts) for n, counts in enumerate(weeks)}
