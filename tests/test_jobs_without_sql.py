"""Jobs whose result SQL cannot state: checked by brute force, round trips or error bounds."""

from __future__ import annotations

import json
import os
import re

from gridspark.plans import grid_jobs, run_jobs
from gridspark.plans.sql import sql_by_query
from tests.compare import duckdb_over

SQL = sql_by_query()


def _cells(data_dir):
    con = duckdb_over(data_dir)
    return con.execute(SQL["cell_ingest"]).fetchall()


def _step(cells: set, side: int) -> set:
    counts: dict = {}
    for i, j in cells:
        for di in (-1, 0, 1):
            for dj in (-1, 0, 1):
                if (di or dj) and 1 <= i + di <= side and 1 <= j + dj <= side:
                    counts[(i + di, j + dj)] = counts.get((i + di, j + dj), 0) + 1
    return {p for p, n in counts.items() if n == 3 or (n == 2 and p in cells)}


def test_generation_sweep_matches_brute_force(spark, small_dir):
    by_grid: dict = {}
    for g, i, j, *_ in _cells(small_dir):
        by_grid.setdefault(g, set()).add((i, j))
    expected = set()
    for g, cells in by_grid.items():
        for p in (3, 4):
            side = 1 << p
            state = {(i, j) for i, j in cells if i <= side and j <= side}
            for _ in range(max(0, 2 * (side - 3))):
                state = _step(state, side)
            expected |= {(g, p, side, i, j) for i, j in state}
    got = {tuple(r) for r in grid_jobs.generation_sweep(spark, small_dir, 3, 4).collect()}
    assert got == expected
    assert grid_jobs.generation_sweep(spark, small_dir, 5, 3).count() == 0


def test_region_stats_match_brute_force(spark, small_dir):
    cells = {(g, i, j): v for g, i, j, v, _ in _cells(small_dir)}
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for g, i, j in cells:
        for di in (-1, 0, 1):
            for dj in (-1, 0, 1):
                o = (g, i + di, j + dj)
                if o in cells:
                    a, b = find((g, i, j)), find(o)
                    if a != b:
                        parent[max(a, b)] = min(a, b)
    regions: dict = {}
    for c, v in cells.items():
        regions.setdefault(find(c), []).append((c, v))
    expected = set()
    for members in regions.values():
        first = min(c for c, _ in members)
        iis = [c[1] for c, _ in members]
        jjs = [c[2] for c, _ in members]
        expected.add((first[0], first[1], first[2], len(members), sum(v for _, v in members), min(iis), max(iis), min(jjs), max(jjs)))
    got = {tuple(r) for r in grid_jobs.region_stats(spark, small_dir).collect()}
    assert got == expected


def test_approx_distinct_cells_error_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    exact = dict(
        duckdb_over(data_dir).execute(
            "SELECT grid_id, count(DISTINCT (i, j)) FILTER (i IS NOT NULL AND j IS NOT NULL) "
            "FROM cell_records WHERE grid_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r.grid_id: r.approx_cells for r in grid_jobs.approx_distinct_cells(spark, data_dir).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[g] - exact[g]) / max(exact[g], 1) for g in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_distinct_clients_error_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    exact = dict(
        duckdb_over(data_dir).execute(
            "SELECT (received_at AT TIME ZONE 'UTC')::DATE, count(DISTINCT client) FROM gateway_requests GROUP BY 1"
        ).fetchall()
    )
    got = {r.day: r.approx_clients for r in run_jobs.approx_distinct_clients_daily(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert (got[day] == 0) if n == 0 else abs(got[day] - n) / n <= 0.15


UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_event_log_export_folder(spark, odd_dir, tmp_path):
    result = run_jobs.event_log_export(spark, odd_dir)
    rows = result.collect()
    ids = [r.event_id for r in rows]
    assert len(ids) == len(set(ids))
    distinct = duckdb_over(odd_dir).execute("SELECT count(DISTINCT event_id) FROM log_events").fetchone()[0]
    assert len(ids) == distinct
    assert all(UUID4.match(r.uuid) for r in rows)
    assert len({r.uuid for r in rows}) == len(rows)
    folder = [f for f in os.listdir(spark.conf.get("gridspark.output.dir")) if f.startswith("event_log_export-")]
    lines = []
    for name in folder:
        base = os.path.join(spark.conf.get("gridspark.output.dir"), name, "events")
        for part in os.listdir(base):
            if part.endswith(".json"):
                with open(os.path.join(base, part), encoding="utf-8") as fh:
                    lines += [json.loads(line) for line in fh]
    by_uuid = {d["uuid"]: d for d in lines}
    assert all(set(d) == {"event", "data", "host", "uuid"} for d in lines)
    for r in rows:
        d = by_uuid[r.uuid]
        assert (d["event"], d["data"], d["host"]) == (r.event, r.data, r.host)


def test_request_dispatch_relays_reports_in_size_order(spark, small_dir):
    got = {r.request_id: r for r in run_jobs.request_dispatch(spark, small_dir).collect()}
    typed = {r.request_id: r for r in run_jobs.typed_requests(spark, small_dir).collect()}
    assert set(got) == {k for k, r in typed.items() if r.status == "ok"}
    runs = run_jobs.run_timings(spark, small_dir).collect()
    for rid, r in got.items():
        first = {}
        for run in sorted((x for x in runs if x.request_id == rid and x.engine == r.engine), key=lambda x: x.run_id):
            if r.powmin <= run.p <= r.powmax:
                first.setdefault(run.p, run)
        complete = len(first) == r.sizes and all(x.report is not None for x in first.values())
        if complete:
            assert r.reply == "".join(first[p].report + "\n" for p in sorted(first))
        else:
            assert r.reply is None


def test_upserts_are_idempotent_across_runs(spark, odd_dir, tmp_path):
    for name in ("cell_edits_merge", "response_ingest_upsert"):
        job = getattr(run_jobs, name)
        first = sorted(map(tuple, job(spark, odd_dir).collect()), key=repr)
        again = sorted(map(tuple, job(spark, odd_dir).collect()), key=repr)
        assert first == again, name


def test_older_reply_never_replaces_a_newer_one(spark):
    import datetime

    def t(h):
        return datetime.datetime(2026, 3, 5, h, tzinfo=datetime.timezone.utc)

    schema = "request_id long, seq int, status string, captured_at timestamp, response_id long"
    current = spark.createDataFrame([(1, 0, "ok", t(5), 10), (1, 1, "ok", t(5), 10), (2, None, "error", t(1), 3)], schema)
    new = spark.createDataFrame([(1, None, "unparsed", t(4), 11), (2, 0, "ok", t(2), 4)], schema)
    changed = run_jobs.newer_captures(new, current)
    assert {r.request_id for r in changed.collect()} == {2}
    rows = run_jobs.newest_captures(current.unionByName(changed)).collect()
    merged = {(r.request_id, r.seq, r.status) for r in rows}
    assert merged == {(1, 0, "ok"), (1, 1, "ok"), (2, 0, "ok")}


def test_long_refine_chain_equals_tiled_passes(spark, small_dir):
    from gridspark.operators import neighborhood as N
    from gridspark.operators.tiles import tiled_passes

    stepwise = {tuple(r) for r in grid_jobs.neighborhood_refine_majority(spark, small_dir, passes=9).collect()}
    cells = grid_jobs.load_cells(spark, small_dir)
    tiled, _ = tiled_passes(cells, ["grid_id"], *N.PRESETS["majority"], 9)
    assert stepwise == {tuple(r) for r in tiled.select("grid_id", "i", "j").collect()}
