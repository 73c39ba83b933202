"""Streaming jobs over tables split into files: several micro-batches, a stop and a restart.

Each table is cut into ordered Parquet files. The stream first sees only the first half,
runs to completion, is restarted from its checkpoint after the rest arrives, and its final
output must equal the batch result, with nothing lost or repeated.
"""

from __future__ import annotations

import json
import os
import time
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridspark.sources.tables import read_table
from gridspark.streaming import jobs as S
from tests.compare import diff_in_duckdb, duckdb_over
from gridspark.plans.sql import sql_by_query

SQL = sql_by_query()
READINGS = pa.schema([("run_id", pa.int64()), ("mark", pa.int32()), ("ts", pa.timestamp("us", "UTC")), ("host", pa.string())])


def split_table(data_dir: str, name: str, folder: str, pieces: int = 4) -> list[str]:
    table = pq.read_table(os.path.join(data_dir, f"{name}.parquet"))
    step = max(1, -(-table.num_rows // pieces))
    paths = []
    for k in range(pieces):
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(table.slice(k * step, step), path)
        stamp = time.time() - 1000 + k
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def staged_source(data_dir, name, tmp_path):
    """A source folder holding the first half of the files, and a function adding the rest."""
    allfiles = tmp_path / "all"
    allfiles.mkdir()
    source = tmp_path / "source"
    source.mkdir()
    paths = split_table(data_dir, name, str(allfiles))
    half = len(paths) // 2

    def move(chosen):
        for p in chosen:
            target = source / os.path.basename(p)
            with open(p, "rb") as src, open(target, "wb") as dst:
                dst.write(src.read())
            st = os.stat(p)
            os.utime(target, (st.st_atime, st.st_mtime))

    move(paths[:half])
    return str(source), lambda: move(paths[half:])


def run_twice(start, add_rest):
    start().awaitTermination()
    add_rest()
    start().awaitTermination()


def written_matches(spark, data_dir, df, name, tmp_path):
    out = str(tmp_path / "result")
    df.write.parquet(out)
    problem = diff_in_duckdb(duckdb_over(data_dir), out, SQL[name])
    assert problem is None, problem


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_cell_activity_stream_restart(spark, data_dir, tmp_path):
    source, rest = staged_source(data_dir, "cell_records", tmp_path)
    table, ck = str(tmp_path / "w"), str(tmp_path / "ck")
    run_twice(lambda: S.stream_cell_activity(spark, source, table, ck, max_files_per_trigger=1), rest)
    final = S.read_cell_activity(spark, table)
    written_matches(spark, data_dir, final, "cell_activity_windows_stream", tmp_path)


def test_event_count_stream_restart(spark, data_dir, tmp_path):
    source, rest = staged_source(data_dir, "log_events", tmp_path)
    table, ck = str(tmp_path / "c"), str(tmp_path / "ck")
    run_twice(lambda: S.stream_event_counts(spark, source, table, ck, max_files_per_trigger=1), rest)
    final = S.read_event_counts(spark, table)
    written_matches(spark, data_dir, final, "log_event_counts_stream", tmp_path)


def test_event_log_stream_restart(spark, data_dir, tmp_path):
    source, rest = staged_source(data_dir, "log_events", tmp_path)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    run_twice(lambda: S.ship_event_log(spark, source, sink, ck, max_files_per_trigger=1), rest)
    before = set(S.read_event_log(spark, sink).collect())
    S.compact_event_log(spark, sink)
    assert len(S.event_log_folders(spark, sink)) == 1
    ledger = S.read_event_log(spark, sink).collect()
    assert set(ledger) == before
    ids = [r.event_id for r in ledger]
    assert len(ids) == len(set(ids))
    expected = duckdb_over(data_dir).execute("SELECT count(DISTINCT event_id) FROM log_events").fetchone()[0]
    assert len(ids) == expected
    assert len({r.uuid for r in ledger}) == len(ledger)
    lines = []
    for folder in S.event_log_folders(spark, sink):
        local = folder.replace("file:", "", 1)
        for part in os.listdir(local):
            if part.startswith("part-"):
                with open(os.path.join(local, part), encoding="utf-8") as fh:
                    lines += [json.loads(x) for x in fh]
    assert len(lines) == len(ledger)
    assert all(set(d) == {"event", "data", "host", "uuid"} for d in lines)
    by_uuid = {r.uuid: r for r in ledger}
    for d in lines:
        r = by_uuid[d["uuid"]]
        assert (d["event"], d["data"], d["host"]) == (r.event, r.data, r.host)


def test_overdue_run_stream_restart(spark, data_dir, tmp_path):
    source, rest = staged_source(data_dir, "run_marks", tmp_path)
    table, ck = str(tmp_path / "alerts"), str(tmp_path / "ck")
    runs = read_table(spark, data_dir, "engine_runs")
    run_twice(lambda: S.stream_overdue_runs(spark, source, runs, table, ck, max_files_per_trigger=1), rest)
    final = S.read_overdue_runs(spark, table, runs)
    written_matches(spark, data_dir, final, "overdue_runs_stream", tmp_path)


@pytest.mark.parametrize("late", ["gateway_requests", "engine_responses"])
def test_reply_latency_stream_restart(spark, data_dir, tmp_path, late):
    """Half of one table arrives only after a restart; the other is there from the start."""
    source, rest = staged_source(data_dir, late, tmp_path)
    tables = {name: f"{data_dir}/{name}.parquet" for name in ("gateway_requests", "engine_responses")} | {late: source}
    table, ck = str(tmp_path / "latency"), str(tmp_path / "ck")
    run_twice(lambda: S.stream_reply_latency(spark, *tables.values(), table, ck, max_files_per_trigger=1), rest)
    written_matches(spark, data_dir, S.read_reply_latency(spark, table), "reply_latency_stream", tmp_path)


def test_alerts_are_raised_once_corrected_and_withdrawn(spark, tmp_path):
    source = tmp_path / "marks"
    source.mkdir()
    runs = spark.createDataFrame([(1, "mpi", "a"), (2, "mpi", "a"), (3, "spark", "b")], "run_id long, engine string, host string")
    table, ck = str(tmp_path / "alerts"), str(tmp_path / "ck")

    def after(*marks):
        """What each batch writes: run, its end in seconds, and whether it is overdue."""
        number = len(list(source.glob("*.parquet")))
        rows = [{"run_id": r, "mark": m, "ts": datetime(2024, 1, 1) + timedelta(seconds=s), "host": "a"} for r, m, s in marks]
        pq.write_table(pa.Table.from_pylist(rows, READINGS), source / f"{number}.parquet")
        S.stream_overdue_runs(spark, str(source), runs, table, ck).awaitTermination()
        written = spark.read.parquet(f"{table}/reports/batch-{number:012d}-*")
        return {(r.run_id, r.ended_at and (r.ended_at - r.started_at).seconds, r.due) for r in written.collect()}

    assert after((1, 0, 0), (2, 0, 100), (9, 0, 0)) == set()
    assert after((3, 0, 121)) == {(1, None, True)}
    assert after((1, 1, 5), (3, 2, 200)) == set()
    assert after((2, 2, 230)) == {(2, 130, True)}
    assert after((1, 2, 119), (2, 2, 225)) == {(1, 119, False), (2, 125, True)}
    assert [r.run_id for r in S.read_overdue_runs(spark, table, runs).collect()] == [2]
