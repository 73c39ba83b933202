"""Run-log operators on hand-made rows: request lines, timing reports, ordered groups."""

from __future__ import annotations

import datetime
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridspark.operators import ordered as O
from gridspark.operators import runlog as R
from gridspark.operators.edits import merge_edits, state_as_of

UTC = datetime.timezone.utc


def parse(spark, rows):
    df = spark.createDataFrame(rows, "request_id long, endpoint string, line string")
    return {r.request_id: (r.mode, r.powmin, r.powmax, r.status) for r in R.parse_requests(df).collect()}


def test_request_lines(spark):
    # Request lines made up for the test; most are deliberately malformed.
    rows = [
        (1, "gateway", "mpi,3,5"),
        (2, "gateway", "spark,3,5\n"),
        (3, "gateway", "spark , 5 , 3"),
        (4, "gateway", "SPARK,3,5"),
        (5, "gateway", "gpu,x,5"),
        (6, "gateway", "mpi,3"),
        (7, "gateway", "mpi,3,5,"),
        (8, "gateway", "mpi,3.5,5"),
        (9, "gateway", " mpi,+3,05 \r\n"),
        (10, "gateway", "mpi,3,2147483648"),
        (11, "gateway", "mpi,３,5"),
        (12, "gateway", None),
        (13, "gateway", ""),
        (14, "spark_service", "4,6"),
        (15, "mpi_wrapper", "mpi,4,6"),
        (16, "gateway", ",3,5"),
        (17, "gateway", "spark;4;6"),
        (18, "gateway", "mpi,-2147483648,2147483647"),
    ]
    got = parse(spark, rows)
    assert got[1] == ("mpi", 3, 5, "ok")
    assert got[2] == ("spark", 3, 5, "ok")
    assert got[3] == ("spark", 5, 3, "ok")
    assert got[4] == ("SPARK", 3, 5, "unknown_mode")
    for k in (5, 6, 7, 8, 10, 11, 12, 13, 15, 17):
        assert got[k] == (None, None, None, "malformed"), k
    assert got[9] == ("mpi", 3, 5, "ok")
    assert got[14] == (None, 4, 6, "ok")
    assert got[16] == ("", 3, 5, "unknown_mode")
    assert got[18] == ("mpi", -2147483648, 2147483647, "ok")


def test_report_text_and_parse_round_trip(spark):
    runs = spark.createDataFrame(
        [
            ("mpi", 8, 12000, 98000, 110000),
            ("spark", 16, 10000, 3100000, 3110000),
            ("spark", 32, 499, 500, 1500),
            ("mpi", 8, -1, 5, 4),
            ("spark", 8, None, 5, 4),
        ],
        "engine string, side long, init_us long, comp_us long, tot_us long",
    )
    text = runs.select(
        R.timing_report(F.col("engine"), F.col("side"), F.col("init_us"), F.col("comp_us"), F.col("tot_us")).alias("r")
    ).collect()
    assert text[0].r == "**RESULTADO CORRETO**\ntam=8; tempos: init=0.012, comp=0.098, tot=0.110"
    assert text[1].r == "**RESULTADO SPARK**\ntam=16; tempos: init=0.010, comp=3.100, tot=3.110"
    assert text[2].r == "**RESULTADO SPARK**\ntam=32; tempos: init=0.000, comp=0.001, tot=0.002"
    assert text[3].r is None and text[4].r is None
    reply = "\n".join(t.r for t in text[:3]) + "\n"
    parsed = R.parse_timing_report(spark.createDataFrame([(1, reply)], "id long, report string")).collect()
    assert [(p.seq, p.engine, p.side, p.init_us, p.comp_us, p.tot_us, p.status) for p in parsed] == [
        (0, "mpi", 8, 12000, 98000, 110000, "ok"),
        (1, "spark", 16, 10000, 3100000, 3110000, "ok"),
        (2, "spark", 32, 0, 1000, 2000, "ok"),
    ]


@pytest.mark.parametrize(
    "report,statuses",
    [
        ("ERRO interno: could not split", ["error"]),
        ("Modo desconhecido 'gpu'. Use 'mpi' ou 'spark'.", ["error"]),
        ("", ["unparsed"]),
        (None, ["unparsed"]),
        ("hello", ["unparsed"]),
        ("**RESULTADO SPARK**\ntam=8; tempos: init=0.006, comp=0.328, tot=0.334\n**RESULTADO SPARK**\ntam=16; tempos: init=0.0", ["ok"]),
        ("**RESULTADO SPARK**\r\ntam=8; tempos: init=0.006, comp=0.328, tot=0.334\r\n", ["unparsed"]),
        ("**RESULTADO SPARK**\ntam=8; tempos: init=0.006, comp=0.328, tot=0.334", ["ok"]),
    ],
)
def test_reply_status(spark, report, statuses):
    df = spark.createDataFrame([(1, report)], "id long, report string")
    assert [r.status for r in R.parse_timing_report(df).collect()] == statuses


def test_mark_times_use_earliest_usable_reading(spark):
    def t(second):
        return datetime.datetime(2026, 3, 2, 0, 0, second, tzinfo=UTC)

    marks = spark.createDataFrame(
        [(1, 0, t(1)), (1, 0, t(0)), (1, 1, t(3)), (1, 2, t(10)), (1, 2, None), (1, 9, t(0)), (2, 1, t(5))],
        "run_id long, mark int, ts timestamp",
    )
    got = {r.run_id: (r.init_us, r.comp_us, r.tot_us) for r in R.phase_durations(R.mark_times(marks)).collect()}
    assert got[1] == (3_000_000, 7_000_000, 10_000_000)
    assert got[2] == (None, None, None)


def _skewed_frame(spark, n_hot=3000, seed=3):
    rng = random.Random(seed)
    rows = [("hot", rng.randint(0, 500), k) for k in range(n_hot)]
    rows += [(f"cold{g}", rng.randint(0, 50), 10_000 + g * 10 + k) for g in range(20) for k in range(rng.randint(1, 7))]
    return rows, spark.createDataFrame(rows, "grp string, val long, id long")


def test_lower_median_with_a_hot_group(spark):
    rows, df = _skewed_frame(spark)
    got = {r.grp: (r.val, r.n) for r in O.lower_median(df, ["grp"], "val").collect()}
    pdf = pd.DataFrame(rows, columns=["grp", "val", "id"])
    for grp, vals in pdf.groupby("grp")["val"]:
        s = sorted(vals)
        assert got[grp] == (s[(len(s) + 1) // 2 - 1], len(s))


def test_previous_in_order_with_a_hot_group(spark):
    rows, df = _skewed_frame(spark)
    got = {r.id: r.prev_id for r in O.previous_in_order(df, ["grp"], ["val", "id"], ["id"]).collect()}
    pdf = pd.DataFrame(rows, columns=["grp", "val", "id"]).sort_values(["grp", "val", "id"])
    pdf["prev"] = pdf.groupby("grp")["id"].shift(1)
    for rid, prev in zip(pdf["id"], pdf["prev"]):
        assert got[rid] == (None if pd.isna(prev) else int(prev))


def test_gap_sessions_with_a_hot_group(spark):
    rng = random.Random(11)
    base = datetime.datetime(2026, 3, 2, tzinfo=UTC)
    rows, t = [], 0
    for k in range(2500):
        t += rng.choice([10, 60, 600, 1700, 1900, 4000])
        rows.append(("hot", base + datetime.timedelta(seconds=t)))
    rows += [("cold", base), ("cold", base + datetime.timedelta(minutes=31))]
    df = spark.createDataFrame(rows, "host string, ts timestamp")
    got = sorted(
        (r.host, r.session_start, r.n)
        for r in O.gap_sessions(df, ["host"], "ts", 1800).groupBy("host", "session_start").agg(F.count("*").alias("n")).collect()
    )
    expected = []
    for host in ("cold", "hot"):
        times = sorted(ts for h, ts in rows if h == host)
        start, n = times[0], 1
        for prev, cur in zip(times, times[1:]):
            if (cur - prev).total_seconds() > 1800:
                expected.append((host, start, n))
                start, n = cur, 0
            n += 1
        expected.append((host, start, n))
    expected = sorted((h, s.astimezone(UTC).replace(tzinfo=None), n) for h, s, n in expected)
    got = [(h, s.replace(tzinfo=None), n) for h, s, n in got]
    assert got == expected


def test_edit_merge_is_order_free_and_idempotent(spark):
    def t(day):
        return datetime.datetime(2026, 3, day, tzinfo=UTC)

    edits = [
        (1, "g", 1, 1, 1, t(2)),
        (2, "g", 1, 1, 0, t(5)),
        (3, "g", 1, 1, 1, t(5)),
        (4, "g", 2, 2, None, t(9)),
        (5, "g", 2, 2, 1, t(3)),
        (5, "g", 2, 2, 1, t(3)),
    ]
    schema = "edit_id long, grid_id string, i long, j long, state int, edited_at timestamp"
    df = spark.createDataFrame(edits, schema)
    merged = merge_edits(df)
    got = {(r.i, r.j): (r.state, r.edit_id) for r in merged.collect()}
    assert got == {(1, 1): (1, 3), (2, 2): (1, 5)}
    again = merge_edits(spark.createDataFrame(list(reversed(edits[:2])), schema), merged)
    assert {(r.i, r.j): (r.state, r.edit_id) for r in again.collect()} == got
    at = {(r.i, r.j) for r in state_as_of(df, F.lit(t(4))).collect()}
    assert at == {(1, 1), (2, 2)}
    at = {(r.i, r.j) for r in state_as_of(df, F.lit(datetime.datetime(2026, 3, 2, 12, tzinfo=UTC))).collect()}
    assert at == {(1, 1)}


def test_request_lines_without_an_endpoint(spark):
    # Request lines made up for the test.
    df = spark.createDataFrame([(1, "3,5"), (2, "mpi,3,5"), (3, " 4 , 6\n")], "request_id long, line string")
    two = {r.request_id: (r.mode, r.powmin, r.powmax, r.status) for r in R.parse_requests(df, has_mode=False).collect()}
    assert two == {1: (None, 3, 5, "ok"), 2: (None, None, None, "malformed"), 3: (None, 4, 6, "ok")}
    three = {r.request_id: r.status for r in R.parse_requests(df, has_mode=True).collect()}
    assert three == {1: "malformed", 2: "ok", 3: "malformed"}
