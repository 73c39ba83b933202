"""Property checks with random masks and rules against a plain-Python stepper."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from gridspark.operators import grid as G
from gridspark.operators import neighborhood as N

ROWS, COLS = 9, 11
positions = st.sets(st.tuples(st.integers(1, ROWS), st.integers(1, COLS)), max_size=40)
counts = st.sets(st.integers(0, 8))


def python_pass(cells: set, fill: set, keep: set) -> set:
    out = set()
    for i in range(1, ROWS + 1):
        for j in range(1, COLS + 1):
            n = sum((i + di, j + dj) in cells for di in (-1, 0, 1) for dj in (-1, 0, 1) if di or dj)
            if ((i, j) in cells and n in keep) or ((i, j) not in cells and n in fill):
                out.add((i, j))
    return out


def frame(spark, cells):
    rows = [("g", i, j, 1, ROWS, COLS) for i, j in sorted(cells)]
    return spark.createDataFrame(rows, "grid_id string, i long, j long, v long, rows long, cols long")


def as_set(df):
    return {(r.i, r.j) for r in df.select("i", "j").collect()}


@settings(max_examples=12, deadline=None)
@given(cells=positions, fill=counts.map(lambda s: s - {0}), keep=counts)
def test_any_rule_matches_python(spark, cells, fill, keep):
    got = as_set(N.neighborhood_filter(frame(spark, cells), sorted(fill), sorted(keep)))
    assert got == python_pass(cells, fill, keep)


@settings(max_examples=8, deadline=None)
@given(cells=positions)
def test_morphology_laws(spark, cells):
    df = frame(spark, cells)
    eroded = as_set(N.neighborhood_filter(df, *N.PRESETS["erode"]))
    dilated = as_set(N.neighborhood_filter(df, *N.PRESETS["dilate"]))
    assert eroded <= cells <= dilated
    once = N.neighborhood_filter(df, *N.PRESETS["despeckle"])
    twice = as_set(N.neighborhood_filter(once.withColumn("v", once.i * 0 + 1), *N.PRESETS["despeckle"]))
    assert twice == as_set(once)


@settings(max_examples=8, deadline=None)
@given(cells=positions)
def test_membership_partitions_the_probe(spark, cells):
    df = frame(spark, cells)
    probe = N.neighbor_count(df)
    semi = {tuple(r) for r in N.cell_membership(probe, df, "semi").collect()}
    anti = {tuple(r) for r in N.cell_membership(probe, df, "anti").collect()}
    assert not semi & anti and semi | anti == {tuple(r) for r in probe.collect()}


@settings(max_examples=8, deadline=None)
@given(cells=positions)
def test_linear_index_round_trip(spark, cells):
    df = frame(spark, cells)
    back = G.from_linear_index(G.linear_index(df).drop("i", "j"))
    assert as_set(back) == cells
