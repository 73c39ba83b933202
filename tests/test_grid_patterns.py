"""Neighbourhood operators on small hand-made grids with known results.

The patterns are classic ones: a glider, a 2x2 block, a blinker, a bar on the top edge,
a single cell and a ring; all six sit in one table so grids must stay separate.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridspark.operators import grid as G
from gridspark.operators import neighborhood as N
from gridspark.operators.regions import region_labels, region_labels_by_cells

RING = [(i, j) for i in (3, 4, 5) for j in (3, 4, 5) if (i, j) != (4, 4)]
PATTERNS = {
    "glider": [(1, 2), (2, 3), (3, 1), (3, 2), (3, 3)],
    "block": [(1, 1), (1, 2), (2, 1), (2, 2)],
    "blinker": [(4, 3), (4, 4), (4, 5)],
    "edge_bar": [(1, 3), (1, 4), (1, 5)],
    "single": [(5, 5)],
    "ring": RING,
}


def make_cells(spark, patterns, rows=8, cols=8):
    data = [(g, i, j, 1, rows, cols) for g, cells in patterns.items() for i, j in cells]
    return spark.createDataFrame(data, "grid_id string, i long, j long, v long, rows long, cols long")


def as_sets(df):
    out: dict[str, set] = {}
    for r in df.select("grid_id", "i", "j").collect():
        out.setdefault(r.grid_id, set()).add((r.i, r.j))
    return out


def test_one_b3s23_pass(spark):
    fill, keep = N.PRESETS["b3s23"]
    got = as_sets(N.neighborhood_filter(make_cells(spark, PATTERNS), fill, keep))
    assert got["glider"] == {(2, 1), (2, 3), (3, 2), (3, 3), (4, 2)}
    assert got["block"] == set(PATTERNS["block"])
    assert got["blinker"] == {(3, 4), (4, 4), (5, 4)}
    assert got["edge_bar"] == {(1, 4), (2, 4)}
    assert "single" not in got
    assert got["ring"] == {(2, 4), (3, 3), (3, 5), (4, 2), (4, 6), (5, 3), (5, 5), (6, 4)}


@pytest.mark.parametrize(
    "preset,counts",
    [
        ("despeckle", {"glider": 5, "block": 4, "blinker": 3, "edge_bar": 3, "single": 0, "ring": 8}),
        ("majority", {"glider": 1, "block": 0, "blinker": 0, "edge_bar": 0, "single": 0, "ring": 5}),
        ("dilate", {"glider": 16, "block": 9, "blinker": 15, "edge_bar": 10, "single": 9, "ring": 25}),
        ("erode", {"glider": 0, "block": 0, "blinker": 0, "edge_bar": 0, "single": 0, "ring": 0}),
    ],
)
def test_preset_cell_counts(spark, preset, counts):
    fill, keep = N.PRESETS[preset]
    got = as_sets(N.neighborhood_filter(make_cells(spark, PATTERNS), fill, keep))
    assert {g: len(got.get(g, ())) for g in PATTERNS} == counts


def test_neighbor_count_of_glider(spark):
    got = {
        (r.i, r.j): r.n
        for r in N.neighbor_count(make_cells(spark, {"glider": PATTERNS["glider"]})).collect()
    }
    expected = {
        (1, 1): 1, (1, 2): 1, (1, 3): 2, (1, 4): 1,
        (2, 1): 3, (2, 2): 5, (2, 3): 3, (2, 4): 2,
        (3, 1): 1, (3, 2): 3, (3, 3): 2, (3, 4): 2,
        (4, 1): 2, (4, 2): 3, (4, 3): 2, (4, 4): 1,
    }
    assert got == expected


@pytest.mark.parametrize(
    "side,passes,expected",
    [
        (8, 4, {(2, 3), (3, 4), (4, 2), (4, 3), (4, 4)}),
        (8, 10, {(4, 5), (5, 3), (5, 5), (6, 4), (6, 5)}),
        (16, 26, {(8, 9), (9, 7), (9, 9), (10, 8), (10, 9)}),
    ],
)
def test_glider_travels(spark, side, passes, expected):
    cells = make_cells(spark, {"glider": PATTERNS["glider"]}, side, side)
    got = N.neighborhood_refine(cells, [N.PRESETS["b3s23"]] * passes)
    assert as_sets(got)["glider"] == expected


def test_close_returns_single_cell_and_edge_bar_dies(spark):
    cells = make_cells(spark, {"single": [(5, 5)]})
    closed = N.neighborhood_refine(cells, [N.PRESETS["dilate"], N.PRESETS["erode"]])
    assert as_sets(closed)["single"] == {(5, 5)}
    bar = make_cells(spark, {"edge_bar": PATTERNS["edge_bar"]})
    twice = N.neighborhood_refine(bar, [N.PRESETS["b3s23"]] * 2)
    assert twice.count() == 0


def test_zero_in_fill_is_refused(spark):
    with pytest.raises(ValueError):
        N.neighborhood_filter(make_cells(spark, PATTERNS), [0], [1])


def test_partitions_of_the_cells(spark):
    cells = make_cells(spark, PATTERNS)
    everything = set((g, i, j) for g, cs in PATTERNS.items() for i, j in cs)
    iso = {(r.grid_id, r.i, r.j) for r in N.isolated_cells(cells).collect()}
    desp = {(r.grid_id, r.i, r.j) for r in N.neighborhood_filter(cells, *N.PRESETS["despeckle"]).collect()}
    assert iso | desp == everything and not iso & desp
    edge = {(r.grid_id, r.i, r.j) for r in N.edge_cells(cells).collect()}
    ero = {(r.grid_id, r.i, r.j) for r in N.neighborhood_filter(cells, *N.PRESETS["erode"]).collect()}
    assert edge | ero == everything and not edge & ero
    ring = {(r.grid_id, r.i, r.j) for r in N.buffer_ring(cells).collect()}
    dil = {(r.grid_id, r.i, r.j) for r in N.neighborhood_filter(cells, *N.PRESETS["dilate"]).collect()}
    assert ring | everything == dil and not ring & everything


def test_generation_changes_rebuild_the_next_state(spark):
    cells = make_cells(spark, PATTERNS)
    changes = N.generation_changes(cells, *N.PRESETS["b3s23"]).collect()
    after = {(r.grid_id, r.i, r.j) for r in N.neighborhood_filter(cells, *N.PRESETS["b3s23"]).collect()}
    state = set((g, i, j) for g, cs in PATTERNS.items() for i, j in cs)
    state -= {(r.grid_id, r.i, r.j) for r in changes if r.change == "death"}
    state |= {(r.grid_id, r.i, r.j) for r in changes if r.change == "birth"}
    assert state == after


@pytest.mark.parametrize("bands", [1, 3, 7, 8])
def test_banded_pass_equals_whole_grid_pass(spark, bands):
    cells = make_cells(spark, PATTERNS)
    rows = G.grid_bands(cells, bands).withColumn("b", F.least(F.lit(bands).cast("long"), F.col("rows")))
    rows = rows.withColumn("h", F.floor(F.col("rows") / F.col("b")))
    banded = N.banded_filter(rows, *N.PRESETS["b3s23"])
    whole = N.neighborhood_filter(cells, *N.PRESETS["b3s23"])
    assert sorted(map(tuple, banded.select("grid_id", "i", "j").collect())) == sorted(
        map(tuple, whole.select("grid_id", "i", "j").collect())
    )


def test_bands_with_uneven_split(spark):
    cells = make_cells(spark, {"tall": [(i, 1) for i in range(1, 11)]}, rows=10, cols=1)
    got = {(r.i, r.band, r.is_halo) for r in G.grid_bands(cells, 3).collect()}
    owned = {(i, b) for i, b, halo in got if not halo}
    assert owned == {(1, 0), (2, 0), (3, 0), (4, 1), (5, 1), (6, 1), (7, 2), (8, 2), (9, 2), (10, 2)}
    halos = {(i, b) for i, b, halo in got if halo}
    assert halos == {(3, 1), (4, 0), (6, 2), (7, 1)}


def test_densify_fills_every_position(spark):
    cells = make_cells(spark, {"single": [(5, 5)], "block": PATTERNS["block"]}, rows=3, cols=4)
    cells = cells.where((F.col("i") <= 3) & (F.col("j") <= 4))
    dense = G.densify(cells.select("grid_id", "i", "j", "v", "rows", "cols"), ["v"], 4).collect()
    assert len(dense) == 12
    assert sum(r.v for r in dense) == 4


def test_linear_index_round_trip_beyond_32_bits(spark):
    big = 3 * 2**31
    cells = spark.createDataFrame(
        [("g", big, 7, 1, big + 5, 9), ("g", 1, 1, 2, big + 5, 9)],
        "grid_id string, i long, j long, v long, rows long, cols long",
    )
    back = G.from_linear_index(G.linear_index(cells).drop("i", "j")).collect()
    assert sorted((r.i, r.j) for r in back) == [(1, 1), (big, 7)]


def _union_find_regions(cells):
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for g, i, j in cells:
        for di in (-1, 0, 1):
            for dj in (-1, 0, 1):
                other = (g, i + di, j + dj)
                if other in parent:
                    a, b = find((g, i, j)), find(other)
                    if a != b:
                        parent[max(a, b)] = min(a, b)
    groups: dict = {}
    for c in cells:
        groups.setdefault(find(c), []).append(c)
    label = {}
    for members in groups.values():
        first = min(members)
        for c in members:
            label[c] = (first[1], first[2])
    return label


@pytest.mark.parametrize("tile", [4, 7, 256, None])
def test_connected_regions_match_union_find(spark, tile):
    import random

    rng = random.Random(7)
    cells = set()
    for g in ("a", "b"):
        for _ in range(300):
            cells.add((g, rng.randint(1, 30), rng.randint(1, 30)))
    # A long snake exercises many rounds of label merging.
    cells |= {("snake", 1, j) for j in range(1, 40)} | {("snake", i, 39) for i in range(1, 40)}
    df = spark.createDataFrame(sorted(cells), "grid_id string, i long, j long")
    labelled = region_labels_by_cells(df) if tile is None else region_labels(df, tile=tile)
    got = {(r.grid_id, r.i, r.j): (r.region_i, r.region_j) for r in labelled.collect()}
    assert got == _union_find_regions(cells)


def test_extent_profile_windows(spark):
    cells = spark.createDataFrame(
        [("g", 1, 1, 2), ("g", 8, 8, 1), ("g", 9, 2, 5), ("g", 0, 3, 1), ("h", 200, 1, 1)],
        "grid_id string, i long, j long, v long",
    )
    got = {(r.grid_id, r.p): (r.side, r.cells, r.total) for r in G.extent_profile(cells, 3, 5).collect()}
    assert got == {
        ("g", 3): (8, 2, 3), ("g", 4): (16, 3, 8), ("g", 5): (32, 3, 8),
    }
    assert G.extent_profile(cells, 5, 3).count() == 0


@pytest.mark.parametrize("preset,passes,tile,halo", [("b3s23", 10, 8, 3), ("majority", 5, 6, 2), ("b3s23", 7, 64, 32)])
def test_tiled_passes_equal_pass_by_pass(spark, preset, passes, tile, halo):
    import random

    from gridspark.operators.tiles import tiled_passes

    rng = random.Random(5)
    cells = {("a", rng.randint(1, 37), rng.randint(1, 41)) for _ in range(500)}
    cells |= {("b", 2, 3), ("b", 3, 4), ("b", 4, 2), ("b", 4, 3), ("b", 4, 4)}
    df = spark.createDataFrame(
        [(g, i, j, 37, 41) for g, i, j in sorted(cells)], "grid_id string, i long, j long, rows long, cols long"
    )
    fill, keep = N.PRESETS[preset]
    final, stats = tiled_passes(df, ["grid_id"], fill, keep, passes, track=True, tile=tile, halo=halo)
    states = N.pass_states(df, [(fill, keep)] * passes, checkpoint_every=0)
    assert as_sets(final) == as_sets(states[-1])
    got = {(r.grid_id, r.step): r.population for r in stats.collect()}
    for k in range(1, passes + 1):
        want = {g: len(c) for g, c in as_sets(states[k]).items()}
        for g in ("a", "b"):
            assert got.get((g, k), 0) == want.get(g, 0)
