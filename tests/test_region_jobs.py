"""Jobs on the regions of masks, against plain Python over whole small tables and hand-made cells."""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd
import pyarrow as pa
import pytest

from gridspark.operators.holes import enclosed_holes
from gridspark.operators.neighborhood import PRESETS
from gridspark.operators import outlines as outline_operators
from gridspark.operators.outlines import region_outlines
from gridspark.operators import regions as region_operators
from gridspark.operators.regions import _label_sorted_tiles, _tile_labeller, region_labels, region_labels_by_cells
from gridspark.operators.shapes import region_changes, shape_census
from gridspark.plans import grid_jobs
from gridspark.plans.sql import sql_by_query
from tests.compare import duckdb_over

AROUND = [(a, b) for a in (-1, 0, 1) for b in (-1, 0, 1)]
CELLS = "grid_id string, i long, j long"


def rows(df) -> set[tuple]:
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(set(got))
    return set(got)


def regions(cells: set) -> dict[tuple, set]:
    """The 8-connected regions of some positions, by their first position."""
    left, found = set(cells), {}
    for first in sorted(cells):
        if first in left:
            left.discard(first)
            members, todo = {first}, [first]
            while todo:
                i, j = todo.pop()
                near = {(i + a, j + b) for a, b in AROUND} & left
                left -= near
                members |= near
                todo += near
            found[first] = members
    return found


def masks(data_dir: str) -> dict[str, set]:
    found = defaultdict(set)
    for grid, i, j, *_ in duckdb_over(data_dir).execute(sql_by_query()["cell_ingest"]).fetchall():
        found[grid].add((i, j))
    return found


def shape(cells: set) -> tuple:
    """The smallest of the eight ways to lay the cells at the origin."""
    ways = []
    for turn in (lambda i, j: (i, j), lambda i, j: (j, i)):
        for a in (1, -1):
            for b in (1, -1):
                moved = [(a * i, b * j) for i, j in (turn(*c) for c in cells)]
                top, left = min(i for i, _ in moved), min(j for _, j in moved)
                ways.append(tuple(sorted((i - top, j - left) for i, j in moved)))
    return min(ways)


def census(found: dict[str, set]) -> set[tuple]:
    by_shape = defaultdict(list)
    for grid, cells in found.items():
        for first, members in regions(cells).items():
            by_shape[shape(members)].append((grid, *first))
    counted = set()
    for cells, examples in by_shape.items():
        sides = sorted((max(i for i, _ in cells) + 1, max(j for _, j in cells) + 1))
        counted.add((*min(examples), len(cells), *sides, len(examples), len({g for g, *_ in examples})))
    return counted


GLIDER = [(1, 2), (2, 3), (3, 1), (3, 2), (3, 3)]


def test_a_shape_counts_alike_however_it_lies(spark):
    """Turned, mirrored, and across the corner of four tiles; two of the shapes have equal boxes and sizes."""
    placed = {
        "a": {*GLIDER, *((20 - i, 30 + j) for i, j in GLIDER), *((j + 6, i + 6) for i, j in GLIDER), (40, 40), (50, 50)},
        "b": {*((i + 100, 90 - j) for i, j in GLIDER), (1, 1), (1, 2), (1, 3), (2, 1), (3, 2), (9, 9), (9, 11), (10, 10), (8, 10)},
    }
    cells = spark.createDataFrame([(g, i, j) for g, mask in placed.items() for i, j in mask], CELLS)
    got = rows(shape_census(region_labels(cells, tile=8)))
    assert got == census(placed)
    assert {(cells, regions, grids) for *_, cells, _, _, regions, grids in got} == {(5, 5, 2), (1, 2, 1), (4, 1, 1)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_pattern_census(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert rows(grid_jobs.pattern_census(spark, data_dir)) == census(masks(data_dir))


def history(states: list[set]) -> set[tuple]:
    found = [regions(s) for s in states]
    shared = lambda region, others: sum(bool(region & o) for o in others.values())
    return {
        (n, *first, len(cells), None if n == 0 else shared(cells, found[n - 1]), None if n == len(found) - 1 else shared(cells, found[n + 1]))
        for n, state in enumerate(found) for first, cells in state.items()
    }


def test_merges_splits_births_and_ends(spark):
    states = [
        {(1, 1), (1, 3), (5, 5)},
        {(1, 1), (1, 2), (1, 3), (7, 7)},
        {(1, 1), (1, 3), (7, 7), (7, 8)},
    ]
    labelled = [("g", n, i, j, *first) for n, state in enumerate(states) for first, cells in regions(state).items() for i, j in cells]
    df = spark.createDataFrame(labelled, "grid_id string, pass int, i long, j long, region_i long, region_j long")
    got = {r[1:] for r in rows(region_changes(df, 2))}
    assert got == history(states)
    assert {(0, 5, 5, 1, None, 0), (1, 1, 1, 3, 2, 2), (1, 7, 7, 1, 0, 1)} <= got


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_region_history(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duckdb_over(data_dir)
    extents = {g: (r, c, (rule or "").strip().lower()) for g, r, c, rule in con.execute("SELECT grid_id, rows, cols, rule FROM grids").fetchall()}
    want = set()
    for grid, cells in masks(data_dir).items():
        height, width, rule = extents[grid]
        if rule not in PRESETS:
            continue
        (fill, keep), states = PRESETS[rule], [cells]
        for _ in range(3):
            near = Counter((i + a, j + b) for i, j in states[-1] for a, b in AROUND if (a or b) and 1 <= i + a <= height and 1 <= j + b <= width)
            states.append({c for c in near.keys() | states[-1] if near[c] in (keep if c in states[-1] else fill)})
        want |= {(grid, *row) for row in history(states)}
    assert rows(grid_jobs.region_history(spark, data_dir)) == want


def drawn(text: str) -> set:
    """The positions of a drawing's marks, from (1, 1)."""
    return {(i, j) for i, line in enumerate(text.split("/"), 1) for j, mark in enumerate(line, 1) if mark == "#"}


DRAWINGS = {
    "ring": drawn("###/#.#/###"),
    "touching": drawn("#.#/.#./#.#"),
    "open corner": drawn(".###/#..#/####"),
    "nested": drawn("#######/#.....#/#.###.#/#.#.#.#/#.###.#/#.....#/#######/......."),
    "two holes": drawn("#####/#.#.#/##.##/#####"),
    "bay": drawn("###/#../###"),
    "border": drawn("#.#/###"),
    "far rows": drawn("###/#.#/.../###"),
    "lone": {(2, 3)},
    "comb": {(i, j) for i in range(1, 40) for j in range(1, 60) if i == 1 or j % 2 or (i == 39 and j % 4 == 0)},
}


def outlines(cells: set) -> set[tuple]:
    """Walks around each region: left where it can, then ahead, then right."""
    ahead, corner = [(0, 1), (1, 0), (0, -1), (-1, 0)], [(0, 0), (0, 1), (1, 1), (1, 0)]
    found = set()
    for first, members in regions(cells).items():
        left = {(i, j, d) for i, j in members for d in range(4) if (i + ahead[d - 1][0], j + ahead[d - 1][1]) not in members}
        while left:
            i, j, d = start = min(left, key=lambda s: (s[0] + corner[s[2]][0], s[1] + corner[s[2]][1]))
            ring, before = [], None
            while (i, j, d) in left:
                left.remove((i, j, d))
                if d != before:
                    ring.append((i + corner[d][0], j + corner[d][1]))
                before, (a, b), (c, e) = d, ahead[d], ahead[d - 1]
                if (i + a + c, j + b + e) in members:
                    i, j, d = i + a + c, j + b + e, (d - 1) % 4
                elif (i + a, j + b) in members:
                    i, j = i + a, j + b
                else:
                    d = (d + 1) % 4
            assert (i, j, d) == start
            found |= {(*first, *ring[0], n, *point, ring[0] != first) for n, point in enumerate(ring)}
    return found


def area(ring: list[tuple]) -> float:
    return sum(k * j - i * l for (i, j), (k, l) in zip(ring, ring[1:] + ring[:1])) / 2


def test_outlines_of_drawings(spark):
    cells = spark.createDataFrame([(g, i, j) for g, mask in DRAWINGS.items() for i, j in mask], CELLS)
    got = rows(region_outlines(region_labels(cells, tile=8)))
    assert got == {(g, *row) for g, mask in DRAWINGS.items() for row in outlines(mask)}
    assert {r[5:] for r in got if r[0] == "lone"} == {(0, 2, 3, False), (1, 2, 4, False), (2, 3, 4, False), (3, 3, 3, False)}
    rings = defaultdict(list)
    for g, *_, ring_i, ring_j, _, i, j, _ in sorted(got):
        rings[g, ring_i, ring_j].append((i, j))
    for g, mask in DRAWINGS.items():
        assert sum(area(ring) for (grid, *_), ring in rings.items() if grid == g) == len(mask)


def holes(cells: set, height: int, width: int) -> set[tuple]:
    left, found = {(i, j) for i in range(1, height + 1) for j in range(1, width + 1)} - cells, set()
    region = {c: first for first, members in regions(cells).items() for c in members}
    for first in sorted(left):
        if first in left:
            left.discard(first)
            members, todo = {first}, [first]
            while todo:
                i, j = todo.pop()
                near = {(i + 1, j), (i - 1, j), (i, j + 1), (i, j - 1)} & left
                left -= near
                members |= near
                todo += near
            i, j = [x for x, _ in members], [x for _, x in members]
            if min(i) > 1 and min(j) > 1 and max(i) < height and max(j) < width:
                found.add((*first, *region[first[0] - 1, first[1]], len(members), min(i), max(i), min(j), max(j)))
    return found


def test_holes_of_drawings(spark):
    sizes = {g: (max(i for i, _ in mask) + (g == "border"), max(j for _, j in mask)) for g, mask in DRAWINGS.items()}
    cells = spark.createDataFrame([(g, i, j, *sizes[g]) for g, mask in DRAWINGS.items() for i, j in mask], f"{CELLS}, rows long, cols long")
    got = rows(enclosed_holes(cells, region_labels(cells.select("grid_id", "i", "j"), tile=8)))
    assert got == {(g, *row) for g, mask in DRAWINGS.items() for row in holes(mask, *sizes[g])}
    assert Counter(g for g, *_ in got) == {"ring": 1, "open corner": 1, "nested": 2, "two holes": 3, "comb": 14}


def test_rings_inside_a_tile_are_finished_there(spark, monkeypatch):
    """Only rings that cross tiles are put in order round by round, and give the same corners."""
    drawn = [(g, i, j) for g, mask in DRAWINGS.items() for i, j in mask]
    labelled = region_labels(spark.createDataFrame(drawn, "grid_id string, i bigint, j bigint"))
    expected = {(g, *row) for g, mask in DRAWINGS.items() for row in outlines(mask)}
    chains, order = [], outline_operators.ring_order
    monkeypatch.setattr(outline_operators, "ring_order", lambda found: chains.append(found.count()) or order(found))
    assert rows(region_outlines(labelled)) == rows(region_outlines(labelled, tile=3)) == expected
    assert chains[0] == 0 < chains[1]


def test_outlines_and_holes_of_a_whole_table(spark, odd_dir):
    found = masks(odd_dir)
    assert rows(grid_jobs.mask_outlines(spark, odd_dir)) == {(g, *row) for g, mask in found.items() for row in outlines(mask)}
    extents = {g: (r, c) for g, r, c in duckdb_over(odd_dir).execute("SELECT grid_id, rows, cols FROM grids").fetchall()}
    small = {g for g in found if extents[g][0] * extents[g][1] < 100_000}
    got = {r for r in rows(grid_jobs.enclosed_holes(spark, odd_dir)) if r[0] in small}
    assert got == {(g, *row) for g in small for row in holes(found[g], *extents[g])}


def test_labelling_a_tile_takes_its_cells_not_its_positions():
    """Two lone cells in opposite corners of a huge tile, and a winding region between them."""
    side = 10**6
    bend = [(500, 7), (501, 8), (502, 7), (502, 6), (503, 5)]
    cells = pd.DataFrame([(side, side), *reversed(bend), (1, 1)], columns=["i", "j"])
    labelled = _tile_labeller(side)(cells)
    found = {(r.i, r.j): (r.li, r.lj) for r in labelled.itertuples()}
    assert found == {(1, 1): (1, 1), (side, side): (side, side)} | dict.fromkeys(bend, (500, 7))


def test_many_small_tiles_are_labelled_in_one_call(spark, monkeypatch):
    """Tiles share calls, also where one goes on in the next batch, and keep their regions apart."""
    drawn = [(f"{g} {n}", i, j) for n in range(3) for g, mask in DRAWINGS.items() for i, j in mask]
    cells = spark.createDataFrame(drawn, "grid_id string, i bigint, j bigint")
    expected = rows(region_labels_by_cells(cells))
    assert rows(region_labels(cells, tile=4)) == expected
    monkeypatch.setattr(region_operators, "_CELLS_AT_ONCE", 5)
    assert rows(region_labels(cells, tile=4)) == expected
    one_row = [pa.RecordBatch.from_pylist([{"grid_id": "g", "ti": t, "tj": 0, "i": 4 * t + 1, "j": j}]) for t in range(3) for j in (1, 2, 4)]
    calls = {at_once: list(_label_sorted_tiles(4, at_once)(iter(one_row))) for at_once in (4, 100)}
    for found in calls.values():
        got = [(r["i"], r["j"], r["li"], r["lj"]) for r in pa.Table.from_batches(found).to_pylist()]
        assert got == [(4 * t + 1, j, 4 * t + 1, 1 if j < 4 else 4) for t in range(3) for j in (1, 2, 4)]
