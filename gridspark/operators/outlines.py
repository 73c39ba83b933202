"""Outlines of regions as closed rings of corner points.

A ring walks along the sides between a region's cells and empty positions, with the cells on its
right. Which side follows is decided by the eight positions around a cell. So each tile of a grid
walks its own sides, and finishes the rings that lie in it.

Longer rings leave a chain in each tile they pass. Chains are put in order by pointer jumping: each
knows a stretch of the chains after it and the smallest point there, and doubles that stretch with
every round. Rings that have closed leave, so later rounds only hold the longest ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.session import materialize, shuffle_tasks

# Headings east, south, west and north as (down, right), each a right turn from the one before,
# and the corner of a cell where its side of that heading begins.
_AHEAD = [(0, 1), (1, 0), (0, -1), (-1, 0)]
_CORNER = [(0, 0), (0, 1), (1, 1), (1, 0)]


def _tile_walker(tile: int):
    """Walks the sides in one tile. It is self-contained, so it ships to Python workers by value.

    A side is named by the corner where it begins and its heading. Gives a row for each corner where
    a ring turns, and one with ``next`` for each chain of sides that leads into another tile.
    """
    ahead, corner = _AHEAD, _CORNER

    def run(pdf):
        import numpy as np
        import pandas as pd

        first = pdf.iloc[0]
        top, left = int(first["ti"]) * tile, int(first["tj"]) * tile
        row, col = (pdf["i"].to_numpy() - top + 1), (pdf["j"].to_numpy() - left + 1)
        # The tile begins at 2, after a row and column of its neighbours and an empty one.
        width, height = int(col.max()) + 2, int(row.max()) + 2
        place = row * width + col
        cell = np.zeros(width * height, bool)
        cell[place] = True
        inner = (row >= 2) & (row < tile + 2) & (col >= 2) & (col < tile + 2)
        steps = [down * width + right for down, right in ahead]
        sides, after, turns, owner = [], [], [], []
        for heading, step in enumerate(steps):
            beside = steps[heading - 1]
            own = np.flatnonzero(inner & ~cell[place + beside])
            at = place[own]
            turn_left, straight = cell[at + step + beside], cell[at + step]
            to = np.where(turn_left, at + step + beside, np.where(straight, at + step, at))
            way = np.where(turn_left, (heading - 1) % 4, np.where(straight, heading, (heading + 1) % 4))
            sides.append(at * 4 + heading)
            after.append(to * 4 + way)
            turns.append(~cell[at - step] | cell[at - step + beside])
            owner.append(own)
        sides, after, turns, owner = map(np.concatenate, (sides, after, turns, owner))
        if not len(sides):
            return pd.DataFrame({c: [] for c in columns}, dtype=object)
        # Corners in row-major order, then by heading; so are the sides from here on.
        corner_i, corner_j = (np.array([c[n] for c in corner]) for n in (0, 1))
        begin = lambda side: (side // 4 // width + corner_i[side % 4] + top - 1, side // 4 % width + corner_j[side % 4] + left - 1, side % 4)
        order = np.lexsort(begin(sides)[::-1])
        sides, after, turns, owner = sides[order], after[order], turns[order], owner[order]
        count = len(sides)
        number = np.full(width * height * 4, -1)
        number[sides] = np.arange(count)
        follows = number[after]
        rounds = range(count.bit_length())

        # The first turn from each side on, up to where its chain leaves the tile.
        low = np.where(turns, np.arange(count), count)
        end = np.where(follows < 0, np.arange(count), follows)
        for _ in rounds:
            low, end = np.minimum(low, low[end]), end[end]
        opened = follows[end] < 0
        # Turns before each side, from where its chain enters or its ring has its first turn.
        back = np.arange(count)
        inside = np.flatnonzero(follows >= 0)
        back[follows[inside]] = inside
        rings = np.flatnonzero(~opened & (low == np.arange(count)))
        back[rings] = rings
        seq = np.where(back != np.arange(count), turns[back], 0).astype(np.int64)
        for _ in rounds:
            seq, back = seq + seq[back], back[back]

        turning, leaving = np.flatnonzero(turns), np.flatnonzero(follows < 0)
        shown = np.concatenate([turning, leaving])
        chain, is_end = back[shown], np.arange(len(shown)) >= len(turning)
        has_turn = is_end & (low[chain] < count)
        lowest = np.where(has_turn, low[chain], 0)
        out = {"region_i": pdf["region_i"].to_numpy()[owner[shown]], "region_j": pdf["region_j"].to_numpy()[owner[shown]], "open": opened[shown]}
        names = {"point": begin(sides[shown]), "chain": begin(sides[chain]), "next": begin(np.where(is_end, after[shown], 0)), "low": begin(np.where(is_end, sides[lowest], 0))}
        for name, (i, j, heading) in names.items():
            out |= {f"{name}_i": i, f"{name}_j": j, f"{name}_h": heading}
        out |= {"is_end": is_end, "has_turn": has_turn, "low_at": seq[lowest], "seq": seq[shown] + (is_end & turns[shown])}
        out["grid_id"] = pd.Series([first["grid_id"]] * len(shown), dtype=object)
        return pd.DataFrame(out)[columns]

    columns = [c.split()[0] for c in _WALKED.split(", ")]
    return run


_WALKED = ", ".join(
    ["grid_id string", "region_i long", "region_j long", "open boolean", "is_end boolean", "has_turn boolean", "low_at long", "seq long"]
    + [f"{name}_{part} long" for name in ("point", "chain", "next", "low") for part in "ijh"]
)


def _name(of: str) -> Column:
    return F.struct(*(F.col(f"{of}_{part}").alias(name) for part, name in zip("ijh", ("i", "j", "heading"))))


def ring_order(chains: DataFrame) -> DataFrame:
    """Each chain's ring: its smallest turn ``first``, its ``length`` in turns, and ``steps``, the turns from the chain's start to ``first``.

    ``chains`` has ``grid_id, chain, next``, where following ``next`` leads back to the start, the number
    of a chain's ``turns``, the smallest of them, ``low`` (null without any), and its place ``low_at``.
    """
    following = chains.select("grid_id", F.col("chain").alias("next"), F.col("low").alias("first"), F.col("low_at").alias("steps"))
    state = materialize(chains.join(following, ["grid_id", "next"]).withColumns({"steps": F.col("turns") + F.col("steps")}))
    done = []
    while state.limit(1).count():
        closed = state.where(F.col("first") == F.col("low")).select("grid_id", "first", (F.col("steps") - F.col("low_at")).alias("length"))
        done.append(state.join(closed, ["grid_id", "first"]).select("grid_id", "chain", "first", "steps", "length"))
        later = state.select("grid_id", F.col("chain").alias("next"), F.struct("next", "first", "steps", "turns").alias("later"))
        nearer = F.col("later.first").isNull() | (F.col("first") <= F.col("later.first"))
        state = materialize(
            state.join(closed, ["grid_id", "first"], "left_anti").join(later, ["grid_id", "next"]).withColumns({
                "next": F.col("later.next"), "first": F.least("first", "later.first"),
                "steps": F.when(nearer, F.col("steps")).otherwise(F.col("turns") + F.col("later.steps")),
                "turns": F.col("turns") + F.col("later.turns"),
            }).drop("later")
        )
    return reduce(DataFrame.unionByName, done) if done else state.select("grid_id", "chain", "first", "steps", F.lit(1).alias("length"))


def region_outlines(labelled: DataFrame, tile: int = 256) -> DataFrame:
    """The rings around every region of ``labelled`` (``grid_id, i, j, region_i, region_j``).

    Cell ``(i, j)`` is the square from corner ``(i, j)`` to ``(i + 1, j + 1)``. One row per ring and
    corner where it turns: ``ring_i, ring_j`` is its first corner, ``seq`` the place from there, and
    ``hole`` tells inner rings from the outer one. Where cells touch at a corner only, the ring
    keeps them together and passes the corner twice.
    """
    # A cell also goes to the tiles beside it if it lies at the border.
    touched = lambda c: F.explode(F.sequence(F.floor((F.col(c) - 2) / tile).cast("long"), F.floor(F.col(c) / tile).cast("long")))
    near = labelled.select("grid_id", "i", "j", "region_i", "region_j", touched("i").alias("ti")).select("*", touched("j").alias("tj"))
    near = near.repartition(shuffle_tasks(labelled.sparkSession), "grid_id", "ti", "tj")
    walked = materialize(near.groupBy("grid_id", "ti", "tj").applyInPandas(_tile_walker(tile), _WALKED))
    chains = walked.where("is_end").select(
        "grid_id", _name("chain").alias("chain"), _name("next").alias("next"), F.col("seq").alias("turns"),
        F.when(F.col("has_turn"), _name("low")).alias("low"), F.when(F.col("has_turn"), F.col("low_at")).alias("low_at"),
    )
    turns = walked.where("NOT is_end").select("grid_id", "region_i", "region_j", "open", "seq", _name("chain").alias("chain"), _name("point").alias("point"))
    whole = turns.where("NOT open").withColumn("first", F.col("chain"))
    joined = turns.where("open").join(ring_order(chains), ["grid_id", "chain"]).withColumn("seq", F.pmod(F.col("seq") - F.col("steps"), "length"))
    rings = whole.unionByName(joined.select(*whole.columns))
    outer = (F.col("first.i") == F.col("region_i")) & (F.col("first.j") == F.col("region_j"))
    return rings.select(
        "grid_id", "region_i", "region_j", F.col("first.i").alias("ring_i"), F.col("first.j").alias("ring_j"), "seq", "point.i", "point.j", (~outer).alias("hole")
    )
