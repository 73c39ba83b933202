"""Neighbourhood operators over the 8 surrounding positions of each cell.

Everything here is sparse: a cell tells only the positions around it, those outside the grid's
extent are dropped before the shuffle, and one hash aggregate gives, per position, ``n``
(occupied neighbours) and ``occupied`` (whether the position itself is a cell). Rules, counts,
buffers and edges are all read off that single aggregate, so a pass costs one shuffle and
never joins the cells back.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.operators.grid import KEY, band_of, inside_extent
from gridspark.session import materialize, shuffle_tasks

# Neighbourhood rules as (fill, keep): an empty position with n in fill becomes a cell, a
# cell with n in keep stays. b3s23 is the birth-on-3 / survive-on-2-or-3 rule; the others
# are binary morphology on the 8-neighbourhood.
PRESETS: dict[str, tuple[tuple[int, ...], tuple[int, ...]]] = {
    "b3s23": ((3,), (2, 3)),
    "despeckle": ((), (1, 2, 3, 4, 5, 6, 7, 8)),
    "majority": ((5, 6, 7, 8), (4, 5, 6, 7, 8)),
    "dilate": ((1, 2, 3, 4, 5, 6, 7, 8), (0, 1, 2, 3, 4, 5, 6, 7, 8)),
    "erode": ((), (8,)),
}


def _offsets(include_self: bool) -> Column:
    items = [
        F.struct(
            F.lit(di).cast("long").alias("di"),
            F.lit(dj).cast("long").alias("dj"),
            F.lit(di == 0 and dj == 0).alias("is_self"),
        )
        for di in (-1, 0, 1)
        for dj in (-1, 0, 1)
        if include_self or (di, dj) != (0, 0)
    ]
    return F.array(*items)


def neighbor_expand(cells: DataFrame) -> DataFrame:
    """Each cell's eight surrounding positions: ``grid_id, src_i, src_j, i, j, v``.

    Positions outside the extent are kept, so this is an edge list for adjacency joins.
    """
    return cells.select(
        "grid_id",
        F.col("i").alias("src_i"),
        F.col("j").alias("src_j"),
        "v",
        F.inline(_offsets(False)),
    ).select(
        "grid_id",
        "src_i",
        "src_j",
        (F.col("src_i") + F.col("di")).alias("i"),
        (F.col("src_j") + F.col("dj")).alias("j"),
        "v",
    )


# Neighbouring columns counted together: with one more on either side they fill a long's 64 bits.
_BLOCK = 62


def _bits(name: str, which: int) -> Column:
    """How many of the columns ``at - 1`` to ``at + 1`` are cells in row mask ``name``, of those in ``which``."""
    return F.expr(f"bit_count(shiftrightunsigned({name}, at - 1) & {which}L)")


def neighborhood_stats(cells: DataFrame, keys: Sequence[str] = ("grid_id",), carry: Sequence[str] = ()) -> DataFrame:
    """Per extent position with a cell in its closed 3x3 neighbourhood: ``n`` and ``occupied``.

    ``cells`` needs the board ``keys`` (by default ``grid_id``), ``i, j, rows, cols``. The result
    keeps ``rows``, ``cols`` and the ``carry`` columns (constant per board) so it can feed the
    next pass.

    Each cell sets a bit for its own row and the rows above and below it. So the aggregate holds
    three masks per row and block of columns, not a row per position, however dense the cells are.
    """
    keys, carry = list(keys), list(carry)
    own_block = F.floor((F.col("j") - 1) / _BLOCK).cast("long")
    spread = cells.select(*keys, "i", "j", "rows", "cols", *carry, F.inline(_offsets(True)))
    spread = spread.select(
        *keys, *carry, "rows", "cols", "di", (F.col("i") + F.col("di")).alias("i"), "j", (own_block + F.col("dj")).alias("block")
    ).withColumn("bit", (F.col("j") - F.col("block") * _BLOCK).cast("int"))
    first = F.col("block") * _BLOCK + 1
    spread = spread.where(F.col("bit").between(0, _BLOCK + 1) & F.col("i").between(F.lit(1), F.col("rows")) & first.between(F.lit(1), F.col("cols")))
    mask = lambda di: F.bit_or(F.when(F.col("di") == di, F.expr("shiftleft(1L, bit)")).otherwise(F.lit(0).cast("long")))
    masks = spread.groupBy(*keys, *carry, "i", "block").agg(
        mask(1).alias("above"), mask(0).alias("own"), mask(-1).alias("below"), F.max("rows").alias("rows"), F.max("cols").alias("cols")
    )
    counted = masks.select("*", F.explode(F.sequence(F.lit(1), F.lit(_BLOCK))).alias("at")).select(
        *keys,
        "i",
        (F.col("block") * _BLOCK + F.col("at")).alias("j"),
        (_bits("above", 7) + _bits("own", 5) + _bits("below", 7)).cast("long").alias("n"),
        (_bits("own", 2) > 0).alias("occupied"),
        "rows",
        "cols",
        *carry,
    )
    return counted.where((F.col("occupied") | (F.col("n") > 0)) & (F.col("j") <= F.col("cols")))


# Side of the squares whose values are added up together.
_SQUARE = 64


def value_stats(cells: DataFrame) -> DataFrame:
    """Like ``neighborhood_stats``, with ``s``, the sum of the neighbours' ``v``, and ``own_v``, the position's own.

    Every cell tells nine positions its value. It first goes to the square it lies in, and to those
    beside it if it lies at the border. So each square is added up where its cells are, and only
    cells are shuffled. Adaptive execution doesn't merge these tasks, since each small cell becomes
    many rows.
    """
    partitions = shuffle_tasks(cells.sparkSession)
    square = lambda at: F.floor(at / _SQUARE).cast("long")
    touched = lambda c: F.explode(F.sequence(square(F.col(c) - 1), square(F.col(c) + 1)))
    near = cells.select(*KEY, "rows", "cols", "v", touched("i").alias("down")).select("*", touched("j").alias("right"))
    near = near.repartition(partitions, "grid_id", "down", "right")
    spread = near.select("grid_id", "down", "right", "i", "j", "rows", "cols", "v", F.inline(_offsets(True))).select(
        "grid_id", "down", "right", (F.col("i") + F.col("di")).alias("i"), (F.col("j") + F.col("dj")).alias("j"), "is_self", "rows", "cols", "v"
    )
    spread = spread.where(
        inside_extent(F.col("i"), F.col("j"), F.col("rows"), F.col("cols"))
        & (square(F.col("i")) == F.col("down")) & (square(F.col("j")) == F.col("right"))
    )
    return spread.groupBy("grid_id", "down", "right", "i", "j").agg(
        F.count_if(~F.col("is_self")).alias("n"),
        F.bool_or("is_self").alias("occupied"),
        F.max("rows").alias("rows"),
        F.max("cols").alias("cols"),
        F.coalesce(F.sum(F.when(~F.col("is_self"), F.col("v"))), F.lit(0)).cast("long").alias("s"),
        F.coalesce(F.max(F.when(F.col("is_self"), F.col("v"))), F.lit(0)).cast("long").alias("own_v"),
    ).drop("down", "right")


def _in(col: Column, values: Iterable[int]) -> Column:
    values = list(values)
    return col.isin(values) if values else F.lit(False)


def rule_condition(fill: Sequence[int], keep: Sequence[int]) -> Column:
    """Whether a position of ``neighborhood_stats`` is a cell after one pass of the rule."""
    if 0 in fill:
        raise ValueError("0 in fill would turn every empty position of the extent into a cell")
    return (F.col("occupied") & _in(F.col("n"), keep)) | (~F.col("occupied") & _in(F.col("n"), fill))


def neighborhood_filter(
    cells: DataFrame,
    fill: Sequence[int],
    keep: Sequence[int],
    keys: Sequence[str] = ("grid_id",),
) -> DataFrame:
    """One synchronous pass of a (fill, keep) rule: the new cells with their extent columns."""
    stats = neighborhood_stats(cells, keys=keys)
    return stats.where(rule_condition(fill, keep)).select(*keys, "i", "j", "rows", "cols")


def _cut(df: DataFrame) -> DataFrame:
    return materialize(df)


def neighborhood_refine(
    cells: DataFrame,
    passes: Sequence[tuple[Sequence[int], Sequence[int]]],
    checkpoint_every: int = 4,
    keys: Sequence[str] = ("grid_id",),
) -> DataFrame:
    """Apply ``(fill, keep)`` passes in order, each to the previous result.

    The plan grows by one aggregate per pass; every ``checkpoint_every`` passes it is cut
    with a reliable checkpoint, which also bounds recomputation after a lost executor.
    """
    return pass_states(cells, passes, checkpoint_every, keys)[-1]


def pass_states(
    cells: DataFrame,
    passes: Sequence[tuple[Sequence[int], Sequence[int]]],
    checkpoint_every: int = 4,
    keys: Sequence[str] = ("grid_id",),
) -> list[DataFrame]:
    """The states before and after each pass: ``[S0, S1, ..., Sk]``.

    Every ``checkpoint_every``-th state is a reliable checkpoint, so the later states and
    anything computed from several of them read it instead of recomputing the chain.
    """
    states = [cells.select(*keys, "i", "j", "rows", "cols")]
    for number, (fill, keep) in enumerate(passes, start=1):
        state = neighborhood_filter(states[-1], fill, keep, keys)
        if checkpoint_every and number % checkpoint_every == 0:
            state = _cut(state)
        states.append(state)
    return states


def neighbor_count(cells: DataFrame) -> DataFrame:
    """Occupied neighbours ``n`` of every extent position that has at least one."""
    return neighborhood_stats(cells).where(F.col("n") > 0).select(*KEY, "n")


def focal_sparse(cells: DataFrame) -> DataFrame:
    """Own ``v`` and neighbour sum ``s`` of every position where either is non-zero."""
    stats = value_stats(cells)
    return stats.select(*KEY, F.col("own_v").alias("v"), "s", "rows", "cols")


def cell_membership(probe: DataFrame, cells: DataFrame, how: str) -> DataFrame:
    """Test probe positions against cells on ``(grid_id, i, j)``.

    ``how='flag'`` adds ``occupied``, ``'semi'`` keeps positions that are cells and
    ``'anti'`` keeps the others. Both sides are already hash-partitioned on the key when they
    come from aggregates, so the join adds no shuffle.
    """
    keys = cells.select(*KEY)
    if how == "flag":
        marked = keys.withColumn("occupied", F.lit(True))
        return probe.join(marked, KEY, "left").withColumn(
            "occupied", F.coalesce(F.col("occupied"), F.lit(False))
        )
    if how == "semi":
        return probe.join(keys, KEY, "left_semi")
    if how == "anti":
        return probe.join(keys, KEY, "left_anti")
    raise ValueError(f"unknown membership mode {how!r}")


def isolated_cells(cells: DataFrame) -> DataFrame:
    """Cells with no occupied neighbour, with their ``v``."""
    stats = value_stats(cells)
    return stats.where(F.col("occupied") & (F.col("n") == 0)).select(*KEY, F.col("own_v").alias("v"))


def edge_cells(cells: DataFrame) -> DataFrame:
    """Cells with at least one neighbour position that is not a cell, with ``n`` cells."""
    stats = neighborhood_stats(cells)
    return stats.where(F.col("occupied") & (F.col("n") < 8)).select(*KEY, "n")


def buffer_ring(cells: DataFrame) -> DataFrame:
    """Empty extent positions with at least one neighbouring cell, with that count ``n``."""
    stats = neighborhood_stats(cells)
    return stats.where(~F.col("occupied") & (F.col("n") > 0)).select(*KEY, "n")


def generation_changes(cells: DataFrame, fill: Sequence[int], keep: Sequence[int]) -> DataFrame:
    """Births and deaths of one pass, read from the same aggregate that applies the rule."""
    stats = neighborhood_stats(cells)
    after = rule_condition(fill, keep)
    change = F.when(after & ~F.col("occupied"), "birth").when(~after & F.col("occupied"), "death")
    return stats.select(*KEY, change.alias("change")).where(F.col("change").isNotNull())


def banded_filter(band_rows: DataFrame, fill: Sequence[int], keep: Sequence[int]) -> DataFrame:
    """One pass of a rule inside each row band alone, kept for the rows the band owns.

    ``band_rows`` has ``grid_id, i, j, band, is_halo, rows, cols`` plus the band geometry
    ``h`` and ``b``. A band sees only its own rows, owned and halo, and writes only owned
    rows; the aggregate is keyed by band, so bands never exchange data.
    """
    stats = neighborhood_stats(band_rows, keys=["grid_id", "band"], carry=["h", "b"])
    owned = band_of(F.col("i"), F.col("h"), F.col("b")) == F.col("band")
    return stats.where(owned & rule_condition(fill, keep)).select(*KEY, "band")
