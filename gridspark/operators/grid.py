"""Grid operators: turn records into cells of a grid's extent, and reshape cell tables.

A *cells* DataFrame has one row per occupied position ``(grid_id, i, j)``: ``i`` is the row
and ``j`` the column, both 1-based. Operators that need a grid's extent expect the columns
``rows`` and ``cols`` on every cell row; ``valid_cells`` attaches them, so no operator has to
join the catalogue again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions.columns import pow2, smallest_pow2_exponent
from gridspark.session import materialize

KEY = ["grid_id", "i", "j"]

# Quarantine reasons of ``classify_records``, in the order they are tested.
REASONS = ["null_key", "unknown_grid", "bad_extent", "outside_extent"]


def usable_extent(rows: Column, cols: Column) -> Column:
    """True for an extent with non-null positive ``rows`` and ``cols``."""
    return rows.isNotNull() & cols.isNotNull() & (rows > 0) & (cols > 0)


def inside_extent(i: Column, j: Column, rows: Column, cols: Column) -> Column:
    """True when ``(i, j)`` lies in ``1..rows x 1..cols``."""
    return i.between(F.lit(1), rows) & j.between(F.lit(1), cols)


def grid_cells(df: DataFrame, grid_id: Column, i: Column, j: Column) -> DataFrame:
    """Occupied cells of arbitrary records: ``(grid_id, i, j, v)`` with ``v`` the record count.

    Records with a null key are dropped. The count is aggregated map-side first, so a hot
    cell costs one row per task in the shuffle.
    """
    keyed = df.select(grid_id.alias("grid_id"), i.cast("long").alias("i"), j.cast("long").alias("j"))
    return (
        keyed.where(F.col("grid_id").isNotNull() & F.col("i").isNotNull() & F.col("j").isNotNull())
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("v"))
    )


def grid_clip(cells: DataFrame, rows: Column | int, cols: Column | int) -> DataFrame:
    """Keep cells with ``1 <= i <= rows`` and ``1 <= j <= cols``."""
    rows_c = rows if isinstance(rows, Column) else F.lit(rows)
    cols_c = cols if isinstance(cols, Column) else F.lit(cols)
    return cells.where(inside_extent(F.col("i"), F.col("j"), rows_c, cols_c))


def classify_records(records: DataFrame, grids: DataFrame) -> DataFrame:
    """Records with their grid's extent and rule, and a quarantine ``reason``.

    ``reason`` is null for a valid record, else the first of ``REASONS`` that applies; it
    depends only on ``grid_id, i, j``, so ``records`` may also be counts per position.

    The catalogue join is an equi-join on ``grid_id``. Spark broadcasts the catalogue only
    while its measured size is under the broadcast threshold. Otherwise it sort-merges, and
    the result stays partitioned by ``grid_id``: callers that aggregate further repartition
    it by position, so a hot grid is spread over all tasks.
    """
    catalogue = grids.select(
        "grid_id", "rows", "cols", "rule", F.lit(True).alias("in_catalog")
    )
    joined = records.join(catalogue, "grid_id", "left")
    reason = (
        F.when(F.col("grid_id").isNull() | F.col("i").isNull() | F.col("j").isNull(), "null_key")
        .when(F.col("in_catalog").isNull(), "unknown_grid")
        .when(~usable_extent(F.col("rows"), F.col("cols")), "bad_extent")
        .when(~inside_extent(F.col("i"), F.col("j"), F.col("rows"), F.col("cols")), "outside_extent")
    )
    return joined.withColumn("reason", reason).withColumn("in_catalog", F.coalesce("in_catalog", F.lit(False)))


def classified_positions(records: DataFrame, grids: DataFrame) -> DataFrame:
    """Distinct records counted per position, classified, and partitioned by position.

    Copies of a ``record_id`` are identical, so a plain ``distinct`` over the few columns
    needed keeps one of them. ``v`` counts records and ``w_sum`` sums their weight, null
    counting 0. Counting comes before the catalogue join, so the join sees each position once.
    """
    weight = F.coalesce(F.col("w"), F.lit(0)) if "w" in records.columns else F.lit(0)
    kept = [c for c in ("record_id", *KEY, "w") if c in records.columns]
    counted = records.select(*kept).distinct().groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("v"), F.sum(weight).cast("long").alias("w_sum")
    )
    return classify_records(counted, grids).repartition(*KEY)


def valid_cells(records: DataFrame, grids: DataFrame) -> DataFrame:
    """Cells of the valid records: ``grid_id, i, j, v, w_sum`` and the grid's ``rows, cols, rule``."""
    positions = classified_positions(records, grids).where(F.col("reason").isNull())
    return positions.select(*KEY, "v", "w_sum", "rows", "cols", "rule")


def invalid_records(records: DataFrame, grids: DataFrame) -> DataFrame:
    """Every invalid record once, whole, with its ``reason``. Valid ones are left out before copies are dropped."""
    classified = classify_records(records, grids).where(F.col("reason").isNotNull())
    return classified.select(*records.columns, "reason").distinct()


# Positions generated at a time, so that a very wide or tall grid needs no long array.
_BLOCK = 4096


def _in_blocks(df: DataFrame, length: str, block: str) -> DataFrame:
    """One row per block of ``_BLOCK`` positions of ``1..length``, numbered from 0 in ``block``."""
    last = F.floor((F.col(length) - 1) / _BLOCK).cast("long")
    groups = df.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(last / _BLOCK).cast("long"))).alias("_group"))
    start = F.col("_group") * _BLOCK
    return groups.select("*", F.explode(F.sequence(start, F.least(last, start + _BLOCK - 1))).alias(block)).drop("_group")


def _block_positions(length: str, block: str) -> Column:
    start = F.col(block) * _BLOCK
    return F.sequence(start + 1, F.least(F.col(length), start + _BLOCK))


def densify(sparse: DataFrame, value_cols: list[str], partitions: int) -> DataFrame:
    """Complete each grid's positions: ``sparse`` rows plus zero rows for every gap.

    ``sparse`` has ``grid_id, i, j, rows, cols`` and ``value_cols``, positions inside the
    extent and unique per key. Only grids present in ``sparse`` are completed. Each row
    stripe, a block of neighbouring columns of one row, collects its occupied columns, and
    the zero rows of the gaps between them are generated next to it, so the dense output is
    never shuffled. Stripes are hash-spread over ``partitions`` tasks, which adaptive execution
    does not merge, because each small stripe row expands into a whole raster row. The
    sparse rows are read three times, so they are written once first; they are small
    next to the dense output.
    """
    sparse = materialize(sparse.select(*KEY, "rows", "cols", *value_cols))
    extents = sparse.groupBy("grid_id").agg(F.max("rows").alias("rows"), F.max("cols").alias("cols"))
    rows = _in_blocks(extents, "rows", "row_block")
    rows = rows.select("grid_id", "cols", F.explode(_block_positions("rows", "row_block")).alias("i"))
    stripes = _in_blocks(rows, "cols", "block").withColumn("j", F.lit(None).cast("long"))
    occupied = sparse.select(
        "grid_id", F.lit(None).cast("long").alias("cols"), "i", F.floor((F.col("j") - 1) / _BLOCK).cast("long").alias("block"), "j"
    )
    stripe = ["grid_id", "i", "block"]
    per_stripe = (
        stripes.unionByName(occupied)
        .repartition(partitions, *stripe)
        .groupBy(*stripe)
        .agg(F.max("cols").alias("cols"), F.collect_list("j").alias("js"))
    )
    first = F.col("block") * _BLOCK + 1
    last = F.least(F.col("cols"), first + _BLOCK - 1)
    ends = per_stripe.select("grid_id", "i", F.sort_array(F.concat(F.array(first - 1), "js", F.array(last + 1))).alias("ends"))
    # From each occupied column, or the one before the stripe, to the next.
    gaps = ends.select("grid_id", "i", "ends", F.posexplode("ends")).select(
        "grid_id", "i", (F.col("col") + 1).alias("start"), (F.get("ends", F.col("pos") + 1) - 1).alias("end")
    )
    zeros = gaps.where("start <= end").select(
        "grid_id", "i", F.explode(F.sequence("start", "end")).alias("j"), *[F.lit(0).cast("long").alias(c) for c in value_cols]
    )
    return sparse.select(*KEY, *value_cols).unionByName(zeros)


def linear_index(cells: DataFrame) -> DataFrame:
    """Add ``idx = i*(cols+2) + j``: the offset in a row-major raster with a zero border."""
    return cells.withColumn("idx", F.col("i") * (F.col("cols") + F.lit(2)) + F.col("j"))


def from_linear_index(df: DataFrame) -> DataFrame:
    """Inverse of ``linear_index`` using the grid's ``cols``: ``i = idx div (cols+2)``."""
    width = F.col("cols") + F.lit(2)
    return df.withColumn("i", F.floor(F.col("idx") / width).cast("long")).withColumn(
        "j", F.pmod(F.col("idx"), width)
    )


def band_of(i: Column, h: Column, b: Column) -> Column:
    """Band owning row ``i``: ``min((i-1) div h, b-1)``, so the last band takes the rest."""
    return F.least(F.floor((i - F.lit(1)) / h).cast("int"), (b - F.lit(1)).cast("int"))


def grid_bands(cells: DataFrame, bands: int) -> DataFrame:
    """Cut each grid into row bands that overlap by one halo row.

    Per grid ``b = min(bands, rows)`` and ``h = rows div b``. Every cell gives a row in its
    owning band with ``is_halo = false`` and one with ``is_halo = true`` in each other band
    that owns row ``i-1`` or ``i+1``. Narrow: no shuffle.
    """
    if bands < 1:
        raise ValueError("bands must be at least 1")
    b = F.least(F.lit(bands).cast("long"), F.col("rows"))
    h = F.floor(F.col("rows") / b)
    own = band_of(F.col("i"), h, b)
    above = F.when(F.col("i") > 1, band_of(F.col("i") - 1, h, b))
    below = F.when(F.col("i") < F.col("rows"), band_of(F.col("i") + 1, h, b))
    halos = F.array_distinct(F.filter(F.array(above, below), lambda x: x.isNotNull() & (x != own)))
    entries = F.array_union(
        F.array(F.struct(own.alias("band"), F.lit(False).alias("is_halo"))),
        F.transform(halos, lambda x: F.struct(x.alias("band"), F.lit(True).alias("is_halo"))),
    )
    return cells.select("*", F.inline(entries))


def extent_profile(cells: DataFrame, pmin: int, pmax: int) -> DataFrame:
    """Cells and summed ``v`` in the square windows ``[1, 2^p]^2`` for ``p`` in ``pmin..pmax``.

    Cells are first bucketed by the smallest window that holds them, so the aggregate
    shuffles at most 63 rows per grid; the per-``p`` totals are then running sums over those
    few buckets.
    """
    if not 0 <= pmin <= 62 or not 0 <= pmax <= 62:
        raise ValueError("pmin and pmax must lie in 0..62")
    spark = cells.sparkSession
    if pmin > pmax:
        return spark.createDataFrame(
            [], "grid_id string, p int, side bigint, cells bigint, total bigint"
        )
    fit = smallest_pow2_exponent(F.greatest(F.col("i"), F.col("j")))
    buckets = (
        cells.where((F.col("i") >= 1) & (F.col("j") >= 1))
        .withColumn("p0", F.greatest(fit, F.lit(pmin)))
        .where(F.col("p0") <= pmax)
        .groupBy("grid_id", "p0")
        .agg(F.count(F.lit(1)).alias("cells"), F.sum("v").alias("total"))
    )
    return (
        buckets.select(
            "grid_id", "cells", "total", F.explode(F.sequence(F.col("p0"), F.lit(pmax))).alias("p")
        )
        .groupBy("grid_id", "p")
        .agg(F.sum("cells").cast("long").alias("cells"), F.sum("total").cast("long").alias("total"))
        .select(
            "grid_id",
            F.col("p").cast("int").alias("p"),
            pow2(F.col("p")).alias("side"),
            "cells",
            "total",
        )
    )


def coarsen_rollup(cells: DataFrame, tile: int) -> DataFrame:
    """Cell counts and ``v`` totals per ``tile x tile`` block, per grid and overall.

    One grouping-sets aggregate: ``level`` is ``tile``, ``grid`` or ``all``.
    """
    tiled = cells.select(
        "grid_id",
        F.floor((F.col("i") - 1) / tile).cast("long").alias("tile_i"),
        F.floor((F.col("j") - 1) / tile).cast("long").alias("tile_j"),
        "v",
    )
    rolled = tiled.groupingSets(
        [["grid_id", "tile_i", "tile_j"], ["grid_id"], []], "grid_id", "tile_i", "tile_j"
    ).agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("v").cast("long").alias("total"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "tile").when(F.col("gid") == 3, "grid").otherwise("all")
    return rolled.select(level.alias("level"), "grid_id", "tile_i", "tile_j", "cells", "total")


def extent_fit(records: DataFrame) -> DataFrame:
    """Bounding box of each grid's records and the smallest ``2^p`` board from the origin."""
    box = (
        records.where(F.col("grid_id").isNotNull())
        .groupBy("grid_id")
        .agg(
            F.min(F.when(F.col("j").isNotNull(), F.col("i"))).alias("min_i"),
            F.max(F.when(F.col("j").isNotNull(), F.col("i"))).alias("max_i"),
            F.min(F.when(F.col("i").isNotNull(), F.col("j"))).alias("min_j"),
            F.max(F.when(F.col("i").isNotNull(), F.col("j"))).alias("max_j"),
        )
    )
    p = smallest_pow2_exponent(F.greatest("max_i", "max_j"))
    ok = (F.col("min_i") >= 1) & (F.col("min_j") >= 1)
    p_fit = F.when(ok & (p <= 62), p).cast("int")
    return box.select(
        "grid_id", "min_i", "max_i", "min_j", "max_j",
        p_fit.alias("p_fit"),
        F.when(p_fit.isNotNull(), pow2(p_fit)).alias("side_fit"),
    )


def tile_pyramid(cells: DataFrame, max_level: int) -> DataFrame:
    """Cell counts and ``v`` totals per ``2^level`` square tile, for levels ``0..max_level``.

    Each cell is listed once per level and one aggregate sums them. The partial aggregate
    runs before the shuffle, so coarse levels collapse to one row per tile and task before
    anything moves; the shuffle carries at most the distinct tiles of each task.
    """
    if not 0 <= max_level <= 62:
        raise ValueError("max_level must lie in 0..62")
    levels = cells.select("grid_id", "i", "j", "v", F.explode(F.sequence(F.lit(0), F.lit(max_level))).alias("level"))
    side = pow2(F.col("level"))
    tiled = levels.select(
        "grid_id",
        F.col("level").cast("int").alias("level"),
        side.alias("tile_side"),
        F.floor((F.col("i") - 1) / side).cast("long").alias("tile_i"),
        F.floor((F.col("j") - 1) / side).cast("long").alias("tile_j"),
        "v",
    )
    return tiled.groupBy("grid_id", "level", "tile_side", "tile_i", "tile_j").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("v").cast("long").alias("total")
    )
