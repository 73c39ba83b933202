"""Batch jobs over gridded records: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the service's tables (``cell_records``, ``grids``, ``rule_presets``,
``cell_edits``). Cells are always derived the same way, by ``load_cells``: distinct records
that name a catalogue grid with a usable extent and lie inside it, counted per position.
Jobs that write tables put them below ``gridspark.session.output_dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from gridspark.functions.columns import pow2, strip_space
from gridspark.operators import grid as G
from gridspark.operators import neighborhood as N
from gridspark.operators.curve import read_window, write_along_curve
from gridspark.operators.distance import distance_to_cells
from gridspark.operators.holes import enclosed_holes as find_holes
from gridspark.operators.outlines import region_outlines
from gridspark.operators.regions import region_labels
from gridspark.operators.shapes import region_changes, shape_census
from gridspark.operators.tiles import tiled_passes
from gridspark.operators.window_sums import window_scores
from gridspark.session import fit_shuffles, materialize, output_dir, shuffle_tasks
from gridspark.sources.sinks import write_and_reload, write_parquet
from gridspark.sources.tables import read_table

KEY = G.KEY


def load_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of every catalogue grid, with ``v``, ``w_sum`` and the grid's extent and rule."""
    records = read_table(spark, data_dir, "cell_records").select("record_id", "grid_id", "i", "j", "w")
    grids = read_table(spark, data_dir, "grids")
    return G.valid_cells(fit_shuffles(records), grids)


def cell_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate records, quarantine the bad ones and write the cells table by grid.

    Cells come from the few columns they need. Only invalid records are read and kept whole.
    The cells are computed once into a plain table, which is returned, and the
    grid-partitioned table is written from it.
    """
    records = read_table(spark, data_dir, "cell_records")
    grids = read_table(spark, data_dir, "grids")
    out = output_dir(spark, "cell_ingest")
    write_parquet(
        G.invalid_records(records, grids), f"{out}/quarantine", partition_by=["reason"], cluster_by=["record_id"]
    )
    computed = materialize(load_cells(spark, data_dir).select(*KEY, "v", "w_sum"))
    write_parquet(computed, f"{out}/cells", partition_by=["grid_id"], cluster_by=["i", "j"])
    return computed


def grid_densify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every position of each grid that has cells, with ``v = 0`` where there is no cell."""
    cells = load_cells(spark, data_dir)
    return G.densify(cells.select(*KEY, "v", "rows", "cols"), ["v"], shuffle_tasks(spark))


def grid_linear_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's padded row-major offset ``idx = i*(cols+2) + j``."""
    cells = load_cells(spark, data_dir)
    return G.linear_index(cells).select(*KEY, "v", "idx")


def grid_from_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates recovered from ``(grid_id, idx, v)`` rows and each grid's ``cols``."""
    cells = load_cells(spark, data_dir)
    flat = G.linear_index(cells).select("grid_id", "idx", "v")
    grids = read_table(spark, data_dir, "grids").select("grid_id", "cols")
    return G.from_linear_index(flat.join(grids, "grid_id")).select(*KEY, "v")


def neighbor_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight neighbour positions per cell, as an edge list."""
    return N.neighbor_expand(load_cells(spark, data_dir))


def neighbor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied-neighbour count of every extent position with at least one."""
    return N.neighbor_count(load_cells(spark, data_dir))


def focal_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own ``v`` and the neighbours' summed ``v`` at every position of each grid with cells."""
    sparse = N.focal_sparse(load_cells(spark, data_dir))
    return G.densify(sparse, ["v", "s"], shuffle_tasks(spark))


def _membership(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    cells = materialize(load_cells(spark, data_dir).select(*KEY, "rows", "cols"))
    return N.cell_membership(N.neighbor_count(cells), cells, how)


def cell_membership_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour-count positions flagged with whether they are cells."""
    return _membership(spark, data_dir, "flag")


def cell_membership_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour-count positions that are cells."""
    return _membership(spark, data_dir, "semi")


def cell_membership_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour-count positions that are not cells."""
    return _membership(spark, data_dir, "anti")


def extent_profile(spark: SparkSession, data_dir: str, pmin: int = 3, pmax: int = 7) -> DataFrame:
    """Cells and record counts each grid's raw data places in ``[1, 2^p]^2`` windows."""
    records = read_table(spark, data_dir, "cell_records").select("record_id", "grid_id", "i", "j").distinct()
    cells = G.grid_cells(records, F.col("grid_id"), F.col("i"), F.col("j"))
    return G.extent_profile(cells, pmin, pmax)


def _filter(spark: SparkSession, data_dir: str, preset: str) -> DataFrame:
    fill, keep = N.PRESETS[preset]
    return N.neighborhood_filter(load_cells(spark, data_dir), fill, keep).select(*KEY)


def neighborhood_filter_b3s23(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pass of birth-on-3, survive-on-2-or-3."""
    return _filter(spark, data_dir, "b3s23")


def neighborhood_filter_despeckle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop cells without an occupied neighbour."""
    return _filter(spark, data_dir, "despeckle")


def neighborhood_filter_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """One majority smoothing pass."""
    return _filter(spark, data_dir, "majority")


def neighborhood_filter_dilate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer every mask by one cell inside its extent."""
    return _filter(spark, data_dir, "dilate")


def neighborhood_filter_erode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep cells whose eight neighbours are all cells."""
    return _filter(spark, data_dir, "erode")


def _refine(spark: SparkSession, data_dir: str, presets: list[str]) -> DataFrame:
    return N.neighborhood_refine(load_cells(spark, data_dir), [N.PRESETS[p] for p in presets]).select(*KEY)


def neighborhood_refine_majority(spark: SparkSession, data_dir: str, passes: int = 3) -> DataFrame:
    """Several majority passes in a row."""
    return _refine(spark, data_dir, ["majority"] * passes)


def neighborhood_refine_b3s23(spark: SparkSession, data_dir: str, passes: int = 4) -> DataFrame:
    """Several b3s23 passes in a row."""
    return _refine(spark, data_dir, ["b3s23"] * passes)


def neighborhood_refine_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morphological opening: erode, then dilate."""
    return _refine(spark, data_dir, ["erode", "dilate"])


def neighborhood_refine_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morphological closing: dilate, then erode."""
    return _refine(spark, data_dir, ["dilate", "erode"])


def _band_rows(cells: DataFrame, bands: int) -> DataFrame:
    return G.grid_bands(cells, bands)


def grid_bands(spark: SparkSession, data_dir: str, bands: int = 7) -> DataFrame:
    """Row bands with one halo row on each side, written by grid and band."""
    cells = load_cells(spark, data_dir)
    banded = _band_rows(cells, bands).select(*KEY, "v", "band", "is_halo")
    out = output_dir(spark, "grid_bands")
    computed = materialize(banded)
    write_parquet(computed, f"{out}/bands", partition_by=["grid_id", "band"], cluster_by=["i", "j"])
    return computed


def banded_neighborhood_filter(spark: SparkSession, data_dir: str, bands: int = 7) -> DataFrame:
    """One b3s23 pass per band from its own owned and halo rows."""
    cells = load_cells(spark, data_dir)
    b = F.least(F.lit(bands).cast("long"), F.col("rows"))
    rows = _band_rows(cells, bands).withColumn("b", b).withColumn("h", F.floor(F.col("rows") / F.col("b")))
    fill, keep = N.PRESETS["b3s23"]
    return N.banded_filter(rows, fill, keep)


def isolated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells with no occupied neighbour."""
    return N.isolated_cells(load_cells(spark, data_dir))


def mask_edge_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells on the boundary of their mask."""
    return N.edge_cells(load_cells(spark, data_dir))


def buffer_ring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty positions next to the mask."""
    return N.buffer_ring(load_cells(spark, data_dir))


def generation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births and deaths of one b3s23 pass."""
    fill, keep = N.PRESETS["b3s23"]
    return N.generation_changes(load_cells(spark, data_dir), fill, keep)


def focal_hotspots_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per grid, the ``k`` positions with the largest neighbour sum.

    A ``row_number() <= k`` window lets Spark insert a partial group limit before the
    shuffle, so at most ``k`` rows per grid and task cross the network.
    """
    sparse = N.focal_sparse(load_cells(spark, data_dir)).where(F.col("s") > 0)
    order = Window.partitionBy("grid_id").orderBy(F.col("s").desc(), F.col("i"), F.col("j"))
    ranked = sparse.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("grid_id", F.col("rank").cast("int").alias("rank"), "i", "j", "v", "s")


def grid_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid: raw rows, distinct records, repeats, null coordinates, outside, valid, cells."""
    records = read_table(spark, data_dir, "cell_records")
    grids = read_table(spark, data_dir, "grids")
    raw = records.where(F.col("grid_id").isNotNull()).groupBy("grid_id").agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    keyed = records.select("record_id", *KEY).where(F.col("grid_id").isNotNull())
    reason, v = F.col("reason"), F.col("v")
    per_record = G.classified_positions(keyed, grids).groupBy("grid_id").agg(
        F.sum("v").alias("records"),
        F.sum(F.when(reason == "null_key", v).otherwise(0)).alias("null_coord"),
        F.sum(F.when(reason.isNotNull() & (reason != "null_key"), v).otherwise(0)).alias("outside"),
        F.count_if(reason.isNull()).alias("cells"),
        F.max("in_catalog").alias("in_catalog"),
    )
    return (
        raw.join(per_record, "grid_id")
        .select(
            "grid_id",
            "raw_rows",
            "records",
            (F.col("raw_rows") - F.col("records")).alias("repeated"),
            "null_coord",
            "outside",
            (F.col("records") - F.col("null_coord") - F.col("outside")).alias("valid"),
            "cells",
            "in_catalog",
        )
    )


def grid_coarsen_rollup(spark: SparkSession, data_dir: str, tile: int = 16) -> DataFrame:
    """Cells and totals per 16 x 16 tile, per grid and overall, in one grouping-sets pass."""
    return G.coarsen_rollup(load_cells(spark, data_dir), tile)


def tile_pyramid(spark: SparkSession, data_dir: str, max_level: int = 6) -> DataFrame:
    """Cells and record counts per power-of-two tile at zoom levels ``0..max_level``.

    Level 0 is the cells themselves; each level up doubles the tile side, the layers a
    zoomable heat map of each grid reads.
    """
    return G.tile_pyramid(load_cells(spark, data_dir), max_level)


def grid_extent_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box of each grid's records and the smallest power-of-two board holding it."""
    return G.extent_fit(read_table(spark, data_dir, "cell_records"))


def approx_distinct_cells(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact record count and a HyperLogLog++ estimate of distinct positions per grid.

    ``rsd = 0.01`` keeps the estimate well inside 5% while each grid's sketch stays a few
    kilobytes, merged map-side, whatever the grid's size. A grid whose records all lack a
    coordinate has zeros.
    """
    records = read_table(spark, data_dir, "cell_records")
    placed = F.col("i").isNotNull() & F.col("j").isNotNull()
    return records.where(F.col("grid_id").isNotNull()).groupBy("grid_id").agg(
        F.count_if(placed).alias("records"),
        F.approx_count_distinct(F.when(placed, F.struct("i", "j")), rsd).cast("long").alias("approx_cells"),
    )


def mask_cleanup_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pass of each grid's own preset; grids with an unknown rule are written aside.

    The presets table is a handful of rows, so it is broadcast; the rule travels through
    the aggregate as a per-grid constant and picks its ``fill`` and ``keep`` afterwards.
    The tagged cells feed both outputs, so they are written once and read twice.
    """
    matched = materialize(_cells_with_preset(spark, data_dir))
    rejected = matched.where(F.col("known").isNull()).groupBy("grid_id").agg(F.first("rule").alias("rule"))
    out = output_dir(spark, "mask_cleanup_by_rule")
    write_parquet(rejected, f"{out}/rejected_grids")
    cleaned = _preset_pass(matched.where(F.col("known")), _presets(spark, data_dir))
    return write_and_reload(cleaned.select(*KEY), f"{out}/cells")


def _presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The handful of neighbourhood rules, by ``rule_clean``."""
    return F.broadcast(read_table(spark, data_dir, "rule_presets").select(F.col("rule").alias("rule_clean"), "fill", "keep"))


def _cells_with_preset(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cells with their grid's rule; ``known`` is null where it names no preset."""
    tagged = load_cells(spark, data_dir).select(*KEY, "rows", "cols", "rule", F.lower(strip_space(F.col("rule"))).alias("rule_clean"))
    return tagged.join(_presets(spark, data_dir).select("rule_clean", F.lit(True).alias("known")), "rule_clean", "left")


def _preset_pass(cells: DataFrame, presets: DataFrame) -> DataFrame:
    """One pass of each grid's own preset over its cells."""
    stats = N.neighborhood_stats(cells, carry=["rule_clean"]).join(presets, "rule_clean")
    n = F.col("n").cast("int")
    keep = (F.col("occupied") & F.array_contains("keep", n)) | (~F.col("occupied") & F.array_contains("fill", n))
    return stats.where(keep).select(*KEY, "rows", "cols", "rule_clean")


def region_history(spark: SparkSession, data_dir: str, passes: int = 3) -> DataFrame:
    """What becomes of every connected region while each grid's own rule cleans its mask again and again.

    For each pass and region: its size, and how many regions it comes from and turns into. The
    regions of all states are labelled in one go, each state of a grid as a grid of its own.
    """
    presets = _presets(spark, data_dir)
    state = materialize(_cells_with_preset(spark, data_dir).where(F.col("known")).select(*KEY, "rows", "cols", "rule_clean"))
    states = [state]
    for _ in range(passes):
        states.append(materialize(_preset_pass(states[-1], presets)))
    named = [s.select(F.concat(F.lit(f"{n}:"), "grid_id").alias("grid_id"), "i", "j") for n, s in enumerate(states)]
    labelled = region_labels(reduce(DataFrame.unionByName, named))
    number, grid = F.substring_index("grid_id", ":", 1).cast("int"), F.expr("substring(grid_id, instr(grid_id, ':') + 1)")
    labelled = labelled.select(number.alias("pass"), grid.alias("grid_id"), "i", "j", "region_i", "region_j")
    return region_changes(materialize(labelled), passes)


def pattern_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each shape of region occurs over all grids, however it is placed, turned or mirrored."""
    cells = materialize(load_cells(spark, data_dir).select(*KEY))
    return shape_census(materialize(region_labels(cells)))


def mask_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outline of every region as closed rings of corners, holes included, to draw masks as polygons."""
    cells = materialize(load_cells(spark, data_dir).select(*KEY))
    return region_outlines(materialize(region_labels(cells)))


def enclosed_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The empty areas that regions enclose, with their size and place."""
    cells = materialize(load_cells(spark, data_dir).select(*KEY, "rows", "cols"))
    return find_holes(cells, region_labels(cells.select(*KEY)))


def cells_in_window(
    spark: SparkSession, data_dir: str, grid_id: str = "grd-hot-main", min_i: int = 513, max_i: int = 1024, min_j: int = 513, max_j: int = 1024
) -> DataFrame:
    """Store all grids' cells by place, as a map viewer needs them, and fetch one rectangle from there."""
    store = f"{output_dir(spark, 'cells_by_place')}/cells"
    write_along_curve(load_cells(spark, data_dir).select(*KEY, "v", "w_sum"), store)
    return read_window(spark.read.parquet(store), grid_id, min_i, max_i, min_j, max_j)


def generation_sweep(spark: SparkSession, data_dir: str, pmin: int = 3, pmax: int = 5) -> DataFrame:
    """b3s23 for ``2(side-3)`` passes on each grid's cells in every ``2^p`` board.

    Boards are keyed by ``(grid_id, p)`` and advanced as tiles: a board that fits one tile
    runs all its passes in one shuffle, larger boards ``HALO`` passes per shuffle.
    """
    schema = "grid_id string, p int, side bigint, i bigint, j bigint"
    if pmin > pmax:
        return spark.createDataFrame([], schema)
    if pmin < 0 or pmax > 62:
        raise ValueError("p must lie in 0..62")
    cells = load_cells(spark, data_dir)
    boards = cells.select(
        "grid_id", "i", "j", F.explode(F.sequence(F.lit(pmin), F.lit(pmax))).alias("p")
    ).withColumn("rows", pow2(F.col("p")))
    boards = boards.withColumn("cols", F.col("rows")).where(
        G.inside_extent(F.col("i"), F.col("j"), F.col("rows"), F.col("cols"))
    )
    fill, keep = N.PRESETS["b3s23"]
    passes = F.greatest(F.lit(0), F.lit(2) * (F.col("rows") - F.lit(3)))
    final, _ = tiled_passes(boards, ["grid_id", "p"], fill, keep, passes)
    return final.select("grid_id", F.col("p").cast("int").alias("p"), F.col("rows").alias("side"), "i", "j")


def population_history(spark: SparkSession, data_dir: str, passes: int = 10) -> DataFrame:
    """Cells per grid after each of the first ``passes`` b3s23 passes, zeros included."""
    cells = materialize(load_cells(spark, data_dir).select(*KEY, "rows", "cols"))
    fill, keep = N.PRESETS["b3s23"]
    _, stats = tiled_passes(cells, ["grid_id"], fill, keep, passes, track=True)
    counts = cells.groupBy("grid_id").agg(F.count(F.lit(1)).alias("population")).withColumn("k", F.lit(0))
    if stats is not None:
        counts = counts.unionByName(stats.select("grid_id", F.col("step").alias("k"), "population"))
    grid_ks = cells.select("grid_id").distinct().select(
        "grid_id", F.explode(F.sequence(F.lit(0), F.lit(passes))).alias("k")
    )
    return grid_ks.join(counts, ["grid_id", "k"], "left").select(
        "grid_id", F.col("k").cast("int").alias("k"), F.coalesce("population", F.lit(0)).cast("long").alias("population")
    )


def pattern_period(spark: SparkSession, data_dir: str, max_period: int = 8) -> DataFrame:
    """Smallest ``q <= max_period`` whose b3s23 state equals the start, per grid.

    Tiles count, after every pass, the core positions that differ from the start.
    """
    cells = materialize(load_cells(spark, data_dir).select(*KEY, "rows", "cols"))
    fill, keep = N.PRESETS["b3s23"]
    _, stats = tiled_passes(cells, ["grid_id"], fill, keep, max_period, track=True)
    if stats is None:
        return cells.select("grid_id").distinct().select(
            "grid_id", F.lit(None).cast("int").alias("period"), F.lit(None).cast("boolean").alias("still")
        )
    diffs = stats.select("grid_id", F.col("step").alias("q"), F.col("mismatch").alias("bad"))
    period = diffs.groupBy("grid_id").agg(F.min(F.when(F.col("bad") == 0, F.col("q"))).cast("int").alias("period"))
    return period.select("grid_id", "period", (F.col("period") == 1).alias("still"))


def connected_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell with its 8-connected region's row-major first cell."""
    cells = materialize(load_cells(spark, data_dir).select(*KEY))
    return region_labels(cells).select(*KEY, "region_i", "region_j")


def region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, summed ``v`` and bounding box of every connected region."""
    cells = materialize(load_cells(spark, data_dir).select(*KEY, "v"))
    return region_labels(cells).groupBy("grid_id", "region_i", "region_j").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("v").cast("long").alias("total"),
        F.min("i").alias("min_i"),
        F.max("i").alias("max_i"),
        F.min("j").alias("min_j"),
        F.max("j").alias("max_j"),
    )


def grid_catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extent and rule problems of every catalogue grid, and the preset its rule names."""
    grids = read_table(spark, data_dir, "grids")
    presets = F.broadcast(read_table(spark, data_dir, "rule_presets").select(F.col("rule").alias("rule_clean")))
    g = grids.withColumn("_clean", F.lower(strip_space(F.col("rule"))))
    g = g.join(presets, g["_clean"] == presets["rule_clean"], "left")
    labels = F.array(
        F.when(F.col("rows").isNull(), F.lit("null_rows")),
        F.when(F.col("cols").isNull(), F.lit("null_cols")),
        F.when((F.col("rows") <= 0) | (F.col("cols") <= 0), F.lit("bad_extent")),
        F.when(F.col("rule").isNull() | F.col("rule_clean").isNull(), F.lit("unknown_rule")),
        F.when(F.col("rule_clean").isNotNull() & (F.col("rule") != F.col("rule_clean")), F.lit("noncanonical_rule")),
    )
    issues = F.array_sort(F.filter(labels, lambda x: x.isNotNull()))
    return g.select("grid_id", "rule_clean", issues.alias("issues"))


def weekly_cell_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid and week (from Monday, UTC): active cells, and how many appeared or vanished since the week before.

    Records are reduced to one row per cell and week before the catalogue join. Each cell then
    only looks at its own neighbouring weeks, so a hot grid is spread over all tasks. Weeks
    without records between a grid's first and last are filled in.
    """
    week_s, monday_s = 7 * 86400, 4 * 86400
    week = F.floor((F.unix_seconds("observed_at") - monday_s) / week_s).cast("long")
    records = read_table(spark, data_dir, "cell_records").where("observed_at IS NOT NULL").select(*KEY, week.alias("week"))
    valid = G.classify_records(records.distinct(), read_table(spark, data_dir, "grids")).where("reason IS NULL")
    by_cell = Window.partitionBy(*KEY).orderBy("week")
    weeks = (
        valid.select(*KEY, "week").repartition(*KEY)
        .select("grid_id", "week", F.lag("week").over(by_cell).alias("last"), F.lead("week").over(by_cell).alias("next"))
        .groupBy("grid_id", "week")
        .agg(
            F.count(F.lit(1)).alias("active"),
            F.count_if(F.coalesce(F.col("last") < F.col("week") - 1, F.lit(True))).alias("appeared"),
            F.count_if(F.coalesce(F.col("next") > F.col("week") + 1, F.lit(True))).alias("leaving"),
        )
    )
    by_week = Window.partitionBy("grid_id").orderBy("week")
    follows = F.lag("week").over(by_week) == F.col("week") - 1
    filled = weeks.select(
        "*", F.when(follows, F.lag("leaving").over(by_week)).otherwise(0).alias("vanished"),
        F.coalesce(F.lead("week").over(by_week) - 1, F.col("week")).alias("until"),
    ).withColumn("shown", F.explode(F.sequence("week", "until")))
    own = F.col("shown") == F.col("week")
    return filled.select(
        "grid_id", F.timestamp_seconds(F.col("shown") * week_s + monday_s).alias("week_start"),
        F.when(own, F.col("active")).otherwise(0).alias("active"),
        F.when(own, F.col("appeared")).otherwise(0).alias("appeared"),
        F.when(own, F.col("vanished")).when(F.col("shown") == F.col("week") + 1, F.col("active")).otherwise(0).alias("vanished"),
    )


def window_sums(spark: SparkSession, data_dir: str, radius: int = 16) -> DataFrame:
    """Per cell, the records within ``radius`` rows and columns, and how far they exceed the grid's average."""
    cells = load_cells(spark, data_dir).select(*KEY, "v", "rows", "cols")
    return window_scores(cells, radius).select(*KEY, "w", "s", "z")


def distance_to_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every position's squared distance to the nearest cell, for each grid that has cells."""
    return distance_to_cells(load_cells(spark, data_dir).select(*KEY, "rows", "cols"), shuffle_tasks(spark))
