"""Connected regions of a cell mask under 8-adjacency.

Regions are labelled in two levels. Each ``tile x tile`` block of a grid is labelled on
its own (by its cells, in numpy, many small blocks at a time); only the components that touch a tile border
then take part in a global merge, over edges between neighbouring tiles' components. The
merge graph is therefore a few border components, not every cell.

The global merge is :mod:`gridspark.operators.components`. A node is the struct ``(i, j)``, so
"smallest" is exactly row-major order and the star centre is the region's label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.operators.components import component_stars
from gridspark.session import materialize, shuffle_tasks

# Half of the 8-neighbourhood: each undirected adjacency is found once, from its
# row-major smaller end.
_FORWARD = [(0, 1), (1, -1), (1, 0), (1, 1)]


def _node(i: str, j: str):
    return F.struct(F.col(i).alias("i"), F.col(j).alias("j"))


def adjacency_edges(cells: DataFrame) -> DataFrame:
    """Undirected edges ``(grid_id, u, v)`` with ``u < v`` between adjacent cells."""
    offsets = F.array(
        *[F.struct(F.lit(di).cast("long").alias("di"), F.lit(dj).cast("long").alias("dj")) for di, dj in _FORWARD]
    )
    candidates = cells.select("grid_id", "i", "j", F.inline(offsets)).select(
        "grid_id",
        F.col("i").alias("ui"),
        F.col("j").alias("uj"),
        (F.col("i") + F.col("di")).alias("vi"),
        (F.col("j") + F.col("dj")).alias("vj"),
    )
    targets = cells.select("grid_id", F.col("i").alias("vi"), F.col("j").alias("vj"))
    found = candidates.join(targets, ["grid_id", "vi", "vj"], "left_semi")
    return found.select("grid_id", _node("ui", "uj").alias("u"), _node("vi", "vj").alias("v"))


def region_labels_by_cells(cells: DataFrame) -> DataFrame:
    """Label regions by merging over every cell adjacency (no tiling)."""
    edges = component_stars(adjacency_edges(cells), ["grid_id"])
    parent = edges.select(
        "grid_id",
        F.col("u.i").alias("i"),
        F.col("u.j").alias("j"),
        F.col("v.i").alias("region_i"),
        F.col("v.j").alias("region_j"),
    )
    labelled = cells.join(parent, ["grid_id", "i", "j"], "left")
    return labelled.withColumn("region_i", F.coalesce("region_i", "i")).withColumn(
        "region_j", F.coalesce("region_j", "j")
    )


TILE = 256


# Cells labelled together: many small tiles share the cost of one call, and memory stays bounded.
_CELLS_AT_ONCE = 100_000


def _tile_labeller(tile: int):
    """Labelling of the cells of one tile, or of several that column ``tile`` numbers.

    Self-contained, so it ships to Python workers by value.
    """

    def run(pdf):
        import numpy as np

        i, j = pdf["i"].to_numpy(), pdf["j"].to_numpy()
        down, right = (i - 1) % tile, (j - 1) % tile
        # Row-major places tile by tile, with free columns and rows between so that none touch around the edge.
        width, height = int(right.max()) + 2, int(down.max()) + 2
        number = pdf["tile"].to_numpy() if "tile" in pdf else 0
        place, first, own = np.unique((number * height + down) * width + right, return_index=True, return_inverse=True)
        pairs = []
        for step in (1, width - 1, width, width + 1):
            beside = np.minimum(np.searchsorted(place, place + step), len(place) - 1)
            found = np.flatnonzero(place[beside] == place + step)
            pairs.append((found, beside[found]))
        u, v = (np.concatenate(ends) for ends in zip(*pairs))
        label = np.arange(len(place))
        while len(u):
            low, high = np.minimum(label[u], label[v]), np.maximum(label[u], label[v])
            np.minimum.at(label, high, low)
            while not np.array_equal(label, label[label]):
                label = label[label]
            apart = label[u] != label[v]
            u, v = u[apart], v[apart]
        mine = first[label[own]]
        return pdf.assign(li=i[mine].astype("int64"), lj=j[mine].astype("int64"))

    return run


def _label_sorted_tiles(tile: int, at_once: int):
    """Labelling of a partition sorted by tile: whole tiles, as many at a time as ``at_once`` cells make up."""
    label = _tile_labeller(tile)

    def numbered(table):
        """The number of each cell's tile, from 0."""
        import numpy as np

        new = np.zeros(table.num_rows, dtype=bool)
        for name in ("grid_id", "ti", "tj"):
            codes = table[name].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
            new[1:] |= codes[1:] != codes[:-1]
        return np.cumsum(new)

    def labelled(table, number):
        import pandas as pd
        import pyarrow as pa

        found = label(pd.DataFrame({"i": table["i"].to_numpy(), "j": table["j"].to_numpy(), "tile": number}))
        for name in ("li", "lj"):
            table = table.append_column(name, pa.array(found[name].to_numpy()))
        return table.to_batches()

    def run(batches):
        import pyarrow as pa

        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= at_once:
                table = pa.Table.from_batches(held)
                number = numbered(table)
                # The last tile may go on in the next batch.
                whole = int(number.searchsorted(number[-1]))
                if whole:
                    yield from labelled(table.slice(0, whole), number[:whole])
                held, rows = table.slice(whole).to_batches(), rows - whole
        if rows:
            table = pa.Table.from_batches(held)
            yield from labelled(table, numbered(table))

    return run


def region_labels(cells: DataFrame, tile: int = TILE) -> DataFrame:
    """Each cell with the row-major first cell of its region: ``region_i, region_j``.

    All columns of ``cells`` stay.
    """
    spark = cells.sparkSession
    partitions = shuffle_tasks(spark)
    tiled = cells.select(
        "*",
        F.floor((F.col("i") - 1) / tile).cast("long").alias("ti"),
        F.floor((F.col("j") - 1) / tile).cast("long").alias("tj"),
    )
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tiled.schema)
    schema = f"{kinds}, li long, lj long"
    local = materialize(
        tiled.repartition(partitions, "grid_id", "ti", "tj")
        .sortWithinPartitions("grid_id", "ti", "tj")
        .mapInArrow(_label_sorted_tiles(tile, _CELLS_AT_ONCE), schema)
    )
    first_i, first_j = F.col("ti") * tile + 1, F.col("tj") * tile + 1
    border = local.where(
        (F.col("i") == first_i) | (F.col("i") == first_i + tile - 1)
        | (F.col("j") == first_j) | (F.col("j") == first_j + tile - 1)
    )
    offsets = F.array(
        *[F.struct(F.lit(di).cast("long").alias("di"), F.lit(dj).cast("long").alias("dj")) for di, dj in _FORWARD]
    )
    reach = border.select("grid_id", "ti", "tj", "li", "lj", F.col("i"), F.col("j"), F.inline(offsets)).select(
        "grid_id", "ti", "tj", "li", "lj",
        (F.col("i") + F.col("di")).alias("vi"), (F.col("j") + F.col("dj")).alias("vj"),
    )
    targets = border.select(
        "grid_id", F.col("i").alias("vi"), F.col("j").alias("vj"),
        F.col("ti").alias("vti"), F.col("tj").alias("vtj"), F.col("li").alias("vli"), F.col("lj").alias("vlj"),
    )
    crossing = reach.join(targets, ["grid_id", "vi", "vj"]).where(
        (F.col("ti") != F.col("vti")) | (F.col("tj") != F.col("vtj"))
    )
    edges = crossing.select(
        "grid_id", _node("li", "lj").alias("u"), _node("vli", "vlj").alias("v")
    ).where(F.col("u") != F.col("v"))
    edges = edges.select("grid_id", F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    stars = component_stars(edges, ["grid_id"]).select(
        "grid_id", F.col("u.i").alias("li"), F.col("u.j").alias("lj"),
        F.col("v.i").alias("ri"), F.col("v.j").alias("rj"),
    )
    labelled = local.join(stars, ["grid_id", "li", "lj"], "left")
    return labelled.select(
        *cells.columns, F.coalesce("ri", "li").alias("region_i"), F.coalesce("rj", "lj").alias("region_j")
    )
