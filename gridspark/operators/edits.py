"""Manual cell edits: latest-edit-wins state per position, now or as of a moment.

An edit sets (``state = 1``) or clears (``state = 0``) one position. The winner per
``(grid_id, i, j)`` is the edit with the latest ``edited_at``, ties going to the larger
``edit_id``. Because the winner is the maximum of ``(edited_at, edit_id)``, merging is a
single aggregate combined map-side, independent of arrival order, and re-applying an edit
(or any older one) never changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = ["grid_id", "i", "j"]
STATE_COLUMNS = ["grid_id", "i", "j", "state", "edited_at", "edit_id"]

# Schema of the cell-state table.
STATE_SCHEMA = T.StructType(
    [
        T.StructField("grid_id", T.StringType()),
        T.StructField("i", T.LongType()),
        T.StructField("j", T.LongType()),
        T.StructField("state", T.IntegerType()),
        T.StructField("edited_at", T.TimestampType()),
        T.StructField("edit_id", T.LongType()),
    ]
)


def _winner(df: DataFrame) -> DataFrame:
    best = df.groupBy(*KEY).agg(F.max(F.struct("edited_at", "edit_id", "state")).alias("_w"))
    return best.select(
        *KEY,
        F.col("_w.state").cast("int").alias("state"),
        F.col("_w.edited_at").alias("edited_at"),
        F.col("_w.edit_id").alias("edit_id"),
    )


def merge_edits(edits: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Upsert ``edits`` into a cell-state table ``current`` (``STATE_COLUMNS``).

    Edits with a null state are ignored. Copies of an edit are identical, so they need no
    separate de-duplication: they compete for the same maximum.
    """
    usable = edits.where(F.col("state").isNotNull()).select(*STATE_COLUMNS)
    if current is not None:
        usable = usable.unionByName(current.select(*STATE_COLUMNS))
    return _winner(usable)


def newer_edits(edits: DataFrame, current: DataFrame) -> DataFrame:
    """The winning edits that would change ``current``, a cell-state table."""
    known = current.select(*KEY, F.struct("edited_at", "edit_id").alias("_known"))
    newer = F.col("_known").isNull() | (F.struct("edited_at", "edit_id") > F.col("_known"))
    return merge_edits(edits).join(known, KEY, "left").where(newer).select(*STATE_COLUMNS)


def state_as_of(edits: DataFrame, moment: Column) -> DataFrame:
    """Positions set at ``moment``: winners among edits not after it that have state 1."""
    usable = edits.where(F.col("state").isNotNull() & (F.col("edited_at") <= moment))
    won = _winner(usable.select(*STATE_COLUMNS))
    return won.where(F.col("state") == 1).select(*KEY, "edited_at", "edit_id")


def overlay_mask(base: DataFrame, merged: DataFrame, extents: DataFrame) -> DataFrame:
    """Cells of ``base`` overridden by merged edits, inside usable extents.

    ``extents`` has ``grid_id, rows, cols`` of catalogue grids. A merged edit decides its
    position (``source = 'edit'``); other base cells keep ``source = 'records'``.
    """
    usable = extents.where(
        F.col("rows").isNotNull() & F.col("cols").isNotNull() & (F.col("rows") > 0) & (F.col("cols") > 0)
    )
    edited = merged.join(usable, "grid_id").where(
        F.col("i").between(F.lit(1), F.col("rows")) & F.col("j").between(F.lit(1), F.col("cols"))
    )
    set_by_edit = edited.where(F.col("state") == 1).select(*KEY, F.lit("edit").alias("source"))
    untouched = base.select(*KEY).join(merged.select(*KEY), KEY, "left_anti")
    return set_by_edit.unionByName(untouched.withColumn("source", F.lit("records")))
