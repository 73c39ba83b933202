"""Order-dependent operators that stay distributed when one group holds most of the rows.

A plain ``Window.partitionBy(group)`` sends a whole group to one task; with a handful of
engine hosts or board sizes that is most of the table in one task. These operators instead
range-partition by ``(group, order)``, so a hot group spans many partitions, work inside
``(group, partition)`` pieces of bounded size, and stitch the pieces together with small
per-partition summaries (counts, last rows, running maxima).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.session import materialize


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows range-partitioned by ``(keys, order)`` with their partition number ``_pid``.

    Range bounds come from sampling, and rows reach the sampler in shuffle-fetch order, so
    two evaluations could number partitions differently. The numbered rows are therefore
    written once below the checkpoint folder, and every later use reads the same numbering.
    """
    ranged = df.repartitionByRange(_partitions(df), *keys, *order)
    return materialize(ranged.withColumn("_pid", F.spark_partition_id()))


def select_rank(
    df: DataFrame, keys: Sequence[str], value: str, rank: Callable[[Column], Column]
) -> DataFrame:
    """The ``value`` at 1-based position ``rank(n)`` of each group sorted ascending.

    Returns ``keys, value, n`` with ``n`` the group's row count. Rows are range-partitioned
    by ``(keys, value)``; per-partition counts locate the partition holding the wanted
    position, and only that partition's rows of the group are ranked.
    """
    keys = list(keys)
    tagged = _ranged(df.select(*keys, value), keys, [value])
    counts = tagged.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    counts = counts.withColumn("_cum", F.sum("_c").over(upto)).withColumn("n", F.sum("_c").over(whole))
    counts = counts.withColumn("_r", rank(F.col("n")))
    before = F.col("_cum") - F.col("_c")
    target = counts.where((before < F.col("_r")) & (F.col("_r") <= F.col("_cum"))).select(
        *keys, "_pid", (F.col("_r") - before).alias("_local"), "n"
    )
    picked = tagged.join(target, [*keys, "_pid"])
    local = Window.partitionBy(*keys, "_pid").orderBy(value)
    return (
        picked.withColumn("_rn", F.row_number().over(local))
        .where(F.col("_rn") == F.col("_local"))
        .select(*keys, value, F.col("n").cast("long").alias("n"))
    )


def lower_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The lower median per group: the value at position ``ceil(n/2)`` in ascending order."""
    return select_rank(df, keys, value, lambda n: F.ceil(n / F.lit(2)).cast("long"))


def previous_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    keep_partition: bool = False,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value on the previous row of the group.

    The first row of each range partition takes the previous row from the last row of the
    nearest earlier partition holding that group. With ``keep_partition`` the range
    partition number stays as ``_pid``, for callers that continue per piece.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    tagged = _ranged(df, keys, order)
    local = Window.partitionBy(*keys, "_pid").orderBy(*order)
    with_prev = tagged
    for c in carry:
        with_prev = with_prev.withColumn(f"_lag_{c}", F.lag(c).over(local))
    with_prev = with_prev.withColumn("_first", F.row_number().over(local) == 1)
    packed = F.struct(
        *[F.col(c).alias(f"_o{n}") for n, c in enumerate(order)],
        *[F.col(c).alias(f"_c_{c}") for c in carry],
    )
    last = tagged.groupBy(*keys, "_pid").agg(F.max(packed).alias("_last"))
    carried = last.withColumn(
        "_before", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_pid"))
    ).select(*keys, "_pid", "_before")
    joined = with_prev.join(carried, [*keys, "_pid"], "left")
    out = joined
    for c in carry:
        out = out.withColumn(
            f"prev_{c}", F.when(F.col("_first"), F.col(f"_before._c_{c}")).otherwise(F.col(f"_lag_{c}"))
        )
    dropped = ["_first", "_before", *[f"_lag_{c}" for c in carry]]
    return out.drop(*dropped) if keep_partition else out.drop("_pid", *dropped)


def gap_sessions(
    df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int
) -> DataFrame:
    """Add ``session_start``: rows of a group split wherever ``ts`` jumps by more than the gap.

    A row starts a session when it is the group's first or comes more than ``gap_seconds``
    after the previous row. ``session_start`` is the ``ts`` of the latest start at or before
    the row: a running maximum inside each range partition, seeded with the maximum start of
    the group's earlier partitions.
    """
    keys = list(keys)
    marked = previous_in_order(df, keys, [ts], [ts], keep_partition=True)
    starts = F.col("prev_" + ts).isNull() | (
        F.unix_micros(F.col(ts)) - F.unix_micros(F.col("prev_" + ts)) > F.lit(gap_seconds * 1000000)
    )
    marked = marked.withColumn("_start_ts", F.when(starts, F.col(ts)))
    tagged = marked
    local = Window.partitionBy(*keys, "_pid").orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    tagged = tagged.withColumn("_run", F.max("_start_ts").over(local))
    part_max = tagged.groupBy(*keys, "_pid").agg(F.max("_start_ts").alias("_pmax"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    seeds = part_max.withColumn("_seed", F.max("_pmax").over(earlier)).select(*keys, "_pid", "_seed")
    out = tagged.join(seeds, [*keys, "_pid"], "left")
    out = out.withColumn("session_start", F.coalesce(F.col("_run"), F.col("_seed")))
    return out.drop("_pid", "_run", "_seed", "_start_ts", "prev_" + ts)


def intervals_at(intervals: DataFrame, points: DataFrame) -> DataFrame:
    """Every pair of a point and an interval with ``start <= at < end``, all integers, with both sides' columns.

    An interval lies in at most two buckets of its own width, rounded up to a power of four, so
    it is copied at most twice however long it is. A point is looked for in its bucket of each
    width that occurs, of which there are at most 32. Buckets as short as their intervals keep a
    busy time spread over many join keys.
    """
    width = (F.length(F.bin(F.col("end") - F.col("start"))) + 1).bitwiseAND(-2)
    bucket = lambda at, width: F.call_function("shiftright", at, width)
    ends = F.array_distinct(F.array(bucket(F.col("start"), F.col("width")), bucket(F.col("end") - 1, F.col("width"))))
    placed = intervals.where("start < end").withColumn("width", width).withColumn("bucket", F.explode(ends))
    widths = [r["width"] for r in placed.select("width").distinct().collect()]
    asked = points.withColumn("width", F.explode(F.array(*map(F.lit, widths)) if widths else F.array().cast("array<int>")))
    asked = asked.withColumn("bucket", bucket(F.col("at"), F.col("width")))
    found = asked.join(placed, ["width", "bucket"]).where((F.col("start") <= F.col("at")) & (F.col("at") < F.col("end")))
    return found.drop("width", "bucket")
