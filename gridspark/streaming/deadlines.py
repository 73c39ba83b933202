"""Things that start and should end in time, followed while both events stream in.

The earliest start and end of each key are an aggregate in the checkpointed state, so events may
arrive in any order and however late. What no event can tell is that time has run out. For this,
each micro-batch keeps two small tables for the next: the clock, which is the latest event time
seen, and the keys still waiting for their end. A key leaves the second once it is reported, so it
never holds more than the keys started within the limit before the clock.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.sources.sinks import (
    batch_folder,
    batch_is_written,
    compact_after,
    complete_batches,
    read_batches,
    write_parquet,
)

PROGRESS = ("changed", "clock", "waiting")


def _before(spark: SparkSession, progress: str, epoch: int) -> str | None:
    """The newest finished progress folder of an earlier epoch."""
    folders = [f for f in complete_batches(spark, progress, PROGRESS) if int(f.rsplit("-", 2)[1]) < epoch]
    return folders[-1] if folders else None


def _report_schema(key: str) -> T.StructType:
    return T.StructType(
        [
            T.StructField(key, T.LongType()),
            T.StructField("started_at", T.TimestampType()),
            T.StructField("ended_at", T.TimestampType()),
            T.StructField("due", T.BooleanType()),
            T.StructField("epoch", T.LongType()),
        ]
    )


def _latest(rows: DataFrame, key: str) -> DataFrame:
    newest = rows.groupBy(key).agg(F.max_by(F.struct("started_at", "ended_at", "due"), "epoch").alias("_row"))
    return newest.select(key, "_row.*")


def deadline_handler(
    table_dir: str, key: str, due: Callable[[Column, Column, Column], Column], withdrawn: bool
) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler that reports keys once they are due.

    A batch holds the changed keys as ``key, started_at, ended_at, latest``, where ``latest`` is
    the key's latest event time. ``due(started_at, ended_at, clock)`` says whether to report a
    key; without an end, it must stay true once the clock has made it so.

    With ``withdrawn``, an event may also make a reported key no longer due. Earlier reports of
    the touched keys are then looked up: only news is written, and false alarms are taken back.
    """
    progress, reports = f"{table_dir}/progress", f"{table_dir}/reports"

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if batch_is_written(spark, reports, epoch):
            return
        attempt, last = batch_folder(progress, epoch), _before(spark, progress, epoch)
        write_parquet(batch, f"{attempt}/changed")
        changed = spark.read.schema(batch.schema).parquet(f"{attempt}/changed")
        touched = changed.where(F.col(key).isNotNull() & F.col("started_at").isNotNull()).select(key, "started_at", "ended_at")
        clock = changed.select(F.col("latest").alias("clock"))
        if last:
            clock = clock.unionByName(spark.read.schema("clock timestamp").parquet(f"{last}/clock"))
            waiting = spark.read.schema(touched.schema).parquet(f"{last}/waiting")
            touched = touched.unionByName(waiting.join(changed, key, "left_anti"))
        write_parquet(clock.agg(F.max("clock").alias("clock")), f"{attempt}/clock")
        now = spark.read.schema("clock timestamp").parquet(f"{attempt}/clock").select(F.unix_micros("clock")).first()[0]
        judged = touched.withColumn(
            "due", F.coalesce(due(F.col("started_at"), F.col("ended_at"), F.timestamp_micros(F.lit(now).cast("long"))), F.lit(False))
        )
        write_parquet(judged.where("ended_at IS NULL AND NOT due").drop("due"), f"{attempt}/waiting")
        news = judged.where("due")
        if withdrawn:
            known = _latest(read_batches(spark, reports, _report_schema(key)), key)
            told = known.select(key, F.struct("started_at", "ended_at", "due").alias("_told"))
            same = F.col("_told").eqNullSafe(F.struct("started_at", "ended_at", "due"))
            news = judged.join(told, key, "left").where((F.col("due") | F.col("_told.due")) & ~same).drop("_told")
        written = news.withColumn("epoch", F.lit(epoch).cast("long"))
        write_parquet(written, batch_folder(reports, epoch))
        compact_after(spark, reports, {"": ("parquet", _report_schema(key))}, epoch)

    return handle


def read_reports(spark: SparkSession, table_dir: str, key: str) -> DataFrame:
    """The keys reported and not withdrawn since: ``key, started_at, ended_at``."""
    return _latest(read_batches(spark, f"{table_dir}/reports", _report_schema(key)), key).where("due").drop("due")
