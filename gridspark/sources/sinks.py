"""Table sinks: Parquet and JSON-lines writers, and snapshot tables for upserts.

Partitioned writes are range-partitioned on the partition columns followed by the table's
key: each writer task covers one contiguous key range, so it opens few partition folders,
and a hot partition value (one grid may hold a third of all rows) is still split over
several tasks by the key columns that follow it. The task count is that of the
session's shuffles.

Nothing here overwrites or deletes: every write goes to a folder that does not exist yet.
A replaced table is written as snapshots: each version is a complete table in
``<table>/v=<version>``, marked complete by Spark's ``_SUCCESS`` file, and readers take the
newest complete version. An upserted table uses the same folders for changes: each version
holds only new or changed rows, and now and then a ``base=<version>`` folder gathers all up to
that version, so readers never open many.

Streaming sinks write every attempt of a micro-batch to its own ``batch-<epoch>-<attempt>``
folder. The first finished attempt of each epoch counts, and a batch replayed after that is
not written again. ``compact_batches`` gathers batches in one ``span-<first>-<last>-<attempt>``
folder, and ``compact_after`` does so by itself as a stream goes on.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridspark.session import shuffle_tasks
from gridspark.sources.folders import write_folders


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "errorifexists",
    cluster_by: list[str] | None = None,
) -> None:
    """Write ``df`` as Parquet; partitioned tables are range-partitioned before writing.

    ``cluster_by`` names the key columns that order rows inside a partition value, so a
    large value can be split between writers. New tables on a local or mounted file system are
    written by :mod:`gridspark.sources.folders`, which makes folders much faster there.
    """
    writer_df = df
    if partition_by:
        tasks = shuffle_tasks(df.sparkSession)
        order = [*partition_by, *(cluster_by or [])]
        writer_df = df.repartitionByRange(tasks, *order)
        fs, target, _ = _fs(df.sparkSession, path)
        if mode == "errorifexists" and fs.getUri().getScheme() == "file":
            write_folders(writer_df.sortWithinPartitions(*order), target.toUri().getPath(), partition_by)
            return
    writer = writer_df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet_like(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a table written from ``like`` back, with ``like``'s schema and column order."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def write_and_reload(
    df: DataFrame, path: str, partition_by: list[str] | None = None, cluster_by: list[str] | None = None
) -> DataFrame:
    """Write ``df`` once and return the written table, so later actions do not recompute it."""
    write_parquet(df, path, partition_by, cluster_by=cluster_by)
    return read_parquet_like(df.sparkSession, path, df)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON object per row; null fields are written as JSON null, not dropped."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path, jvm


def _versions(spark: SparkSession, table_dir: str, finished_only: bool, kind: str = "v") -> list[int]:
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        match = re.fullmatch(rf"{kind}=(\d+)", status.getPath().getName())
        if match and (
            not finished_only or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
        ):
            versions.append(int(match.group(1)))
    return sorted(versions)


def complete_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Versions of a snapshot table whose write finished, oldest first."""
    return _versions(spark, table_dir, finished_only=True)


def read_snapshot(
    spark: SparkSession, table_dir: str, like: DataFrame, before: int | None = None
) -> DataFrame | None:
    """The newest complete version (older than ``before`` when given), or None if none."""
    versions = [v for v in complete_versions(spark, table_dir) if before is None or v < before]
    if not versions:
        return None
    return read_parquet_like(spark, f"{table_dir.rstrip('/')}/v={versions[-1]}", like)


def write_next_snapshot(df: DataFrame, table_dir: str) -> int:
    """Write ``df`` as a new version after every existing one (finished or not); its number."""
    existing = _versions(df.sparkSession, table_dir, finished_only=False)
    version = existing[-1] + 1 if existing else 0
    write_parquet(df, f"{table_dir.rstrip('/')}/v={version}")
    return version


# Changes of an upserted table are gathered after this many versions.
GATHER_AFTER = 16


def change_folders(spark: SparkSession, table_dir: str) -> list[str]:
    """The folders that together hold an upserted table: the newest base and all later changes."""
    bases = _versions(spark, table_dir, finished_only=True, kind="base")
    upto = bases[-1] if bases else -1
    later = [v for v in complete_versions(spark, table_dir) if v > upto]
    return [f"{table_dir}/base={v}" for v in bases[-1:]] + [f"{table_dir}/v={v}" for v in later]


def upsert(spark: SparkSession, table_dir: str, schema, changes: Callable, merge: Callable) -> DataFrame:
    """Write only what changes in a table, and return its new content.

    ``merge(rows)`` keeps the rows that count among all ever written, and
    ``changes(current)`` gives the new or changed rows against the current content.
    """
    def rows() -> DataFrame:
        folders = change_folders(spark, table_dir)
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    version = write_next_snapshot(changes(merge(rows())), table_dir)
    if len(change_folders(spark, table_dir)) > GATHER_AFTER:
        write_parquet(merge(rows()), f"{table_dir}/base={version}")
    return merge(rows())


def batch_folder(table_dir: str, epoch: int) -> str:
    """A new folder for one attempt at writing micro-batch ``epoch``."""
    return f"{table_dir.rstrip('/')}/batch-{epoch:012d}-{uuid.uuid4().hex[:12]}"


def _finished_spans(spark: SparkSession, table_dir: str, parts: Sequence[str]) -> list[tuple[int, int, int, str]]:
    """Every finished folder of a sink: its first and last epoch, when it was finished, and its path."""
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        path = status.getPath()
        match = re.fullmatch(r"(?:batch|span-(\d+))-(\d+)-[0-9a-f]+", path.getName())
        if not match:
            continue
        markers = [
            jvm.org.apache.hadoop.fs.Path(jvm.org.apache.hadoop.fs.Path(path, part) if part else path, "_SUCCESS")
            for part in parts
        ]
        if all(fs.exists(m) for m in markers):
            finished = max(fs.getFileStatus(m).getModificationTime() for m in markers)
            found.append((int(match[1] or match[2]), int(match[2]), finished, path.toString()))
    return found


def _covering(spans: list[tuple[int, int, int, str]]) -> list[tuple[int, int, str]]:
    """Folders that hold each epoch once: the longest from each epoch on, of equal ones the first finished."""
    chosen, after = [], -1
    for first, last, _, path in sorted(spans, key=lambda s: (s[0], -s[1], *s[2:])):
        if first > after:
            chosen.append((first, last, path))
            after = last
    return chosen


def complete_batches(spark: SparkSession, table_dir: str, parts: Sequence[str] = ("",)) -> list[str]:
    """The folders that together hold every finished epoch once, in epoch order.

    An attempt is finished when every one of its ``parts`` (sub-folders, or the folder
    itself for ``""``) holds a ``_SUCCESS`` file. Epochs gathered by ``compact_batches`` are
    listed as its one folder.
    """
    return [path for _, _, path in _covering(_finished_spans(spark, table_dir, parts))]


def batch_is_written(spark: SparkSession, table_dir: str, epoch: int, parts: tuple[str, ...] = ("",)) -> bool:
    """Whether an earlier attempt at micro-batch ``epoch`` finished; only that epoch's folders are probed."""
    fs, root, jvm = _fs(spark, table_dir)
    attempts = fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, f"batch-{epoch:012d}-*")) or []
    return any(
        all(fs.exists(jvm.org.apache.hadoop.fs.Path(f"{a.getPath().toString()}/{part}".rstrip("/") + "/_SUCCESS")) for part in parts)
        for a in attempts
    )


# A sink's part and how to copy it: its format and schema. Text keeps JSON lines as they are.
Parts = dict[str, tuple[str, object]]
COMPACT_EVERY = 32


def compact_batches(spark: SparkSession, table_dir: str, parts: Parts, since: int = 0) -> None:
    """Gather all finished batches from epoch ``since`` on in one folder, which readers then use instead."""
    spans = [s for s in _covering(_finished_spans(spark, table_dir, list(parts))) if s[0] >= since]
    if len(spans) < 2:
        return
    target = f"{table_dir.rstrip('/')}/span-{spans[0][0]:012d}-{spans[-1][1]:012d}-{uuid.uuid4().hex[:12]}"
    for part, (fmt, schema) in parts.items():
        inside = f"/{part}" if part else ""
        rows = spark.read.format(fmt).schema(schema).load([path + inside for _, _, path in spans])
        rows.write.format(fmt).save(target + inside)


def compact_after(spark: SparkSession, table_dir: str, parts: Parts, epoch: int) -> None:
    """Compact a sink now and then, called after each epoch.

    Every ``COMPACT_EVERY`` epochs are gathered, then every ``COMPACT_EVERY`` such folders, and so
    on. A row is so copied once a level, and few folders are left however long a stream lives.
    """
    length = 1
    while (epoch + 1) % (length * COMPACT_EVERY) == 0:
        length *= COMPACT_EVERY
        compact_batches(spark, table_dir, parts, since=epoch + 1 - length)


def read_batches(
    spark: SparkSession,
    table_dir: str,
    schema,
    fmt: str = "parquet",
    part: str = "",
    parts: tuple[str, ...] | None = None,
) -> DataFrame:
    """The finished batches of a streaming sink as one DataFrame (sub-folder ``part``)."""
    folders = complete_batches(spark, table_dir, parts or (part,))
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load([f"{f}/{part}" if part else f for f in folders])
