"""Write-once sinks: batch attempts, snapshot versions and their readers."""

from __future__ import annotations

import os
import time

from gridspark.sources import sinks
from gridspark.sources.sinks import (
    GATHER_AFTER,
    batch_folder,
    batch_is_written,
    compact_batches,
    change_folders,
    complete_batches,
    complete_versions,
    read_batches,
    upsert,
    write_next_snapshot,
    write_parquet,
)


def test_replayed_batch_is_read_once(spark, tmp_path):
    table = str(tmp_path / "deltas")
    first = batch_folder(table, 0)
    write_parquet(spark.createDataFrame([(1, "old")], "k long, v string"), first)
    time.sleep(1.1)
    second = batch_folder(table, 0)
    write_parquet(spark.createDataFrame([(1, "new")], "k long, v string"), second)
    unfinished = batch_folder(table, 1)
    os.makedirs(unfinished)
    other = batch_folder(table, 2)
    write_parquet(spark.createDataFrame([(2, "x")], "k long, v string"), other)
    assert [p.rsplit("/", 1)[1] for p in complete_batches(spark, table)] == [
        first.rsplit("/", 1)[1], other.rsplit("/", 1)[1]
    ]
    assert [batch_is_written(spark, table, epoch) for epoch in (0, 1, 2)] == [True, False, True]
    rows = sorted(tuple(r) for r in read_batches(spark, table, "k long, v string").collect())
    assert rows == [(1, "old"), (2, "x")]
    assert os.path.exists(second) and os.path.exists(unfinished)


def test_snapshot_versions_only_grow(spark, tmp_path):
    table = str(tmp_path / "snap")
    df = spark.createDataFrame([(1,)], "k long")
    assert write_next_snapshot(df, table) == 0
    os.makedirs(os.path.join(table, "v=1"))
    assert write_next_snapshot(df, table) == 2
    assert complete_versions(spark, table) == [0, 2]


def test_compacted_batches_read_the_same_from_one_folder(spark, tmp_path):
    table = str(tmp_path / "deltas")
    for epoch in range(3):
        write_parquet(spark.createDataFrame([(epoch,)], "k long"), batch_folder(table, epoch))
    compact_batches(spark, table, {"": ("parquet", "k long")})
    assert len(complete_batches(spark, table)) == 1
    write_parquet(spark.createDataFrame([(3,)], "k long"), batch_folder(table, 3))
    assert len(complete_batches(spark, table)) == 2
    assert sorted(r.k for r in read_batches(spark, table, "k long").collect()) == [0, 1, 2, 3]


def test_streams_compact_themselves_in_levels(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 2)
    table, parts = str(tmp_path / "deltas"), {"rows": ("parquet", "k long"), "lines": ("text", "value string")}
    for epoch in range(7):
        attempt = batch_folder(table, epoch)
        spark.createDataFrame([(epoch,)], "k long").write.parquet(f"{attempt}/rows")
        spark.createDataFrame([(f'{{"k": {epoch}}}',)], "value string").write.text(f"{attempt}/lines")
        sinks.compact_after(spark, table, parts, epoch)
    folders = complete_batches(spark, table, list(parts))
    assert [f.rsplit("/", 1)[1].rsplit("-", 1)[0] for f in folders] == [
        "span-000000000000-000000000003", "span-000000000004-000000000005", "batch-000000000006"
    ]
    assert sorted(r.k for r in spark.read.parquet(*[f"{f}/rows" for f in folders]).collect()) == list(range(7))
    assert sorted(r.k for r in spark.read.json([f"{f}/lines" for f in folders]).collect()) == list(range(7))


def test_upsert_writes_only_changes_and_gathers_them(spark, tmp_path):
    table, schema = str(tmp_path / "kept"), "k long, v long"

    def put(*rows):
        new = spark.createDataFrame(rows, schema)
        newest = lambda df: df.groupBy("k").agg({"v": "max"}).toDF("k", "v")
        changes = lambda now: new.join(now, ["k", "v"], "left_anti")
        return {tuple(r) for r in upsert(spark, table, schema, changes, newest).collect()}

    assert put((1, 1), (2, 1)) == {(1, 1), (2, 1)}
    assert put((1, 2), (2, 1)) == {(1, 2), (2, 1)}
    assert [tuple(r) for r in spark.read.parquet(f"{table}/v=1").collect()] == [(1, 2)]
    for v in range(3, 3 + GATHER_AFTER):
        put((1, v))
    assert len(change_folders(spark, table)) < 5
    assert put((2, 9)) == {(1, v), (2, 9)}


def test_partition_folders_are_made_without_hadoop_and_read_as_usual(spark, tmp_path):
    """Hadoop leaves a checksum file beside each one it makes, at the cost of two processes a file."""
    values = ["plain", "a b/c=d%", "é:1", None, "plain"]
    rows = [(g, n % 2, n, n > 2) for n, g in enumerate(values)]
    df = spark.createDataFrame(rows, "grid_id string, band int, i bigint, is_halo boolean")
    sinks.write_parquet(df, f"{tmp_path}/bands", partition_by=["grid_id", "band"], cluster_by=["i"])
    back = spark.read.parquet(f"{tmp_path}/bands").select(*df.columns)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[2]) == rows
    files = [name for _, _, names in os.walk(tmp_path / "bands") for name in names]
    assert sorted(files)[0] == "_SUCCESS" and not any(name.endswith(".crc") for name in files)
    plain = df.where("i = 1")
    plain.write.partitionBy("grid_id", "band").parquet(f"{tmp_path}/by_spark")
    assert [p.name for p in (tmp_path / "by_spark").glob("grid_id=*")][0] in os.listdir(tmp_path / "bands")
