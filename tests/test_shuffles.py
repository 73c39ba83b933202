"""Scans and shuffles start with enough partitions for the rows they get."""

from __future__ import annotations

import pytest

from gridspark import session
from gridspark.plans.grid_jobs import load_cells
from gridspark.session import FIRST_PARTITIONS_CONF, MERGED_BYTES, MERGED_SIZE_CONF, SCAN_TASKS_CONF, fit_shuffles, shuffle_tasks
from gridspark.sources.tables import SCHEMAS, table_path


@pytest.fixture
def own_partitions(spark):
    yield
    spark.conf.unset(FIRST_PARTITIONS_CONF)
    spark.conf.unset(MERGED_SIZE_CONF)
    spark.conf.unset(SCAN_TASKS_CONF)


def test_more_records_take_more_tasks_not_larger_ones(spark, tmp_path, monkeypatch, own_partitions):
    records = [(n, "g", n % 9 + 1, 1, None, None, None, "made up for this test") for n in range(200)]
    spark.createDataFrame(records, SCHEMAS["cell_records"]).write.parquet(table_path(str(tmp_path), "cell_records"))
    grids = [("g", None, 9, 9, None, None, None)]
    spark.createDataFrame(grids, SCHEMAS["grids"]).write.parquet(table_path(str(tmp_path), "grids"))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    cells = load_cells(spark, str(tmp_path))
    assert shuffle_tasks(spark) == 20
    assert {(r.i, r.v) for r in cells.collect()} == {(i, 23 if i < 3 else 22) for i in range(1, 10)}


def test_many_records_are_not_merged_into_large_tasks(spark, monkeypatch, own_partitions):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    spark.conf.set(MERGED_SIZE_CONF, "64MB")
    fit_shuffles(spark.range(10))
    assert spark.conf.get(MERGED_SIZE_CONF) == "64MB"
    fit_shuffles(spark.range(11))
    assert spark.conf.get(MERGED_SIZE_CONF) == str(MERGED_BYTES)
    spark.conf.set(MERGED_SIZE_CONF, "1m")
    fit_shuffles(spark.range(11))
    assert spark.conf.get(MERGED_SIZE_CONF) == "1m"
