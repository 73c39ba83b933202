"""Every query that has DuckDB SQL returns the same rows as that SQL, on two data folders."""

from __future__ import annotations

import pytest

from gridspark.plans import grid_jobs, run_jobs
from gridspark.plans.sql import sql_by_query
from gridspark.streaming import jobs as stream_jobs
from tests.compare import diff_in_duckdb, duckdb_over

SQL = sql_by_query()


def job(name: str):
    for module in (grid_jobs, run_jobs, stream_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, request, tmp_path, folder, name):
    data_dir = request.getfixturevalue(folder)
    out = str(tmp_path / name)
    job(name)(spark, data_dir).write.parquet(out)
    problem = diff_in_duckdb(duckdb_over(data_dir), out, SQL[name])
    assert problem is None, problem


@pytest.mark.parametrize("name", ["late_record_report", "engine_load_rolling", "log_event_counts_stream", "cell_state_as_of"])
def test_results_do_not_depend_on_the_session_time_zone(spark, small_dir, tmp_path, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        out = str(tmp_path / name)
        job(name)(spark, small_dir).write.parquet(out)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    problem = diff_in_duckdb(duckdb_over(small_dir), out, SQL[name])
    assert problem is None, problem
