"""Physical plans: no Python in the hot path, pruned scans, one shuffle per neighbourhood pass."""

from __future__ import annotations

import pytest

from gridspark.plans import grid_jobs, run_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [
        grid_jobs.neighborhood_filter_b3s23,
        grid_jobs.focal_sum,
        grid_jobs.grid_bands,
        grid_jobs.mask_cleanup_by_rule,
        run_jobs.typed_requests,
        run_jobs.run_timings,
        run_jobs.parsed_responses,
        run_jobs.log_event_payloads,
    ],
)
def test_no_python_in_plans(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(grid_jobs.neighbor_count(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "cell_records" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema: ")[1]
        assert "source" not in schema and "observed_at" not in schema and "ingested_at" not in schema


def test_one_shuffle_per_pass(spark, small_dir):
    one = plan_of(grid_jobs.neighborhood_filter_majority(spark, small_dir)).count("Exchange hashpartitioning")
    three = plan_of(grid_jobs._refine(spark, small_dir, ["majority"] * 3)).count("Exchange hashpartitioning")
    assert three - one == 2


def test_top_k_limits_rows_before_the_shuffle(spark, small_dir):
    plan = plan_of(run_jobs.slowest_runs_topk(spark, small_dir))
    assert "WindowGroupLimit" in plan
