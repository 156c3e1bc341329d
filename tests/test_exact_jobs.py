"""Tests that every exact job returns the same result as its reference SQL query."""

import importlib

import pytest

from namesake.cli import discover_jobs
from tests.support import assert_matches_sql, get_physical_plan

JOBS = discover_jobs()
STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, awkward_dir, name):
    result = JOBS[name](spark, awkward_dir)
    assert_matches_sql(result, awkward_dir, STATEMENTS[name])
    assert "CartesianProduct" not in get_physical_plan(result)
    assert "NestedLoopJoin" not in get_physical_plan(result)


@pytest.mark.parametrize(
    "name",
    [
        "read_records",
        "master_history",
        "judge_listwise",
        "stale_matches",
        "resolve_pairwise",
        "entity_clusters",
    ],
)
def test_large_data_plan_matches_reference_sql(spark, awkward_dir, as_if_large, name):
    assert_matches_sql(JOBS[name](spark, awkward_dir), awkward_dir, STATEMENTS[name])


@pytest.mark.parametrize(
    "name",
    [
        "append_master",
        "promote_unmatched",
        "master_duplicate_groups",
        "resolve_listwise",
        "triage_matches",
        "retrieval_recall",
        "threshold_sweep",
    ],
)
def test_job_handles_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), empty_dir, STATEMENTS[name])
