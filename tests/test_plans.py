"""Test physical plans for scanned columns, shuffles and redundant computation."""

import re

from namesake.jobs import judging
from namesake.operators.agreement import with_agreement
from tests.support import configured, get_physical_plan, rows


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", s))
        for s in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_agreement_on_short_values_avoids_python_udfs(spark):
    values = [("acme", "acne"), ("ab" * 100, "ba" * 100), (None, "acme")]
    pairs_df = spark.createDataFrame(values, "a string, b string").selectExpr(
        "struct(a AS name) AS metadata", "struct(b AS name) AS master_metadata"
    )
    scored_df = with_agreement(pairs_df).select("agreement")
    assert "Python" not in get_physical_plan(
        scored_df
    ) and "levenshtein(" in get_physical_plan(scored_df)
    assert rows(scored_df) == rows([(0.75,), (0.99,), (0.0,)])


def test_judge_candidates_shuffles_only_join_inputs(spark, small_dir):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(judging.judge_candidates(spark, small_dir))
    final_stage, *join_inputs = plan.split("Exchange hashpartitioning")
    assert len(join_inputs) == 4
    assert "row_number(), 1, Final" in final_stage
    assert "SortMergeJoin [record_id" in final_stage
