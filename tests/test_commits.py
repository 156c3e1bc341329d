"""Tests for partitioning a resumable run into commit batches."""

from pyspark.sql import functions as F

from namesake import runtime, to_documents
from namesake.plans.results import ResumableRun
from tests.support import configured, get_physical_plan, rows


def test_pairs_are_partitioned_by_commit_without_shuffle_after_join(
    spark, work_dir, monkeypatch
):
    documents = to_documents(
        spark.range(20).withColumn("name", F.md5(F.hex("id"))), "id"
    )
    candidates = spark.range(20).selectExpr(
        "id AS record_id", "id AS master_id", "1d AS score"
    )
    schema = (
        "record_id bigint, document_id bigint, confidence_score double, reason string"
    )
    plans, original_pin = [], runtime.pin

    def capture_plan(df, partition_by=None):
        if partition_by and "master_content" in df.columns:
            plans.append(get_physical_plan(df))
        return original_pin(df, partition_by)

    monkeypatch.setattr(runtime, "pin", capture_plan)
    run = ResumableRun(spark, work_dir, records_per_commit=10)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        results = run.finish(
            documents, documents, candidates, spark.createDataFrame([], schema)
        )
    (plan,) = plans
    assert "SortMergeJoin [record_id" in plan.split("Exchange")[0]
    assert rows(results["record_id", "matched_id"]) == rows((n, n) for n in range(20))
