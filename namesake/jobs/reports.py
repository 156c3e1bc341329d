"""Reporting jobs for data quality, retrieval, judges and matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesake.jobs.inputs import JobInputs, union_side_reports
from namesake.learning import labels
from namesake.operators import reports
from namesake.operators.candidates import rank_candidates, retrieval_order
from namesake.operators.judges import DEFAULT_JUDGE, Judge, judge_candidates
from namesake.operators.matches import DEFAULT_THRESHOLDS
from namesake.operators.skew import first_per_group, skew_join
from namesake.operators.verdicts import (
    LISTWISE,
    PAIRWISE,
    best_verdicts,
    parse_call_log,
)
from namesake.runtime import pin, pin_if_large, repartition_if_small
from namesake.sources.datasets import ATTRIBUTES


def profile_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile completeness and cardinality on both sides to help choose matching attributes."""
    tables = map(
        JobInputs(spark, data_dir).table, ("master_records", "incoming_records")
    )
    return union_side_reports(
        *(
            reports.profile_attributes(repartition_if_small(table), ATTRIBUTES)
            for table in tables
        )
    )


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute similarity score quantiles per rank to help tune top-k and score thresholds."""
    return reports.score_quantiles(JobInputs(spark, data_dir).candidates())


def retrieval_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall@k: how often the true master is among a record's top k candidates."""
    inputs = JobInputs(spark, data_dir)
    return labels.retrieval_recall(
        rank_candidates(inputs.candidates()), inputs.labels()
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the built-in judge's precision and recall on labelled pairs at each threshold."""
    inputs = JobInputs(spark, data_dir)
    return labels.threshold_sweep(DEFAULT_JUDGE.rate(inputs.pairs(inputs.labels())))


def match_accuracy(
    spark: SparkSession, data_dir: str, judge: Judge = DEFAULT_JUDGE
) -> DataFrame:
    """Compute the accuracy of the top search candidate and each judge mode against the labels."""
    inputs = JobInputs(spark, data_dir)
    ground_truth = inputs.labels()
    labelled_ids = ground_truth.select("record_id").distinct()
    candidates = pin_if_large(
        skew_join(inputs.candidates(), labelled_ids, ["record_id"], "left_semi")
    )
    pairs = pin(inputs.pairs(candidates))
    top_candidates = first_per_group(pairs, ["record_id"], retrieval_order())
    matches = {
        "search only": top_candidates.withColumnRenamed("master_id", "matched_id"),
        LISTWISE: judge_candidates(pairs, LISTWISE, judge),
        PAIRWISE: judge_candidates(pairs, PAIRWISE, judge),
    }
    return labels.match_accuracy(matches, ground_truth)


def audit_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed calls, hallucinated ids and misreported scores per chat model and mode."""
    inputs = JobInputs(spark, data_dir)
    return reports.audit_replies(
        parse_call_log(inputs.table("model_replies")), inputs.candidates()
    )


def compare_judge_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the chat model's listwise and pairwise verdicts select the same master."""
    inputs = JobInputs(spark, data_dir)
    pairwise_verdicts = best_verdicts(inputs.verdicts(PAIRWISE), inputs.candidates())
    return reports.compare_modes(inputs.verdicts(LISTWISE), pairwise_verdicts)


def master_match_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the incoming records matched to each master with high confidence."""
    inputs = JobInputs(spark, data_dir)
    confident_matches = inputs.matches().filter(
        F.col("confidence_score") >= DEFAULT_THRESHOLDS.confident
    )
    records = inputs.table("incoming_records")
    return reports.master_rollup(
        inputs.masters(), records, confident_matches, "company_name"
    )


def source_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily and rolling 7-day match rates per source to detect drops in feed quality."""
    inputs = JobInputs(spark, data_dir)
    records = inputs.table("incoming_records")
    return reports.source_report(
        records, inputs.matches(), DEFAULT_THRESHOLDS.confident
    )
