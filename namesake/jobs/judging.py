"""Jobs for judging candidates: built-in scoring, chat prompt generation and reply processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesake.functions.prompts import LISTWISE_TEMPLATE, PAIRWISE_TEMPLATE
from namesake.jobs.inputs import JobInputs
from namesake.operators import judges, verdicts
from namesake.operators.candidates import (
    PAIR_KEY,
    select_best_candidate,
    rank_candidates,
)
from namesake.operators.judges import DEFAULT_JUDGE, Judge
from namesake.operators.verdicts import LISTWISE, PAIRWISE, VERDICT_FIELDS
from namesake.sources.datasets import ATTRIBUTES


def judge_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate pair by field agreement, returning a confidence and a reason."""
    scored_pairs = JobInputs(spark, data_dir).rated()
    return scored_pairs.select(
        *PAIR_KEY,
        F.col("score").alias("similarity_score"),
        "confidence_score",
        "n_compared",
        "n_equal",
        "reason",
    )


def judge_listwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each record's best candidate by combined field agreement and similarity score."""
    inputs = JobInputs(spark, data_dir)
    candidates = inputs.candidates()
    scored = DEFAULT_JUDGE.rate(inputs.pairs(candidates))
    return select_best_candidate(
        rank_candidates(
            scored.select(*PAIR_KEY, "score", "confidence_score", "reason"), candidates
        ),
        judges.combined_score(),
        "n_candidates",
        F.col("master_id").alias("document_id"),
        "hit_rank",
        F.col("score").alias("similarity_score"),
        "confidence_score",
        "reason",
    )


def judge_candidates(
    spark: SparkSession,
    data_dir: str,
    mode: str = PAIRWISE,
    judge: Judge = DEFAULT_JUDGE,
) -> DataFrame:
    """Select one match per record from the external candidates, using the given judge and mode."""
    return judges.judge_candidates(JobInputs(spark, data_dir).pairs(), mode, judge)


def listwise_prompts(
    spark: SparkSession, data_dir: str, template: str = LISTWISE_TEMPLATE
) -> DataFrame:
    """Build one chat prompt per incoming record, containing the record and all its candidates."""
    return judges.listwise_prompts(JobInputs(spark, data_dir).pairs(), template)


def pairwise_prompts(
    spark: SparkSession, data_dir: str, template: str = PAIRWISE_TEMPLATE
) -> DataFrame:
    """Build one chat prompt per candidate pair, containing both records."""
    prompts = judges.pairwise_prompts(JobInputs(spark, data_dir).pairs(), template)
    return prompts.select(*PAIR_KEY, "context", "prompt")


def parse_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw chat replies into typed verdicts, setting `error` for invalid replies."""
    replies = (
        JobInputs(spark, data_dir).table("model_replies").select("call_id", "reply")
    )
    return verdicts.parse_call_log(replies).select("call_id", *VERDICT_FIELDS, "error")


def best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chat model's highest-confidence pairwise verdict for each record."""
    inputs = JobInputs(spark, data_dir)
    return verdicts.best_verdicts(inputs.verdicts(PAIRWISE), inputs.candidates()).drop(
        "call_id"
    )


def attach_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the master text for the id the chat model chose, if it was among the candidates."""
    inputs = JobInputs(spark, data_dir)
    calls = inputs.table("model_replies").filter(F.col("judge_mode") == LISTWISE)
    listwise_verdicts = inputs.verdicts(LISTWISE)
    matches = verdicts.attach_match(
        listwise_verdicts, inputs.candidates(), inputs.masters()
    )
    all_records = (
        calls.select("record_id").distinct().join(matches, "record_id", "left")
    )
    return all_records.select(
        "record_id",
        "matched_id",
        "source",
        "similarity_score",
        "confidence_score",
        "reason",
    )


def stale_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored verdicts whose master was changed or deleted after the model judged it."""
    inputs = JobInputs(spark, data_dir)
    return verdicts.stale_verdicts(
        inputs.verdicts(LISTWISE), inputs.table("master_changes")
    )


def reuse_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate stored verdicts to duplicates and flag records that still need a model call."""
    inputs = JobInputs(spark, data_dir)
    return verdicts.propagate_to_duplicates(
        inputs.table("incoming_records"), inputs.verdicts(LISTWISE), ATTRIBUTES
    )
