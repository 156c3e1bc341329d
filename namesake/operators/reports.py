"""Summary reports on input data, search results, chat model replies and matches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namesake.functions.text import comparable
from namesake.functions.times import utc_date
from namesake.functions.vectors import get_embedding_error
from namesake.operators.candidates import PAIR_KEY, rank_candidates
from namesake.operators.skew import skew_join
from namesake.runtime import pin_if_large

# 2^14 HyperLogLog registers keep the standard error of distinct counts below 1%.
_SKETCH_BITS = 14
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# Models see scores to six decimal places, so a reported score within this tolerance is correct.
_REPORTED_SCORE_TOLERANCE = 1e-6


def profile_attributes(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return each attribute's null and empty counts, max length and approximate distinct count."""
    profiles = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(name)).alias("n_null"),
            F.count_if(F.trim(name) == "").alias("n_empty"),
            F.max(F.length(name)).alias("max_length"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(comparable(name), _SKETCH_BITS)
            ).alias("n_distinct"),
        )
        for name in attributes
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def vector_coverage(master: DataFrame, vectors: DataFrame, dimension: int) -> DataFrame:
    """Return masters without a valid vector and orphaned vectors, with the reason in `problem`."""
    embedding_error = get_embedding_error(F.col("embedding"), dimension).alias("flaw")
    validated = vectors.select("id", F.struct(embedding_error).alias("_vector"))
    problem = (
        F.when(F.isnull("_in_master"), "orphan")
        .when(F.isnull("_vector"), "missing")
        .otherwise(F.col("_vector.flaw"))
    )
    joined = master.withColumn("_in_master", F.lit(True)).join(validated, "id", "full")
    return joined.select(*master.columns, problem.alias("problem")).filter(
        F.isnotnull("problem")
    )


def score_quantiles(candidates: DataFrame) -> DataFrame:
    """Return the pair count and approximate score quantiles for each `hit_rank`."""
    quantiles = F.percentile_approx("score", list(_QUANTILES.values()), 1000)
    return (
        rank_candidates(candidates)
        .groupBy("hit_rank")
        .agg(
            F.count("*").alias("n_pairs"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def audit_replies(calls: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count failures, hallucinated ids and wrong scores in parsed `calls`, per model and mode."""
    keyed_calls = calls.withColumn("master_id", F.col("document_id")).drop(
        "reply", "reason"
    )
    joined = skew_join(pin_if_large(keyed_calls), candidates, PAIR_KEY, "left")
    is_valid = F.isnull("error")
    # Round so that floating-point error cannot push a difference equal to the tolerance over it.
    score_diff = F.round(F.abs(F.col("similarity_score") - F.col("score")), 12)
    return joined.groupBy("model_name", "judge_mode").agg(
        F.count("*").alias("n_calls"),
        F.count_if(F.col("error") == "no_reply").alias("n_failed"),
        F.count_if(is_valid).alias("n_valid"),
        F.count_if(is_valid & F.isnull("score")).alias("n_foreign_id"),
        F.count_if(score_diff > _REPORTED_SCORE_TOLERANCE).alias("n_wrong_echo"),
        F.avg("confidence_score").alias("mean_confidence"),
    )


def compare_modes(listwise: DataFrame, pairwise: DataFrame) -> DataFrame:
    """Compare the masters chosen by listwise and best pairwise verdicts, for records with both."""
    listwise_matches = listwise.select(
        "record_id",
        F.col("document_id").alias("listwise_id"),
        F.col("confidence_score").alias("listwise_confidence"),
    )
    return listwise_matches.join(pairwise, "record_id").select(
        "record_id",
        "listwise_id",
        F.col("master_id").alias("pairwise_id"),
        "listwise_confidence",
        F.col("confidence_score").alias("pairwise_confidence"),
        (F.col("listwise_id") == F.col("master_id")).alias("same_match"),
    )


def master_rollup(
    master: DataFrame, records: DataFrame, matches: DataFrame, name_column: str
) -> DataFrame:
    """Count matched records, distinct sources and distinct `name_column` values per master."""
    match_results = matches.select("record_id", "matched_id", "confidence_score")
    matched = records.join(match_results, "record_id")
    totals = matched.groupBy(F.col("matched_id").alias("id")).agg(
        F.count("*").alias("n_records"),
        F.count_distinct("source_id").alias("n_sources"),
        F.count_distinct(name_column).alias("n_names"),
        F.avg("confidence_score").alias("mean_confidence"),
        F.max("received_at").alias("last_received_at"),
    )
    all_masters = master.select("id").join(totals, "id", "left")
    return all_masters.fillna(0, ["n_records", "n_sources", "n_names"])


def source_report(
    records: DataFrame, matches: DataFrame, min_confidence: float
) -> DataFrame:
    """Summarise confident matches per source and UTC day, with a rolling 7-day match rate."""
    daily = (
        records.join(
            matches.select("record_id", "confidence_score"), "record_id", "left"
        )
        .groupBy("source_id", utc_date("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(F.col("confidence_score") >= min_confidence).alias(
                "n_confident"
            ),
            F.avg("confidence_score").alias("mean_confidence"),
        )
    )
    # The window runs over daily aggregates, so a high-volume source does not cause skew.
    week = (
        Window.partitionBy("source_id")
        .orderBy(F.unix_date("received_date"))
        .rangeBetween(-6, 0)
    )
    rolling_rate = F.sum("n_confident").over(week) / F.sum("n_records").over(week)
    return daily.withColumn("rate_7d", rolling_rate)
