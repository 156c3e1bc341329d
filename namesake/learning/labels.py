"""Apply manual match labels and evaluate retrieval and the judge against them."""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from namesake.operators.candidates import PAIR_KEY, join_documents
from namesake.operators.judges import DEFAULT_JUDGE
from namesake.runtime import pin_if_large, repartition_if_small

MAX_K = 10
_HOLDOUT_FOLDS = 5


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest `is_match` label for each pair."""
    latest = F.max_by("is_match", "label_id").alias("is_match")
    return pin_if_large(
        repartition_if_small(labels, *PAIR_KEY).groupBy(*PAIR_KEY).agg(latest)
    )


def apply_decisions(
    records: DataFrame, masters: DataFrame, candidates: DataFrame, labels: DataFrame
) -> DataFrame:
    """Resolve each record's match, with manual labels overriding the judge.

    Returns `status`, `matched_id`, `previous_id` (the judge's original choice) and
    `confidence_score` for each record.

    The pair most recently labelled true is `confirmed`, even if it was not a candidate. Otherwise,
    the best unlabelled candidate is `automatic`. A record is `rejected` if all its candidates are
    labelled false, and `unmatched` if it has no candidates.
    """
    pairs = (
        candidates.unionByName(labels, allowMissingColumns=True)
        .groupBy(*PAIR_KEY)
        .agg(
            F.max("score").alias("score"),
            F.max("label_id").alias("label_id"),
            F.max_by("is_match", "label_id").alias("is_match"),
        )
    )
    match_struct = F.struct("master_id", "confidence_score")
    sort_key = F.struct(-F.col("confidence_score"), -F.col("score"), "master_id")
    candidate_order = F.when(F.isnotnull("score"), sort_key)
    best_matches = (
        DEFAULT_JUDGE.rate(join_documents(pin_if_large(pairs), records, masters))
        .groupBy("record_id")
        .agg(
            F.max_by(match_struct, F.when(F.col("is_match"), F.col("label_id"))).alias(
                "confirmed"
            ),
            F.min_by(match_struct, F.when(F.isnull("is_match"), candidate_order)).alias(
                "automatic"
            ),
            F.min_by("master_id", candidate_order).alias("previous_id"),
        )
    )
    status = (
        F.when(F.isnotnull("confirmed"), "confirmed")
        .when(F.isnotnull("automatic"), "automatic")
        .when(F.isnotnull("previous_id"), "rejected")
        .otherwise("unmatched")
    )
    match = F.coalesce("confirmed", "automatic")
    joined = records.select(F.col("id").alias("record_id")).join(
        best_matches, "record_id", "left"
    )
    return joined.select(
        "record_id",
        status.alias("status"),
        match.master_id.alias("matched_id"),
        "previous_id",
        match.confidence_score.alias("confidence_score"),
    )


def is_held_out() -> Column:
    """Return whether a pair is in the holdout set. All pairs of a record share the same split."""
    return F.col("record_id") % _HOLDOUT_FOLDS == 0


def retrieval_recall(
    ranked: DataFrame, labels: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute recall@k and mean reciprocal rank from `hit_rank`, over records with a true match.

    `by` lists the columns of `labels` to group by, giving one curve per group.
    """
    first_hits = (
        labels.filter("is_match")
        .join(ranked, list(PAIR_KEY), "left")
        .groupBy(*by, "record_id")
        .agg(F.min("hit_rank").alias("first_hit"))
    )
    hits_at_k = F.when(F.col("first_hit") <= F.col("k"), F.col("count")).otherwise(0)
    histogram = first_hits.groupBy(*by, "first_hit").count()
    totals = _sweep_histogram(histogram, "k", range(1, MAX_K + 1), by).agg(
        F.sum("count").alias("n_records"),
        F.sum(hits_at_k).alias("n_found"),
        F.sum(F.zeroifnull(hits_at_k / F.col("first_hit"))).alias("reciprocals"),
    )
    return totals.withColumns(
        {
            "recall": F.try_divide("n_found", "n_records"),
            "mean_reciprocal_rank": F.try_divide("reciprocals", "n_records"),
        }
    ).drop("reciprocals")


def threshold_sweep(scored_pairs: DataFrame, step_pct: int = 5) -> DataFrame:
    """Compute precision and recall on the labelled pairs at each confidence threshold."""
    confidence_pct = F.floor(F.round(F.col("confidence_score") * 100, 8)).alias(
        "reached_pct"
    )
    is_accepted = F.col("reached_pct") >= F.col("threshold_pct")
    is_match = F.col("is_match")

    def count_pairs(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    histogram = scored_pairs.groupBy(confidence_pct, "is_match").count()
    totals = _sweep_histogram(histogram, "threshold_pct", range(0, 101, step_pct)).agg(
        count_pairs(is_accepted & is_match).alias("true_pos"),
        count_pairs(is_accepted & ~is_match).alias("false_pos"),
        (count_pairs(is_match) - count_pairs(is_accepted & is_match)).alias(
            "false_neg"
        ),
    )
    true_pos = F.col("true_pos")
    return totals.withColumns(
        {
            "match_precision": F.try_divide(true_pos, true_pos + F.col("false_pos")),
            "match_recall": F.try_divide(true_pos, true_pos + F.col("false_neg")),
        }
    )


def match_accuracy(
    matches_by_method: Mapping[str, DataFrame], labels: DataFrame
) -> DataFrame:
    """Compute the accuracy of each `method` over the records that have a true match.

    A record with an unlabelled prediction, or no prediction, counts as neither right nor wrong.
    """
    matchable_records = labels.filter("is_match").select("record_id").distinct()
    ground_truth = labels.withColumnRenamed("master_id", "matched_id")
    method_counts = (
        matchable_records.join(predictions, "record_id", "left")
        .join(ground_truth, ["record_id", "matched_id"], "left")
        .agg(
            F.lit(method).alias("method"),
            F.count("*").alias("n_records"),
            F.count_if("is_match").alias("n_right"),
            F.count_if(~F.col("is_match")).alias("n_wrong"),
        )
        for method, predictions in matches_by_method.items()
    )
    totals = functools.reduce(DataFrame.union, method_counts)
    return totals.withColumn("accuracy", F.try_divide("n_right", "n_records"))


def _sweep_histogram(
    histogram: DataFrame, param: str, values: range, by: Sequence[str] = ()
) -> GroupedData:
    """Replicate a small histogram for each parameter value, grouped by `by` and `param`.

    If `by` is empty, every value appears in the output even when there is no data.
    """
    if not by:
        empty_bin = histogram.sparkSession.range(1, numPartitions=1).toDF("count")
        histogram = histogram.unionByName(empty_bin, allowMissingColumns=True)
    return histogram.withColumn(param, F.explode(F.lit(list(values)))).groupBy(
        *by, param
    )
