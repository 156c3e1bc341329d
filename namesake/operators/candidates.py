"""Candidate lists: rows of (`record_id`, `master_id`, `score`), from any retrieval method."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesake.operators.skew import (
    find_hot_keys,
    skew_join,
    rank_within_group,
    top_per_group,
)
from namesake.runtime import pin_if_large, repartition_if_small

PAIR_KEY = ("record_id", "master_id")

# The standard smoothing constant for reciprocal rank fusion (Cormack et al., 2009).
_RRF_K = 60


def retrieval_order() -> list[Column]:
    return [F.desc("score"), F.asc("master_id")]


def deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Drop duplicate candidate rows. The other functions here expect deduplicated input."""
    return pin_if_large(
        repartition_if_small(
            candidates.select(*PAIR_KEY, "score"), *PAIR_KEY
        ).distinct()
    )


def rank_candidates(
    candidates: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add `hit_rank`, the rank of each candidate within its record's list."""
    return rank_within_group(
        candidates, ["record_id"], retrieval_order(), "hit_rank", keys_from
    )


def select_best_candidate(
    ranked: DataFrame, metric: Column, count_col: str, *columns: Column | str
) -> DataFrame:
    """Select `columns` from the candidate with the highest `metric` for each record.

    Ties are broken by lowest `hit_rank`. The record's candidate count is returned as `count_col`.
    """
    best = F.min_by(F.struct(*columns), F.struct(-metric, "hit_rank"))
    return (
        ranked.groupBy("record_id")
        .agg(F.count("*").cast("int").alias(count_col), best.alias("best"))
        .select("record_id", count_col, "best.*")
    )


def collect_in_retrieval_order(value: Column) -> Column:
    """Aggregate `value` over a record's candidates into an array in retrieval order."""
    entries = F.collect_list(
        F.struct(-F.col("score"), "master_id", value.alias("value"))
    )
    return F.sort_array(entries)["value"]


def collect_candidates(candidates: DataFrame) -> DataFrame:
    """Return one row per record, with its `n_candidates`, `master_ids` and `scores`."""
    hits_by_record = candidates.groupBy("record_id").agg(
        collect_in_retrieval_order(F.struct("master_id", "score")).alias("hits")
    )
    return hits_by_record.select(
        "record_id",
        F.size("hits").alias("n_candidates"),
        F.col("hits.master_id").alias("master_ids"),
        F.col("hits.score").alias("scores"),
    )


def join_documents(
    candidates: DataFrame, records: DataFrame, masters: DataFrame
) -> DataFrame:
    """Join each candidate to its record and master, dropping candidates that are missing either.

    Record columns keep their names; master columns are prefixed with `master_`.
    """
    masters = masters.toDF(*(f"master_{name}" for name in masters.columns))
    # Join records last so each record's pairs are co-located and the best can be selected locally.
    with_masters = skew_join(candidates, masters, ["master_id"])
    records = records.withColumnRenamed("id", "record_id")
    return skew_join(with_masters, records, ["record_id"], keys_from=candidates)


def fuse_rankings(
    k: int, keys_from: DataFrame | None = None, **rankings: DataFrame
) -> DataFrame:
    """Merge ranked candidate lists by reciprocal rank fusion, which needs no common score scale.

    Returns each record's top `k` masters with `hit_rank`, `fused_score` and one rank column per
    input list, named after its keyword. `keys_from` is a cheap DataFrame for skew detection, with
    roughly one `record_id` row per entry in the long lists. If it has no hot keys, a single
    shuffle serves both aggregation and ranking.
    """
    rank_dfs = [
        ranked.select(*PAIR_KEY, F.col("hit_rank").alias(name))
        for name, ranked in rankings.items()
    ]
    unioned = functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), rank_dfs
    )
    if keys_from is not None and find_hot_keys(keys_from, ["record_id"]) is None:
        unioned = unioned.repartition("record_id")
    fused_score = sum(F.zeroifnull(1 / (F.col(name) + _RRF_K)) for name in rankings)
    fused = (
        unioned.groupBy(*PAIR_KEY)
        .agg(*(F.min(name).alias(name) for name in rankings))
        .withColumn("fused_score", fused_score)
    )
    return top_per_group(
        fused, ["record_id"], [F.desc("fused_score"), "master_id"], k, "hit_rank"
    )
