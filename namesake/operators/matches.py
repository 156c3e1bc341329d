"""Post-process scored pairs: triage matches and derive updates to the master table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesake.functions.scores import round_score
from namesake.functions.text import (
    comparable,
    count_non_blank,
    fingerprint,
    trim_to_null,
    normalize_text,
)
from namesake.operators.judges import confidence_order
from namesake.operators.skew import skew_join, top_per_group
from namesake.runtime import pin_if_large, repartition_if_small


@dataclass(frozen=True)
class Thresholds:
    """Confidence thresholds for match triage.

    A match is rejected below `plausible`. It is accepted at or above `confident` if it leads the
    runner-up by at least `margin`.
    """

    plausible: float = 0.5
    confident: float = 0.8
    margin: float = 0.05


DEFAULT_THRESHOLDS = Thresholds()


def triage(
    records: DataFrame,
    scored_pairs: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Classify each `record_id` in `records` as `accept`, `review`, `reject` or `unmatched`."""

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(F.when(F.col("place") == rank, F.col(column)))

    margin = value_at_rank(1, "confidence_score") - value_at_rank(2, "confidence_score")
    top_matches = (
        top_per_group(
            scored_pairs.filter(F.isnull("error")),
            ["record_id"],
            confidence_order(),
            2,
            "place",
        )
        .groupBy("record_id")
        .agg(
            value_at_rank(1, "master_id").alias("matched_id"),
            value_at_rank(2, "master_id").alias("runner_up_id"),
            value_at_rank(1, "confidence_score").alias("confidence_score"),
            round_score(margin).alias("margin"),
        )
    )
    confidence = F.col("confidence_score")
    is_unambiguous = F.isnull("margin") | (F.col("margin") >= thresholds.margin)
    decision = (
        F.when(F.isnull("matched_id"), "unmatched")
        .when(confidence < thresholds.plausible, "reject")
        .when((confidence >= thresholds.confident) & is_unambiguous, "accept")
        .otherwise("review")
    )
    joined_df = records.select("record_id").join(top_matches, "record_id", "left")
    return joined_df.withColumn("decision", decision)


def exact_matches(records: DataFrame, masters: DataFrame) -> DataFrame:
    """Match documents to the lowest master id with equal content, ignoring case and punctuation."""
    join_key = normalize_text("content").alias("plain")
    keyed_df = pin_if_large(
        repartition_if_small(records).select(F.col("id").alias("record_id"), join_key)
    )
    master_lookup = (
        repartition_if_small(masters)
        .select("id", join_key)
        .groupBy("plain")
        .agg(F.min(F.when(F.col("plain") != "", F.col("id"))).alias("matched_id"))
    )
    return skew_join(
        keyed_df, master_lookup.filter(F.isnotnull("matched_id")), ["plain"]
    ).drop("plain")


def entity_key(key_columns: Sequence[str]) -> Column:
    """Hash `key_columns` into an entity key, ignoring case and surrounding whitespace."""
    return fingerprint(F.array(*map(comparable, key_columns)))


def unmatched_entities(
    records: DataFrame,
    scored_pairs: DataFrame,
    attributes: Sequence[str],
    key_columns: Sequence[str],
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Deduplicate records with no plausible match into one row per entity, with count `n_records`.

    Records are grouped by `key_columns`, and dropped if the first key column is blank. The most
    complete record represents each entity, breaking ties by lowest `record_id`.
    """
    max_scores = scored_pairs.groupBy("record_id").agg(
        F.max("confidence_score").alias("best")
    )
    matched_df = max_scores.filter(F.col("best") >= thresholds.plausible)
    sortable_record = F.struct(
        (-count_non_blank(attributes)).alias("_gaps"), "record_id", *attributes
    )
    return (
        records.filter(trim_to_null(key_columns[0]).isNotNull())
        .join(matched_df, "record_id", "left_anti")
        .groupBy(entity_key(key_columns))
        .agg(F.count("*").alias("n_records"), F.min(sortable_record).alias("fullest"))
        .select("fullest.*", "n_records")
        .drop("_gaps")
    )


def propose_values(matches: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Propose the most frequent value among matched records for each blank master attribute.

    `matches` holds the selected pairs with metadata from both sides. Ties are broken by lowest
    `record_id`.
    """
    candidate_values = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.when(
                trim_to_null(F.col("master_metadata")[name]).isNull(),
                trim_to_null(F.col("metadata")[name]),
            ).alias("value"),
        )
        for name in attributes
    ]
    value_counts = (
        matches.select(
            F.col("matched_id").alias("id"),
            "record_id",
            F.inline(F.array(*candidate_values)),
        )
        .filter(F.isnotnull("value"))
        .groupBy("id", "attribute", "value")
        .agg(F.count("*").alias("votes"), F.min("record_id").alias("first_voter"))
    )
    return value_counts.groupBy("id", "attribute").agg(
        F.min_by("value", F.struct(-F.col("votes"), "first_voter")).alias(
            "proposed_value"
        ),
        F.max("votes").alias("n_votes"),
        F.sum("votes").alias("n_voters"),
    )
