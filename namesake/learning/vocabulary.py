"""Learn IDF word weights that distinguish companies, and abbreviations used in incoming records."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from namesake.functions.scores import round_score
from namesake.functions.text import tokenize_words
from namesake.operators.candidates import PAIR_KEY, join_documents, retrieval_order
from namesake.operators.skew import skew_join, rank_within_group
from namesake.runtime import repartition_if_small
from namesake.sources.tables import VersionedTable


def learn_abbreviations(
    true_pairs: DataFrame, attributes: Sequence[str], min_pairs: int = 2
) -> DataFrame:
    """Find record words (`short_form`) that abbreviate a word in the true master (`long_form`)."""
    attribute_tokens = [
        F.struct(
            F.lit(name).alias("attribute"),
            tokenize_words(F.col("metadata")[name]).alias("short_form"),
            tokenize_words(F.col("master_metadata")[name]).alias("long_form"),
        )
        for name in attributes
    ]
    short = F.col("short_form")
    long = F.col("long_form")
    aligned = (
        true_pairs.select("master_id", F.inline(F.array(*attribute_tokens)))
        .filter(F.array_size(short) == F.array_size(long))
        .select(
            "master_id",
            "attribute",
            F.inline(F.array_distinct(F.arrays_zip(short, long))),
        )
    )
    is_candidate = (F.length(short) < F.length(long)) & long.startswith(
        short.substr(1, 1)
    )
    return (
        aligned.filter(is_candidate & _is_subsequence(short, long))
        .groupBy("attribute", "short_form", "long_form")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_distinct("master_id").alias("n_masters"),
        )
        .filter(F.col("n_pairs") >= min_pairs)
    )


def _is_subsequence(short: Column, long: Column) -> Column:
    """Return whether the characters of `short` appear in order in `long`, allowing gaps."""

    def advance(n_matched: Column, character: Column) -> Column:
        return n_matched + (F.substring(short, n_matched + 1, 1) == character).cast(
            "int"
        )

    characters = F.regexp_extract_all(long, F.lit("."), 0)
    return F.aggregate(characters, F.lit(0), advance) == F.length(short)


def learn_word_weights(masters: DataFrame, table: VersionedTable) -> None:
    """Store each master word's smoothed inverse document frequency as its `weight`."""
    n_masters = masters.count()
    idf = 1 + F.log((n_masters + 1) / (F.count("*") + 1))
    weights = (
        _explode_distinct_words(repartition_if_small(masters))
        .groupBy("word")
        .agg(idf.alias("weight"))
    )
    table.replace(weights, unseen_weight=1 + math.log(n_masters + 1))


def rescore_by_rarity(
    candidates: DataFrame,
    records: DataFrame,
    masters: DataFrame,
    weights: VersionedTable,
) -> DataFrame:
    """Rerank candidates by IDF-weighted cosine similarity, adding `rarity_score` and `new_rank`."""
    records, masters = (
        repartition_if_small(df.select("id", "content"), "id")
        for df in (records, masters)
    )
    version = weights.latest()
    sq_weight = F.coalesce("weight", F.lit(version.properties["unseen_weight"])) ** 2

    def group_weights(documents: DataFrame) -> GroupedData:
        return skew_join(
            _explode_distinct_words(documents), weights.read(version), ["word"], "left"
        ).groupBy("id")

    # Every shared word occurs in the master, so only the master side needs per-word weights.
    norm = F.sqrt(F.sum(sq_weight)).alias("length")
    terms = F.collect_list(F.struct("word", sq_weight.alias("square"))).alias("terms")
    record_words = records.select(
        "id", F.array_distinct(tokenize_words("content")).alias("words")
    ).join(group_weights(records).agg(norm), "id", "left")
    master_terms = masters.select("id").join(
        group_weights(masters).agg(norm, terms), "id", "left"
    )

    shared_terms = F.filter(
        "master_terms", lambda term: F.array_contains("words", term["word"])
    )
    dot_product = F.aggregate(
        shared_terms, F.lit(0.0), lambda acc, term: acc + term["square"]
    )
    cosine = F.zeroifnull(dot_product / (F.col("length") * F.col("master_length")))
    scored = join_documents(candidates, record_words, master_terms).select(
        *PAIR_KEY, "score", round_score(cosine).alias("rarity_score")
    )
    order = [F.desc("rarity_score"), *retrieval_order()]
    return rank_within_group(
        scored, ["record_id"], order, "new_rank", keys_from=candidates
    )


def _explode_distinct_words(documents: DataFrame) -> DataFrame:
    return documents.select(
        "id", F.explode(F.array_distinct(tokenize_words("content"))).alias("word")
    )
