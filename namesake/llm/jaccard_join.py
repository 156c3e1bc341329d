"""Exact Jaccard self-join on word shingles, and near-duplicate grouping based on it.

1. Deduplicate documents with identical shingle sets, so later steps process each set once.
2. Index the segment subsets of all sets. A set with enough unique subsets has zero-cost lookups and
   therefore no match. This prunes most of a corpus without shuffling any text.
3. For the remaining sets, also index the one-deletion neighbourhoods and allocate lookups by cost.
4. Compare each set with the pivot (most typical member) of the posting lists it probes. This
   connects a large cluster of near duplicates in linear time. Only posting lists that still span
   two components are then compared exhaustively.

Words are split on ASCII whitespace, with A-Z lower-cased. Shingles are compared by 64-bit hashes,
and whole sets by 128-bit fingerprints.
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesake.llm.corpus import (
    broadcast_if_small,
    select_id_and_text,
    filter_by_row_keys,
    ensure_parallelism,
    row_key,
    unused_name,
)
from namesake.llm.overlaps import verify_candidates
from namesake.llm.ragged import as_lists
from namesake.llm.segment_index import allocate_lookups, count_shared_segments
from namesake.llm.shingles import Similarity, shingle_sets
from namesake.llm.words import split_batches
from namesake.operators.components import connected_components
from namesake.operators.skew import skew_join
from namesake.runtime import pin

_SET_KEY_COLUMNS = ["set_high", "set_low"]
_PROFILE_SCHEMA = (
    "doc_id bigint, row_key struct<id: bigint, hash: bigint>, n_shingles bigint, "
    "set_high bigint, set_low bigint, n_subsets bigint, "
    "entries array<struct<entry: bigint, n_spare: bigint>>, sparse_bands bigint"
)


def near_duplicate_groups(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (its component's lowest id) per document.

    A text shorter than the shingle width counts as one shingle. A null text, or one without words,
    matches nothing, not even its exact duplicates. The threshold is inclusive. Rows with a null id
    are matched normally, and `component_id` is null only if every id in the group is null.
    """
    grouped = _assign_group_representatives(documents, similarity)
    return grouped.select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate each group from `near_duplicate_groups`, keeping one row with the lowest id."""
    grouped = _assign_group_representatives(documents, similarity).filter(
        F.col("n_shingles") > 0
    )
    is_representative = (F.col("row_key") == F.col("first.row_key")).alias("stays")
    duplicate_keys = pin(
        grouped.groupBy("row_key", is_representative)
        .count()
        .filter("NOT stays OR count > 1")
    )
    unique_rows = filter_by_row_keys(documents, duplicate_keys, "left_anti")
    if (repeated_keys := duplicate_keys.filter("stays")).isEmpty():
        return unique_rows
    key_column = unused_name(documents.columns, "row_key")
    repeated_rows = filter_by_row_keys(
        documents, repeated_keys, "left_semi"
    ).withColumn(key_column, row_key())
    return unique_rows.union(
        repeated_rows.dropDuplicates([key_column]).drop(key_column)
    )


class SimilarPairs(NamedTuple):
    """Result of `similar_pairs`.

    `pairs` has `doc_id_a`, `doc_id_b` and `jaccard`. `members` maps each `doc_id` to its
    `representative`.
    """

    pairs: DataFrame
    members: DataFrame


def similar_pairs(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> SimilarPairs:
    """Return all matching pairs of distinct shingle sets, identifying each set by its lowest id.

    A cluster of n near duplicates produces about n^2/2 pairs. Prefer `near_duplicate_groups` if
    only group membership is needed.
    """
    tables = _prepare_join_tables(documents, similarity)
    singletons = tables.lookups.withColumns(
        {"component": F.col("rank"), "n_sets": F.lit(1)}
    )
    edges = verify_candidates(
        _cross_component_candidates(singletons),
        tables.texts,
        similarity,
        every_link=True,
    )
    ordered_edges = edges.select(F.least("a", "b"), F.greatest("a", "b"), "jaccard")
    edges = pin(ordered_edges.toDF(*edges.columns))
    pairs = edges.distinct()
    for side in ("a", "b"):
        ids = tables.suspects.select("rank", "first.doc_id").toDF(side, f"id_{side}")
        pairs = skew_join(pairs, ids, [side], keys_from=edges)
    sorted_ids = F.sort_array(F.array("id_a", "id_b"))
    members = _with_representative(tables.profiles, tables.sets)
    return SimilarPairs(
        pairs.select(
            sorted_ids[0].alias("doc_id_a"), sorted_ids[1].alias("doc_id_b"), "jaccard"
        ),
        members.select("doc_id", F.col("first.doc_id").alias("representative")),
    )


class _JoinTables(NamedTuple):
    """Materialized tables for one self-join. `suspects` holds the sets that may have a match."""

    profiles: DataFrame
    sets: DataFrame
    suspects: DataFrame
    texts: DataFrame
    lookups: DataFrame


def _prepare_join_tables(documents: DataFrame, similarity: Similarity) -> _JoinTables:
    documents = ensure_parallelism(select_id_and_text(documents)).withColumn(
        "row_key", row_key()
    )
    profile_batches = functools.partial(_profile_documents, similarity=similarity)
    profiles = pin(documents.mapInArrow(profile_batches, _PROFILE_SCHEMA))
    n_subsets, sparse_mask = profiles.agg(
        F.sum("n_subsets"), F.bit_or("sparse_bands")
    ).first()
    sets = pin(
        profiles.filter(F.col("n_shingles") > 0)
        .groupBy(*_SET_KEY_COLUMNS, "n_shingles", "n_subsets", "entries")
        .agg(F.min(_representative_sort_key()).alias("first"))
    )
    candidate_sets = pin(
        _find_candidate_sets(
            sets, count_shared_segments(documents, similarity, n_subsets or 0)
        )
    )
    candidate_keys = broadcast_if_small(candidate_sets.select("first.row_key", "rank"))
    texts = pin(
        documents.join(candidate_keys, "row_key")
        .select("rank", "text")
        .dropDuplicates(["rank"])
    )
    lookups = allocate_lookups(
        texts,
        similarity,
        n_shingles=candidate_sets.agg(F.sum("n_shingles")).first()[0] or 0,
        sparse_bands=[band for band in range(63) if (sparse_mask or 0) >> band & 1],
    )
    return _JoinTables(profiles, sets, candidate_sets, texts, pin(lookups))


def _profile_documents(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = shingle_sets(batch["text"], similarity.width)
        segments = similarity.segments(sets)
        set_indices, (high, low) = segments.set_of_entry, sets.fingerprints()
        n_subsets = segments.total(segments.fill > 0)
        is_sparse = segments.total(np.minimum(segments.fill, 2)) < segments.needed
        sum_per_set = functools.partial(np.bincount, set_indices, minlength=len(batch))
        entries = pa.StructArray.from_arrays(
            [high[set_indices] + segments.band, n_subsets - segments.needed],
            ["entry", "n_spare"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "n_shingles": sets.sizes,
                "set_high": high,
                "set_low": low,
                "n_subsets": sum_per_set(n_subsets).astype(np.int64),
                "entries": as_lists(entries, sum_per_set()),
                "sparse_bands": sum_per_set(is_sparse << segments.band).astype(
                    np.int64
                ),
            }
        )


def _representative_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")


def _find_candidate_sets(sets: DataFrame, shared_counts: DataFrame) -> DataFrame:
    """Return sets with too few unique subsets to prune, ranked by descending shared fraction."""
    n_shared = F.coalesce("n_shared", F.lit(0))
    exceeds_spare = n_shared > F.col("n_spare")
    return (
        sets.select("*", F.inline("entries"))
        .join(shared_counts, "entry", "left")
        .groupBy(*_SET_KEY_COLUMNS, "n_shingles", "n_subsets", "first")
        .agg(F.sum(n_shared).alias("n_shared"), F.bool_or(exceeds_spare).alias("open"))
        .filter("open")
        .orderBy(F.desc(F.col("n_shared") / F.col("n_subsets")), *_SET_KEY_COLUMNS)
        .select(
            *_SET_KEY_COLUMNS,
            "n_shingles",
            "first",
            F.monotonically_increasing_id().alias("rank"),
        )
    )


def _assign_group_representatives(
    documents: DataFrame, similarity: Similarity
) -> DataFrame:
    tables = _prepare_join_tables(documents, similarity)
    pivot_components = connected_components(
        verify_candidates(_pivot_candidates(tables.lookups), tables.texts, similarity)
    )
    with_sizes = skew_join(
        pivot_components, pivot_components.groupBy("component").count(), ["component"]
    )
    labelled = tables.lookups.join(
        with_sizes.withColumnRenamed("node", "rank"), "rank", "left"
    )
    labelled = labelled.withColumns(
        {
            "component": F.coalesce("component", "rank"),
            "n_sets": F.coalesce("count", F.lit(1)),
        }
    )
    cross_edges = verify_candidates(
        _cross_component_candidates(pin(labelled)), tables.texts, similarity
    ).select("a", "b")
    components = connected_components(
        cross_edges.union(pivot_components.select("node", "component"))
    )

    matched_sets = pin(
        tables.suspects.join(components.withColumnRenamed("node", "rank"), "rank")
    )
    representatives = matched_sets.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    assignments = skew_join(matched_sets, representatives, ["component"]).select(
        *_SET_KEY_COLUMNS, "leader"
    )
    sets = tables.sets.join(assignments, _SET_KEY_COLUMNS, "left").withColumn(
        "first", F.coalesce("leader", "first")
    )
    return _with_representative(tables.profiles, sets)


def _with_representative(profiles: DataFrame, sets: DataFrame) -> DataFrame:
    joined = skew_join(
        profiles, sets.select(*_SET_KEY_COLUMNS, "first"), _SET_KEY_COLUMNS, "left"
    )
    return joined.withColumn("first", F.coalesce("first", _representative_sort_key()))


def _pivot_candidates(lookups: DataFrame) -> DataFrame:
    """Group each pivot with the sets that probe its posting lists, for `verify_candidates`."""
    set_columns = ("rank", "n_shingles", F.col("rank").alias("component"))
    probers = lookups.select(F.explode("pivots").alias("group"), *set_columns).filter(
        "group != rank"
    )
    pivots = lookups.select(F.col("rank").alias("group"), *set_columns)
    return _union_probers_and_members(
        probers, pivots.join(probers.select("group").distinct(), "group")
    )


def _cross_component_candidates(lookups: DataFrame) -> DataFrame:
    """Build input for `verify_candidates` that covers every edge between two components.

    Each endpoint of an edge probes a posting list containing the other, so only the endpoint in the
    smaller component needs to probe. Posting lists are merged by their largest component, which
    avoids shuffling a large cluster once per list.
    """
    set_columns = ("rank", "n_shingles", "component")
    weight = F.struct("n_sets", "component").alias("weight")
    members = lookups.select(F.explode("member_of").alias("list"), *set_columns, weight)
    probers = lookups.select(F.explode("probes").alias("list"), *set_columns, weight)
    largest_components = members.groupBy("list").agg(F.max("weight").alias("largest"))
    cross_probers = pin(
        skew_join(probers, pin(largest_components), ["list"])
        .filter(F.col("weight") < F.col("largest"))
        .select("list", F.col("largest.component").alias("group"), *set_columns)
    )
    probed_members = skew_join(
        members, cross_probers.select("list", "group").distinct(), ["list"]
    )
    return _union_probers_and_members(
        cross_probers.select("group", *set_columns),
        probed_members.select("group", *set_columns),
    ).distinct()


def _union_probers_and_members(probers: DataFrame, members: DataFrame) -> DataFrame:
    flagged_probers = probers.withColumn("is_prober", F.lit(True))
    return flagged_probers.unionByName(members.withColumn("is_prober", F.lit(False)))
