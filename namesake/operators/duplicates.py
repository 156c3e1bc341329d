"""Deduplicate a table by matching it against itself."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from namesake.functions.text import (
    comparable,
    count_non_blank,
    fingerprint,
    trim_to_null,
)
from namesake.operators.agreement import with_agreement
from namesake.operators.candidates import join_documents
from namesake.operators.components import connected_components
from namesake.operators.edit_bounds import SKETCH_WIDTH, SketchTile, sketch_fields
from namesake.operators.skew import skew_join
from namesake.operators.tiles import compare_in_blocks
from namesake.runtime import pin, repartition_if_small

_FIRST_PASS_PARTNERS = 16
# The driver holds several copies of a broadcast, so sketches above this size are shuffled instead.
_BROADCAST_BYTES = 16 << 20


def duplicate_groups(
    records: DataFrame,
    attributes: Sequence[str],
    blocking_key: Column,
    threshold: float,
) -> DataFrame:
    """Cluster records that are transitively linked by blocking key and field agreement.

    Returns one row per `id` with its `group_id` (the lowest id), `group_size` and `survivor_id`
    (the most complete member, breaking ties by lowest id). `blocking_key` must be null for records
    whose attributes are blank.
    """
    metadata = F.struct(*(comparable(name).alias(name) for name in attributes))
    values = [F.col("metadata")[name] for name in attributes]
    # Exact duplicates always match, so collapse them first. Rows with a null block stay separate.
    dedup_key = fingerprint("block", "metadata", F.when(F.isnull("block"), F.col("id")))
    keyed_df = (
        repartition_if_small(records)
        .select("id", blocking_key.alias("block"), metadata.alias("metadata"))
        .withColumn("form", dedup_key)
    )
    distinct_df = pin(
        keyed_df.groupBy("form", "block", "metadata")
        .agg(F.min("id").alias("id"), F.count("*").alias("n_copies"))
        .withColumns(
            {
                "n_filled": count_non_blank(values),
                "sketch": sketch_fields(F.array(*values)),
            }
        )
    )
    components = _linked_components(
        distinct_df.filter(F.isnotnull("block")), len(attributes), threshold
    )

    members = _with_component_labels(distinct_df, components).withColumnRenamed(
        "label", "group_id"
    )
    groups = members.groupBy("group_id").agg(
        F.sum("n_copies").alias("group_size"),
        F.min(F.struct(-F.col("n_filled"), "id"))["id"].alias("survivor_id"),
    )
    group_lookup = skew_join(members.select("form", "group_id"), groups, ["group_id"])
    return skew_join(keyed_df.select("id", "form"), group_lookup, ["form"]).drop("form")


def build_golden_records(members: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the surviving record for each `survivor_id`, with blanks filled from its group.

    A blank attribute takes the non-blank value with the lowest id, or is unchanged if none exists.
    """

    def first_non_blank(name: str) -> Column:
        return F.min_by(
            name, F.when(trim_to_null(name).isNotNull(), F.col("id"))
        ).alias(name)

    fallback_struct = F.struct(*map(first_non_blank, attributes)).alias("_offer")
    fallbacks = members.groupBy("survivor_id").agg(fallback_struct)
    filled_columns = {
        name: F.coalesce(
            F.when(trim_to_null(name).isNull(), F.col("_offer")[name]), name
        )
        for name in attributes
    }
    survivors = members.filter(F.col("id") == F.col("survivor_id")).join(
        fallbacks, "survivor_id"
    )
    return survivors.withColumns(filled_columns).drop("survivor_id", "_offer")


def _linked_components(
    records: DataFrame, n_fields: int, threshold: float
) -> DataFrame:
    """Compute exact connected components without verifying every edge in a large component.

    The first pass checks only each record's top candidates. Records whose candidates were truncated
    get a second pass over all candidates that are not yet in their component.
    """
    row_bytes = 8 * SKETCH_WIDTH * n_fields

    def find_candidates(
        queries: DataFrame, targets: DataFrame, max_candidates: int | None
    ) -> DataFrame:
        pairs = compare_in_blocks(
            repartition_if_small(queries).select(
                F.col("id").alias("query_id"),
                F.array("block").alias("blocks"),
                "label",
                "sketch",
            ),
            targets.select(F.col("id").alias("target_id"), "block", "label", "sketch"),
            lambda tile: SketchTile(tile, n_fields, threshold, max_candidates).suspects,
            StructType.fromDDL("a bigint, b bigint, has_more boolean"),
            row_bytes=row_bytes,
            broadcast_rows=_BROADCAST_BYTES // row_bytes,
        )
        return pin(pairs)

    def verify_candidates(pairs: DataFrame) -> DataFrame:
        documents = records.select("id", "metadata")
        candidates = repartition_if_small(pairs.select("a", "b")).toDF(
            "master_id", "record_id"
        )
        scored_pairs = with_agreement(join_documents(candidates, documents, documents))
        edges = scored_pairs.filter(F.col("agreement") >= threshold)
        return edges.select(
            F.col("master_id").alias("a"), F.col("record_id").alias("b")
        )

    singletons = records.withColumn("label", F.col("id"))
    first_pass_pairs = find_candidates(singletons, singletons, _FIRST_PASS_PARTNERS)
    components = connected_components(verify_candidates(first_pass_pairs))
    pending_ids = first_pass_pairs.filter("has_more").select(F.col("b").alias("id"))
    if pending_ids.isEmpty():
        return components
    labelled_df = _with_component_labels(records, components)
    remaining_pairs = find_candidates(
        labelled_df.join(pending_ids, "id", "left_semi"), labelled_df, None
    )
    return connected_components(
        components.toDF("a", "b").union(verify_candidates(remaining_pairs))
    )


def _with_component_labels(records: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = records.join(components.toDF("id", "label"), "id", "left")
    return joined_df.withColumn("label", F.coalesce("label", "id"))
