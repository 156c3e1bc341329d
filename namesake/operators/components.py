"""Connected components, and entity clustering of high-scoring candidate pairs."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesake.operators.skew import skew_join
from namesake.runtime import FINISH_EDGES, pin, pin_if_large


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` in edges (`a`, `b`) with its `component`'s minimum node ID.

    Each pass contracts every node into its neighbour with the lowest random priority, shrinking
    even a long chain by a constant factor (Łącki et al., 2018). Once the edge count is small
    enough, the remaining graph is labelled in one task, and the labels are propagated back
    through the contractions in reverse order.
    """
    edges = _normalize_edges(edges)
    contractions = []
    for seed in itertools.count():
        if edges.count() <= FINISH_EDGES.of(edges.sparkSession):
            break
        contractions.append(_choose_parents(edges, seed))
        edges = _normalize_edges(_relabel_edges(edges, contractions[-1]))

    labels = pin(
        edges.repartition(1).mapInArrow(
            _label_in_memory, "node bigint, component bigint"
        )
    )
    if not contractions:
        return labels
    for parents in reversed(contractions):
        propagated = skew_join(
            parents, labels.withColumnRenamed("node", "parent"), ["parent"], "left"
        )
        # A parent with no edges left is a fully contracted component, so its ID is a unique label.
        labels = pin(
            propagated.select(
                "node", F.coalesce("component", "parent").alias("component")
            )
        )
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("lowest"))
    with_min_node = skew_join(labels, min_nodes, ["component"])
    return pin(with_min_node.select("node", F.col("lowest").alias("component")))


def entity_clusters(candidates: DataFrame, min_score: float) -> DataFrame:
    """Cluster the records and masters that are linked by a score of `min_score` or more.

    Returns one row per record: `cluster_id` is the cluster's minimum master ID, or null for an
    unlinked record, and `n_records` and `n_masters` give the cluster's size.
    """
    linked_master = F.when(F.col("score") >= min_score, F.col("master_id"))
    # Contracting each record into its lowest-ID master leaves a much smaller graph of masters only.
    anchors = pin_if_large(
        candidates.groupBy("record_id").agg(F.min(linked_master).alias("node"))
    )
    links = skew_join(
        candidates.filter(linked_master.isNotNull()), anchors, ["record_id"]
    )
    master_components = connected_components(
        links.select(F.col("node").alias("a"), linked_master.alias("b"))
    )

    labelled = skew_join(
        anchors.filter(F.isnotnull("node")), master_components, ["node"], "left"
    )
    cluster_id = F.coalesce("component", "node").alias("cluster_id")
    linked = pin_if_large(labelled.select("record_id", cluster_id))
    master_counts = master_components.groupBy(
        F.col("component").alias("cluster_id")
    ).count()
    cluster_sizes = (
        linked.groupBy("cluster_id")
        .agg(F.count("*").alias("n_records"))
        .join(master_counts, "cluster_id", "left")
        .select(
            "cluster_id", "n_records", F.coalesce("count", F.lit(1)).alias("n_masters")
        )
    )
    unlinked = anchors.filter(F.isnull("node")).select(
        "record_id",
        F.col("node").alias("cluster_id"),
        F.lit(1).alias("n_records"),
        F.lit(0).alias("n_masters"),
    )
    return unlinked.unionByName(skew_join(linked, cluster_sizes, ["cluster_id"]))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return pin(ordered.filter(F.col("a") != F.col("b")).distinct())


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node: str) -> Column:
        return F.xxhash64(node, F.lit(seed))

    min_priority_node = F.when(priority("a") < priority("b"), F.col("a")).otherwise(
        F.col("b")
    )
    parent_candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_priority_node.alias("parent")
    )
    return pin(
        parent_candidates.groupBy("node").agg(
            F.min_by("parent", priority("parent")).alias("parent")
        )
    )


def _relabel_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint in ("a", "b"):
        relabelled = skew_join(
            relabelled,
            parents.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            keys_from=edges,
        )
    return relabelled.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))


def _label_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label components by minimum node ID, using vectorized union-find with path compression."""
    edge_arrays = [
        np.stack([batch["a"], batch["b"]]).astype(np.int64) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
