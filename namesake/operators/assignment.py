"""Greedy one-to-one matching of records to masters, highest score first."""

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesake.operators.candidates import PAIR_KEY
from namesake.operators.components import connected_components
from namesake.operators.skew import first_per_group, skew_join
from namesake.runtime import FINISH_EDGES, parallelism, pin

# A parallel pass has stalled on a long chain if more than this fraction of pairs remains.
_STALL_RATIO = 0.9
_CUTOFF_RANK = 100


def assign_one_to_one(candidates: DataFrame) -> DataFrame:
    """Match pairs greedily by descending score, breaking ties by `record_id`, then `master_id`.

    Greedy matching always includes mutual best pairs (Preis, 1999), so each pass selects all of
    them at once and drops conflicting pairs. When long chains stall progress, the remaining pairs
    are split into connected components that are matched independently. For components too large
    for one task, only a bounded number of top-scoring pairs is processed in that pass.
    """
    max_pairs = FINISH_EDGES.of(candidates.sparkSession)
    remaining = pin(candidates)
    n_remaining, stalled = remaining.count(), False
    matches = []
    while n_remaining > max_pairs or not matches:
        selected = (
            _assign_by_component(remaining, max_pairs)
            if stalled
            else _mutual_best_pairs(remaining)
        )
        matches.append(pin(selected))
        remaining = pin(_drop_conflicting_pairs(remaining, matches[-1]))
        n_before = n_remaining
        n_remaining = remaining.count()
        stalled = not stalled and n_remaining > _STALL_RATIO * n_before
    matches.append(_greedy_assign_partitions(remaining.repartition(1)))
    return functools.reduce(DataFrame.unionByName, matches).select(*candidates.columns)


def _greedy_order() -> list[Column | str]:
    return [F.desc("score"), *PAIR_KEY]


def _mutual_best_pairs(pairs: DataFrame) -> DataFrame:
    by_record, by_master = (
        first_per_group(pairs, [key], _greedy_order()) for key in PAIR_KEY
    )
    return by_record.join(by_master, list(PAIR_KEY), "left_semi")


def _drop_conflicting_pairs(pairs: DataFrame, matches: DataFrame) -> DataFrame:
    remaining = pairs
    for key in PAIR_KEY:
        remaining = skew_join(
            remaining, matches.select(key), [key], "left_anti", keys_from=pairs
        )
    return remaining


def _assign_by_component(pairs: DataFrame, max_pairs: int) -> DataFrame:
    anchors = pairs.groupBy("record_id").agg(F.min("master_id").alias("anchor"))
    master_edges = (
        skew_join(pairs, anchors, ["record_id"])
        .select("anchor", "master_id")
        .toDF("a", "b")
    )
    components = connected_components(master_edges).toDF("master_id", "_component")
    labelled = skew_join(pairs, components, ["master_id"], "left")
    labelled = pin(
        labelled.withColumn("_component", F.coalesce("_component", "master_id"))
    )
    large_components = pin(
        labelled.groupBy("_component").count().filter(F.col("count") > max_pairs)
    )

    small_component_pairs = skew_join(
        labelled, large_components, ["_component"], "left_anti"
    )
    partitioned = small_component_pairs.repartition(
        parallelism(pairs.sparkSession), "_component"
    )
    matches = _greedy_assign_partitions(partitioned, "_component").select(
        *pairs.columns
    )
    if n_remaining := large_components.agg(F.sum("count")).first()[0]:
        remaining = skew_join(
            labelled, large_components, ["_component"], "left_semi"
        ).select(*pairs.columns)
        return matches.union(_walk_strongest(remaining, max_pairs, n_remaining))
    return matches


def _greedy_assign_partitions(pairs: DataFrame, *component_cols: str) -> DataFrame:
    """Run greedy matching within each partition, separately for each `component_cols` group."""

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_component = None
        for batch in batches:
            matched_indices = []
            columns = (batch[name].to_pylist() for name in (*PAIR_KEY, *component_cols))
            for i, (record_id, master_id, *component) in enumerate(zip(*columns)):
                if component != current_component:
                    current_component = component
                    matched_records = set()
                    matched_masters = set()
                if (
                    record_id not in matched_records
                    and master_id not in matched_masters
                ):
                    matched_records.add(record_id)
                    matched_masters.add(master_id)
                    matched_indices.append(i)
            yield batch.take(pa.array(matched_indices, pa.int64()))

    sorted_pairs = pairs.sortWithinPartitions(*component_cols, *_greedy_order())
    return sorted_pairs.mapInArrow(assign_partition, pairs.schema)


def _walk_strongest(pairs: DataFrame, max_pairs: int, n_pairs: int) -> DataFrame:
    """Greedily match up to `max_pairs` top pairs. Lower-ranked pairs cannot affect the result."""
    if n_pairs > max_pairs:
        # Filter at a sampled cutoff near rank `max_pairs`, so that each partition does not send
        # its own top `max_pairs` rows to a single task.
        sample = pairs.sample(min(_CUTOFF_RANK / max_pairs, 1.0), seed=0).orderBy(
            *_greedy_order()
        )
        if len(top_rows := sample.take(_CUTOFF_RANK)) == _CUTOFF_RANK:
            cutoff_keys = (
                F.lit(top_rows[-1][key]).cast(pairs.schema[key].dataType)
                for key in PAIR_KEY
            )
            sort_key = F.struct(-F.col("score"), *PAIR_KEY)
            pairs = pairs.filter(
                sort_key <= F.struct(F.lit(-top_rows[-1].score), *cutoff_keys)
            )
    return _greedy_assign_partitions(
        pairs.orderBy(*_greedy_order()).limit(max_pairs).repartition(1)
    )
