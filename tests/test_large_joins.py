"""Test shuffles and memory use of similarity joins when neither side fits in one tile."""

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from namesake import ReadyMadeVectors, VectorIndex
from namesake.arrays import to_list_array
from namesake.operators.neighbours import nearest
from namesake.operators.routing import SearchCells
from namesake.operators.tiles import compare_in_blocks
from tests.support import configured, get_physical_plan, rows
from tests.test_similarity import DIMENSION, to_arrow_table, brute_force_top_k


def make_tile_config(n_rows: int) -> dict:
    return {
        "spark.namesake.tileBytes": n_rows * 4 * DIMENSION,
        "spark.namesake.copyBytes": 0,
    }


def make_query_and_target_dfs(spark, queries, targets):
    return (
        spark.createDataFrame(
            to_arrow_table(queries, "id", "blocks", pa.list_(pa.int64()))
        ),
        spark.createDataFrame(to_arrow_table(targets, "id", "block", pa.int64())),
    )


@pytest.mark.parametrize("n_distinct", [1, 200])
def test_exact_search_does_not_replicate_rows_across_tiles(spark, n_distinct):
    vectors = np.random.default_rng(1).integers(0, 4, size=(260, DIMENSION)).tolist()
    targets = [(vectors[n % n_distinct], 0) for n in range(200)]
    queries = [(vector, [0]) for vector in vectors[200:]]
    with configured(spark, make_tile_config(40)):
        hits_df = nearest(
            *make_query_and_target_dfs(spark, queries, targets), DIMENSION
        )
    assert ("CartesianProduct" in get_physical_plan(hits_df)) == (n_distinct > 1)
    assert rows(hits_df) == brute_force_top_k(queries, targets, 3)


def test_shared_tiles_are_bounded_and_cover_each_pair_once(spark):
    def emit_tile_members(targets: pa.Table):
        target_ids = targets["target_id"].to_pylist()
        return lambda queries: [
            pa.record_batch({"q": [queries["query_id"].to_pylist()], "t": [target_ids]})
        ]

    queries_df = spark.range(300).toDF("query_id").withColumn("blocks", F.lit(["hot"]))
    targets_df = spark.range(200).select(
        F.col("id").alias("target_id"), F.lit("hot").alias("block")
    )
    schema = StructType.fromDDL("q array<bigint>, t array<bigint>")
    with configured(spark, make_tile_config(50)):
        joined_df = compare_in_blocks(
            queries_df, targets_df, emit_tile_members, schema, 4 * DIMENSION
        )
    assert "CartesianProduct" in get_physical_plan(joined_df)
    tiles = list(rows(joined_df).elements())
    assert max(len(side) for tile in tiles for side in tile) <= 75
    pair_counts = Counter(pair for tile in tiles for pair in itertools.product(*tile))
    assert pair_counts == Counter(itertools.product(range(300), range(200)))


def test_index_results_with_shared_tiles_match_single_tile(spark, work_dir):
    vectors = to_list_array(np.random.default_rng(0).normal(size=(500, DIMENSION)))
    master_df = spark.createDataFrame(
        pa.table({"id": np.arange(500), "embedding": vectors})
    )
    index = VectorIndex(spark, work_dir, ReadyMadeVectors(DIMENSION))
    reader = index.build(
        master_df, text="embedding", approximate=True, recall=None
    ).open()

    def run_searches():
        return reader.knn_join(master_df, source="embedding"), reader.near_duplicates(
            0.9
        )

    with configured(spark, make_tile_config(150)):
        shared_tile_dfs = run_searches()
    for actual_df, expected_df in zip(shared_tile_dfs, run_searches()):
        assert "CartesianProduct" in get_physical_plan(actual_df)
        assert rows(actual_df) == rows(expected_df)


def test_small_blocks_are_searched_with_one_shuffle(spark):
    vectors = iter(
        np.random.default_rng(1).integers(0, 4, size=(4000, DIMENSION)).tolist()
    )
    targets = [(next(vectors), n % 500) for n in range(1000)]
    queries = [(next(vectors), [n % 510]) for n in range(3000)]
    with configured(spark, make_tile_config(400)):
        hits_df = nearest(
            *make_query_and_target_dfs(spark, queries, targets), DIMENSION
        )
    assert "Window" not in get_physical_plan(
        hits_df
    ) and "Cartesian" not in get_physical_plan(hits_df)
    assert rows(hits_df) == brute_force_top_k(queries, targets, 3)


def test_tile_row_count_is_capped_for_narrow_rows(spark):
    def emit_tile_size(targets: pa.Table):
        return lambda queries: [
            pa.record_batch({"queries": [len(queries)], "targets": [len(targets)]})
        ]

    queries_df = spark.range(20_000).toDF("query_id").withColumn("blocks", F.lit([0]))
    targets_df = spark.range(300_000).toDF("target_id").withColumn("block", F.lit(0))
    schema = StructType.fromDDL("queries bigint, targets bigint")
    sizes = compare_in_blocks(
        queries_df, targets_df, emit_tile_size, schema, row_bytes=256
    ).collect()
    assert max(size.targets for size in sizes) <= 1 << 17
    assert sum(size.queries * size.targets for size in sizes) == 20_000 * 300_000


def test_hits_from_many_shards_are_pruned_before_shuffle(spark):
    vectors = np.random.default_rng(1).normal(size=(560, DIMENSION)).astype(np.float32)
    targets = [(vector, 0) for vector in vectors[:320]]
    queries = [(vector, [0]) for vector in vectors[320:]]
    expected = rows(
        nearest(*make_query_and_target_dfs(spark, queries, targets), DIMENSION)
    )
    with configured(spark, make_tile_config(10)):
        assert (
            rows(
                nearest(*make_query_and_target_dfs(spark, queries, targets), DIMENSION)
            )
            == expected
        )

    def emit_query_ids(targets: pa.Table):
        return lambda query_table: query_table.select(["query_id"]).to_batches()

    n_queries = 10 * max(spark.sparkContext.defaultParallelism, 8)
    queries_df = (
        spark.range(n_queries).toDF("query_id").withColumn("blocks", F.lit([0]))
    )
    targets_df = spark.range(320).toDF("target_id").withColumn("block", F.lit(0))
    schema = StructType.fromDDL("query_id bigint")
    with configured(spark, make_tile_config(10)):
        joined_df = compare_in_blocks(
            queries_df, targets_df, emit_query_ids, schema, 4 * DIMENSION
        )
    by_query = joined_df.withColumn("task", F.spark_partition_id()).groupBy("query_id")
    counts_df = by_query.agg(F.count("*"), F.count_distinct("task")).drop("query_id")
    assert rows(counts_df) == Counter({(32, 2): n_queries})


def get_query_task_assignments(spark, n_queries: int, n_targets: int):
    """Return one row per query and shard of ten targets, with the `task` that compares them."""

    def emit_query_ids(targets: pa.Table):
        return lambda query_table: query_table.select(["query_id"]).to_batches()

    queries_df = (
        spark.range(n_queries).toDF("query_id").withColumn("blocks", F.lit([0]))
    )
    targets_df = spark.range(n_targets).toDF("target_id").withColumn("block", F.lit(0))
    schema = StructType.fromDDL("query_id bigint")
    with configured(spark, make_tile_config(10)):
        joined_df = compare_in_blocks(
            queries_df, targets_df, emit_query_ids, schema, 4 * DIMENSION
        )
    return joined_df.withColumn("task", F.spark_partition_id())


def test_search_partition_count_is_multiple_of_core_count(spark):
    n_cores = spark.sparkContext.defaultParallelism
    assert (
        get_query_task_assignments(spark, 10 * (n_cores + 1), 40).rdd.getNumPartitions()
        % n_cores
        == 0
    )


def test_query_runs_in_one_task_when_shard_count_is_small(spark):
    n_queries = 10 * spark.sparkContext.defaultParallelism
    by_query = get_query_task_assignments(spark, n_queries, 80).groupBy("query_id")
    counts_df = by_query.agg(F.count("*"), F.count_distinct("task")).drop("query_id")
    assert rows(counts_df) == Counter({(8, 1): n_queries})


def test_probes_are_computed_during_search_and_never_materialized(
    spark, work_dir, monkeypatch
):
    vectors = np.random.default_rng(0).normal(size=(500, DIMENSION))
    vectors[::50] = 0
    master_df = spark.createDataFrame(
        pa.table({"id": np.arange(500), "embedding": to_list_array(vectors)})
    )
    index = VectorIndex(spark, work_dir, ReadyMadeVectors(DIMENSION))
    reader = index.build(
        master_df, text="embedding", approximate=True, recall=None
    ).open()

    def run_searches():
        subset_hits_df = reader.knn_join(
            master_df.filter("id < 60"), source="embedding"
        )
        return (
            reader.near_duplicates(0.9),
            reader.near_duplicates(0.9, n_probe=1),
            subset_hits_df,
        )

    with configured(spark, make_tile_config(150)):
        result_dfs = run_searches()
    assert "blocks" not in get_physical_plan(result_dfs[0]) + get_physical_plan(
        reader.near_duplicates(0.9)
    )
    monkeypatch.setattr(SearchCells, "router", lambda cells, n_probe: None)
    assert list(map(rows, result_dfs)) == list(map(rows, run_searches()))
