"""Tests for embedding and the similarity join against an exact brute-force reference."""

import hashlib
import itertools
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from namesake import TrigramEmbedder, knn_join, to_documents
from namesake.arrays import pack_vectors, unpack_vectors
from namesake.models.embedders import trigram_counts
from namesake.operators.cosine import CosineTile
from namesake.operators.neighbours import nearest
from namesake.operators.tiles import compare_in_blocks
from namesake.runtime import parallelism
from tests.support import configured, get_physical_plan, rows

DIMENSION = 4
VECTORS = st.lists(st.integers(-2, 3), min_size=DIMENSION, max_size=DIMENSION)
BLOCKS = st.integers(0, 2)


def cosine(a, b) -> float:
    def dot(x, y) -> Decimal:
        return sum(Decimal(float(p)) * Decimal(float(q)) for p, q in zip(x, y))

    similarity = dot(a, b) / (dot(a, a) * dot(b, b)).sqrt()
    return float(similarity.quantize(Decimal("0.000001"), ROUND_HALF_UP))


def brute_force_scores(queries, targets) -> dict[int, list[tuple[int, float]]]:
    """Rank the (vector, block) targets for each (vector, blocks) query by descending similarity."""
    return {
        query_id: sorted(
            (
                (target_id, cosine(query, target))
                for target_id, (target, block) in enumerate(targets)
                if block in blocks and any(target)
            ),
            key=lambda hit: (-hit[1], hit[0]),
        )
        for query_id, (query, blocks) in enumerate(queries)
        if any(query)
    }


def brute_force_top_k(queries, targets, k) -> Counter:
    return rows(
        (query_id, target_id, score, rank)
        for query_id, hits in brute_force_scores(queries, targets).items()
        for rank, (target_id, score) in enumerate(hits[:k], 1)
    )


def to_arrow_table(records, id_col: str, block_col: str, block_type) -> pa.Table:
    vectors = np.array([vector for vector, _ in records], dtype=np.float32).reshape(
        -1, DIMENSION
    )
    columns = {
        id_col: np.arange(len(records)),
        block_col: pa.array([blocks for _, blocks in records], block_type),
        "vector": pack_vectors(vectors),
    }
    return pa.table(columns).take(np.arange(len(records))[::-1])


def make_tile_and_queries(queries, targets, k=3) -> tuple[CosineTile, pa.Table]:
    table = to_arrow_table(queries, "query_id", "blocks", pa.list_(pa.int64()))
    tile = CosineTile(
        to_arrow_table(targets, "target_id", "block", pa.int64()), DIMENSION
    )
    return tile, table.append_column("k", pa.array([k] * len(queries), pa.int32()))


def collect_hits(batches, n_columns: int) -> Counter:
    return rows(
        list(hit.values())[:n_columns] for batch in batches for hit in batch.to_pylist()
    )


@given(st.lists(st.none() | st.text(max_size=12)), st.sampled_from([7, 256]))
def test_trigram_counts_match_reference_implementation(texts, dimension):
    for text, counts in zip(texts, trigram_counts(texts, dimension), strict=True):
        padded = f" {text} " if text else ""
        bucket_counts = Counter(
            int(hashlib.md5(padded[i : i + 3].encode()).hexdigest()[:8], 16) % dimension
            for i in range(len(padded) - 2)
        )
        assert counts.tolist() == [bucket_counts[bucket] for bucket in range(dimension)]


@given(st.lists(st.tuples(*2 * [st.sampled_from([0, 1, 255, 256, -1, 0.5, 1e30])])))
def test_pack_unpack_round_trip_is_lossless(vectors):
    matrix = np.array(vectors, dtype=np.float32).reshape(-1, 2)
    assert np.array_equal(unpack_vectors(pack_vectors(matrix), 2), matrix)


@settings(deadline=None)
@given(
    st.lists(st.tuples(VECTORS, st.lists(BLOCKS, unique=True)), max_size=6),
    st.lists(st.tuples(VECTORS, st.none() | BLOCKS), max_size=25),
    st.integers(1, 5),
)
def test_tile_search_matches_brute_force(queries, targets, k):
    tile, query_table = make_tile_and_queries(queries, targets, k)
    assert collect_hits(tile.nearest(query_table), 4) == brute_force_top_k(
        queries, targets, k
    )
    assert collect_hits(tile.at_least(query_table, 0.5), 3) == rows(
        (query_id, target_id, score)
        for query_id, hits in brute_force_scores(queries, targets).items()
        for target_id, score in hits
        if score >= 0.5
    )


def test_near_ties_beyond_single_precision_are_ranked_exactly():
    rng = np.random.default_rng(0)
    near_duplicates = (1 + rng.normal(scale=1e-5, size=(700, DIMENSION))).astype(
        np.float32
    )
    targets = [(vector, 0) for vector in near_duplicates]
    query_vectors = rng.normal(size=(20, DIMENSION)).astype(np.float32)
    queries = [(vector, [0]) for vector in query_vectors]
    tile, query_table = make_tile_and_queries(queries, targets)
    assert collect_hits(tile.nearest(query_table), 4) == brute_force_top_k(
        queries, targets, 3
    )


@pytest.mark.parametrize(
    ("tile_rows", "shuffles_vectors"), [(1000, False), (80, False), (20, True)], ids=str
)
def test_every_physical_plan_finds_the_same_hits(spark, tile_rows, shuffles_vectors):
    rng = np.random.default_rng(1)
    vectors = iter(rng.integers(0, 4, size=(260, DIMENSION)).tolist())
    targets = [(next(vectors), 0 if n % 3 == 0 else n % 11) for n in range(200)]
    queries = [(next(vectors), sorted({0, n % 13})[n % 2 :]) for n in range(60)]
    records_df = spark.createDataFrame(
        to_arrow_table(queries, "id", "blocks", pa.list_(pa.int64()))
    )
    master_df = spark.createDataFrame(
        to_arrow_table(targets, "id", "block", pa.int64())
    )
    with configured(spark, {"spark.namesake.tileBytes": tile_rows * 4 * DIMENSION}):
        hits_df = nearest(records_df, master_df, DIMENSION)
    assert ("FlatMapGroupsInArrow" in get_physical_plan(hits_df)) == shuffles_vectors
    assert rows(hits_df) == brute_force_top_k(queries, targets, 3)


def test_duplicate_masters_return_lowest_ids_with_bounded_task_count(
    spark, as_if_large
):
    master_df = spark.range(5000).withColumn("content", F.lit("Acme Corporation"))
    records_df = spark.range(100).withColumn("content", F.lit("Acme"))
    hits_df = knn_join(records_df, master_df)
    (n_tasks,) = re.findall(
        r"direct_shuffle_partition_id\(task#\d+\), (\d+)", get_physical_plan(hits_df)
    )
    assert int(n_tasks) <= 2 * parallelism(spark)
    assert rows(hits_df["hit_rank", "master_id"]) == rows(
        [(1, 0), (2, 1), (3, 2)] * 100
    )


def test_hot_block_is_split_into_bounded_tiles_that_cover_each_pair_once(spark):
    def make_pair_recorder(target_table: pa.Table):
        target_ids = target_table["target_id"].to_pylist()
        return lambda batch: [
            pa.record_batch({"q": [batch["query_id"].to_pylist()], "t": [target_ids]})
        ]

    queries = spark.range(300).toDF("query_id").withColumn("blocks", F.lit(["hot"]))
    targets = spark.range(200).select(
        F.col("id").alias("target_id"), F.lit("hot").alias("block")
    )
    schema = StructType.fromDDL("q array<bigint>, t array<bigint>")
    with configured(spark, {"spark.namesake.tileBytes": 50}):
        tiles = list(
            rows(
                compare_in_blocks(queries, targets, make_pair_recorder, schema, 1)
            ).elements()
        )
    assert max(len(ids) for tile in tiles for ids in tile) <= 75
    pair_counts = Counter(pair for tile in tiles for pair in itertools.product(*tile))
    assert pair_counts == Counter(itertools.product(range(300), range(200)))


def test_embedding_ignores_case_and_separators(spark):
    spellings = ["Acme Corp", " ACME -- corp.\n", "acme|corp"]
    texts_df = spark.createDataFrame(zip(spellings), "content string")
    assert len(rows(TrigramEmbedder().embed(texts_df).select("vector"))) == 1
