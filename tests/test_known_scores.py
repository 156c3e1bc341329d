"""Test multi-tile searches that use scores from earlier tiles as pruning thresholds."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from namesake.arrays import pack_vectors, normalize_rows
from namesake.operators import cosine, neighbours
from tests.support import configured, rows
from tests.test_large_joins import make_query_and_target_dfs, make_tile_config
from tests.test_similarity import (
    DIMENSION,
    VECTORS,
    to_arrow_table,
    collect_hits,
    brute_force_top_k,
)


def merged(batches: list[pa.RecordBatch], k: int) -> Counter:
    """Merge hits from several tiles and return the top `k` per record, with their ranks."""
    ranks, ranked_hits = Counter(), []
    for hit in sorted(
        collect_hits(batches, 3).elements(), key=lambda hit: (-hit[2], hit[1])
    ):
        ranks[hit[0]] += 1
        ranked_hits.append((*hit, ranks[hit[0]]))
    return rows(hit for hit in ranked_hits if hit[3] <= k)


def make_cosine_tile(counts: np.ndarray, ids: np.ndarray) -> cosine.CosineTile:
    targets = {"target_id": ids, "block": ids * 0, "vector": pack_vectors(counts[ids])}
    return cosine.CosineTile(pa.table(targets), counts.shape[1])


def make_top3_queries(counts: np.ndarray) -> pa.Table:
    n = len(counts)
    return pa.table(
        {
            "query_id": range(n),
            "blocks": [[0]] * n,
            "vector": pack_vectors(counts),
            "k": [3] * n,
        }
    )


def test_later_shards_prune_hits_outside_running_top_k(spark, monkeypatch):
    n_queries = 10 * max(spark.sparkContext.defaultParallelism, 8)
    vectors = (
        np.random.default_rng(1)
        .integers(1, 9, size=(160 + n_queries, DIMENSION))
        .tolist()
    )
    targets = [(vector, 0) for vector in vectors[:160]]
    queries = [(vector, [0]) for vector in vectors[160:]]
    unmerged_counts = []
    original_top_per_group = neighbours.top_per_group

    def spy_top_per_group(df, *args):
        if "score" in df.columns:
            unmerged_counts.append(df.count())
        return original_top_per_group(df, *args)

    monkeypatch.setattr(neighbours, "top_per_group", spy_top_per_group)
    with configured(spark, make_tile_config(10)):
        hits_df = neighbours.nearest(
            *make_query_and_target_dfs(spark, queries, targets), DIMENSION
        )
    assert rows(hits_df) == brute_force_top_k(queries, targets, 3)
    assert unmerged_counts[0] < 30 * n_queries


@settings(deadline=None)
@given(st.lists(VECTORS, max_size=6), st.lists(VECTORS, max_size=12), st.integers(1, 6))
def test_tiled_top_k_is_exact_and_breaks_ties_by_lowest_id(
    query_vectors, target_vectors, k
):
    queries = [(v, [0]) for v in query_vectors]
    targets = [(v, 0) for v in target_vectors] * 2
    query_table = to_arrow_table(queries, "query_id", "blocks", pa.list_(pa.int64()))
    query_table = query_table.append_column(
        "k", pa.array([k] * len(queries), pa.int32())
    )
    targets_by_id_desc = to_arrow_table(targets, "target_id", "block", pa.int64())
    known_scores = cosine.no_scores(len(queries), 5)
    batches = []
    for start in range(0, len(targets), 4):
        tile = cosine.CosineTile(targets_by_id_desc.slice(start, 4), DIMENSION)
        batches += tile.nearest(query_table, known_scores)
    assert merged(batches, k) == brute_force_top_k(queries, targets, k)


def test_known_scores_reduce_multiplications_without_losing_hits(monkeypatch):
    rng = np.random.default_rng(0)
    rates = rng.uniform(0.02, 0.3, 256)
    base_counts = rng.poisson(rates, (500, 256))[rng.integers(0, 500, 35_100)]
    counts = base_counts + rng.poisson(rates, base_counts.shape)
    counts[:20] = rng.poisson(rates[::-1] / 4, (20, 256))
    query_vectors = counts[:1100]
    target_vectors = counts[1100:]
    queries = make_top3_queries(query_vectors)
    known_scores = cosine.no_scores(1100, 3)
    batches = list(
        make_cosine_tile(target_vectors, np.arange(17_000, 34_000)).nearest(
            queries, known_scores
        )
    )
    multiplication_counts = []
    original_shared_cosines = cosine._shared_cosines

    def spy_shared_cosines(query_batch, query_rows, targets, target_rows, thresholds):
        multiplication_counts.append(
            len(query_rows) * len(target_rows) * query_batch.counts.shape[1]
        )
        return original_shared_cosines(
            query_batch, query_rows, targets, target_rows, thresholds
        )

    monkeypatch.setattr(cosine, "_shared_cosines", spy_shared_cosines)
    batches += make_cosine_tile(target_vectors, np.arange(17_000)).nearest(
        queries, known_scores
    )
    unit_targets = normalize_rows(target_vectors)
    expected = []
    for query_id, unit_query in enumerate(normalize_rows(query_vectors)):
        scores = np.floor(unit_targets @ unit_query * 1e6 + 0.5 + 1e-8) / 1e6
        top_ids = np.argsort(-scores, stable=True)[:3].tolist()
        expected += [
            (query_id, i, float(scores[i]), rank) for rank, i in enumerate(top_ids, 1)
        ]
    assert merged(batches, 3) == rows(expected)
    assert sum(multiplication_counts) < 0.75 * 1100 * 17_000 * 256


def test_hits_are_preserved_when_folded_query_norm_overflows_byte():
    target_vectors = np.array([[11, 11, 0, 0]] + [[0, 0, 3, 4]] * 17_000)
    queries = make_top3_queries(np.array([[11, 11, 0, 0], [1, 1, 0, 0]] * 550))
    target_vectors[1] = [12, 10, 0, 0]
    hits = make_cosine_tile(target_vectors, np.arange(len(target_vectors))).at_least(
        queries, 0.9
    )
    assert collect_hits(hits, 3) == rows(
        (query_id, *hit)
        for query_id in range(1100)
        for hit in [(0, 1.0), (1, 0.995893)]
    )


def test_known_scores_memory_is_bounded_for_large_k():
    assert cosine.no_scores(65_536, 10_000).nbytes <= 8 << 20
