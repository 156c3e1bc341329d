"""Test that top-k selection ranks only a small fraction of a tile's scores."""

import numpy as np

from namesake.operators import cosine
from tests.test_similarity import (
    DIMENSION,
    collect_hits,
    make_tile_and_queries,
    brute_force_top_k,
)


def test_only_top_k_candidates_are_ranked(monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(2010, DIMENSION)).astype(np.float32)
    targets = [(vector, 0) for vector in vectors[10:]]
    queries = [(vector, [0]) for vector in vectors[:10]]
    score_counts = []
    original_millionths = cosine._millionths

    def spy_millionths(cosines: np.ndarray) -> np.ndarray:
        score_counts.append(cosines.size)
        return original_millionths(cosines)

    monkeypatch.setattr(cosine, "_millionths", spy_millionths)
    tile, query_table = make_tile_and_queries(queries, targets)
    assert collect_hits(tile.nearest(query_table), 4) == brute_force_top_k(
        queries, targets, 3
    )
    assert sum(score_counts) < 50 * len(queries)


def test_query_with_full_shortlist_rarely_needs_partial_sort(monkeypatch):
    vectors = (
        np.random.default_rng(0).normal(size=(12_805, DIMENSION)).astype(np.float32)
    )
    targets = [(vector, 0) for vector in vectors[5:]]
    queries = [(vector, [0]) for vector in vectors[:5]]
    sorted_row_counts = []
    original_partition = np.partition

    def spy_partition(cosines: np.ndarray, *args, **kwargs) -> np.ndarray:
        sorted_row_counts.append(len(cosines))
        return original_partition(cosines, *args, **kwargs)

    monkeypatch.setattr(np, "partition", spy_partition)
    tile, query_table = make_tile_and_queries(queries, targets)
    assert collect_hits(tile.nearest(query_table), 4) == brute_force_top_k(
        queries, targets, 3
    )
    assert sum(sorted_row_counts) <= 3 * len(queries)
