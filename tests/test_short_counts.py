"""Test small-count vectors, which are packed three at a time into one multiplication."""

import numpy as np
import pyarrow as pa
import pytest

from namesake.arrays import pack_vectors, normalize_rows
from namesake.operators import cosine
from tests.support import rows
from tests.test_similarity import (
    DIMENSION,
    brute_force_scores,
    collect_hits,
    make_tile_and_queries,
    brute_force_top_k,
)

# Vectors whose squared norms just fit in a byte or overflow it, plus non-count vectors.
EDGE_CASE_VECTORS = [
    [15, 5, 2, 1],
    [16, 0, 0, 0],
    [8, 8, 8, 8],
    [255] * 4,
    [1, -1, 2, 0],
    [0.5, 1, 0, 0],
]


@pytest.mark.parametrize("n_queries", [60, 61, 62])
def test_small_counts_use_packed_products_and_match_brute_force(n_queries, monkeypatch):
    counts = (
        np.random.default_rng(0)
        .integers(1, 8, size=(300 + n_queries, DIMENSION))
        .tolist()
    )
    targets = [(vector, 0) for vector in [*counts[:300], *EDGE_CASE_VECTORS, [0] * 4]]
    queries = [(vector, [0]) for vector in [*counts[300:], *EDGE_CASE_VECTORS, [0] * 4]]
    pair_counts = []
    original_short_cosines = cosine._short_cosines

    def spy_short_cosines(
        query_batch, query_rows, target_batch, target_rows, thresholds
    ):
        pair_counts.append(len(query_rows) * len(target_rows))
        return original_short_cosines(
            query_batch, query_rows, target_batch, target_rows, thresholds
        )

    monkeypatch.setattr(cosine, "_short_cosines", spy_short_cosines)
    tile, query_table = make_tile_and_queries(queries, targets)
    assert collect_hits(tile.nearest(query_table), 4) == brute_force_top_k(
        queries, targets, 3
    )
    assert sum(pair_counts) == (n_queries + 1) * 301
    assert collect_hits(tile.at_least(query_table, 0.9), 3) == rows(
        (query_id, target_id, score)
        for query_id, hits in brute_force_scores(queries, targets).items()
        for target_id, score in hits
        if score >= 0.9
    )


def test_max_packed_products_do_not_overflow_into_adjacent_bytes():
    tile, query_table = make_tile_and_queries(
        [(EDGE_CASE_VECTORS[0], [0])] * 60, [(EDGE_CASE_VECTORS[0], 0)] * 60
    )
    assert collect_hits(tile.at_least(query_table, 1.0), 3) == rows(
        (query_id, target_id, 1.0) for query_id in range(60) for target_id in range(60)
    )


def test_most_packed_products_are_pruned_before_computing_cosines(monkeypatch):
    counts = np.random.default_rng(0).poisson(0.35, size=(20_101, 256))
    query_vectors = counts[:100]
    target_vectors = counts[100:]
    cosine_counts = []
    original_short_cosines = cosine._short_cosines

    def spy_short_cosines(*args):
        for chunk in original_short_cosines(*args):
            cosine_counts.append(chunk[-1].size)
            yield chunk

    monkeypatch.setattr(cosine, "_short_cosines", spy_short_cosines)
    targets = {
        "target_id": range(20_001),
        "block": [0] * 20_001,
        "vector": pack_vectors(target_vectors),
    }
    queries = {
        "query_id": range(100),
        "blocks": [[0]] * 100,
        "vector": pack_vectors(query_vectors),
    }
    hits = cosine.CosineTile(pa.table(targets), 256).nearest(
        pa.table(queries | {"k": [3] * 100})
    )
    scores = (normalize_rows(query_vectors) @ normalize_rows(target_vectors).T).round(6)
    top_ids = np.argsort(-scores, stable=True)[:, :3].tolist()
    assert collect_hits(hits, 2) == rows(
        (row, column) for row in range(100) for column in top_ids[row]
    )
    assert sum(cosine_counts) < 0.1 * scores.size
