"""Tests for Python worker memory usage during similarity search."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from namesake.arrays import pack_vectors
from namesake.operators.cosine import CosineTile
from tests.test_similarity import (
    DIMENSION,
    collect_hits,
    make_tile_and_queries,
    brute_force_top_k,
)


@pytest.mark.parametrize("dtype", [np.float32, np.uint8])
def test_tile_unpacks_vectors_without_extra_copy(dtype):
    vectors = np.random.default_rng(0).uniform(0, 9, size=(60_000, 256)).astype(dtype)
    ids = np.arange(len(vectors))
    targets = pa.table(
        {"target_id": ids, "block": ids * 0, "vector": pack_vectors(vectors)}
    )
    tracemalloc.start()
    try:
        CosineTile(targets, 256)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.75 * vectors.nbytes


def test_vectors_with_extreme_magnitudes_match_brute_force():
    scales = np.resize([1e-42, 1, 1e38], (90, 1))
    vectors = (
        np.random.default_rng(0).uniform(-3, 3, (90, DIMENSION)) * scales
    ).astype(np.float32)
    targets = [(vector, 0) for vector in vectors[9:]]
    queries = [(vector, [0]) for vector in vectors[:9]]
    tile, query_table = make_tile_and_queries(queries, targets)
    assert collect_hits(tile.nearest(query_table), 4) == brute_force_top_k(
        queries, targets, 3
    )
