"""Test clustering and query routing for the regions and cells of the approximate index."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from namesake import EXACT, ReadyMadeVectors, VectorIndex
from namesake.arrays import pack_vectors, to_list_array, normalize_rows, unpack_vectors
from namesake.jobs.inputs import JobInputs
from namesake.operators import tiles
from namesake.operators.cells import fit_kmeans
from namesake.operators.routing import SearchCells
from tests.support import configured, rows


def make_packed_vector_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(pa.table({"vector": pack_vectors(vectors)}))


def test_cells_are_robust_to_partitioning_and_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(400, 8))
    vectors[:300] = vectors[0] * 2.0 ** (np.arange(300) % 5)[:, None]
    first, second = (
        SearchCells.fit(make_packed_vector_df(spark, vectors).repartition(n), 8)
        for n in (1, 5)
    )
    assert rows(first.table) == rows(second.table)
    assert (
        len(rows(first.table.filter("cell >= 0").select("centre")))
        == first.n_cells
        >= 40
    )


def test_every_vector_in_large_input_contributes_to_centroids(spark):
    # Each of the last 12 dimensions is nonzero in only one vector, so omitting it is detectable.
    vectors = np.zeros((70_000, 16))
    vectors[:, :4] = np.random.default_rng(0).normal(size=(70_000, 4))
    vectors[np.arange(12) * 5000, 4 + np.arange(12)] = 1
    centroids_df = SearchCells.fit(make_packed_vector_df(spark, vectors), 16).table
    for level_filter in ("cell < 0", "cell >= 0"):
        assert (
            unpack_vectors(centroids_df.filter(level_filter).toArrow()["centre"], 16)
            .any(axis=0)
            .all()
        )


def test_kmeans_raises_when_not_converged(spark):
    vectors_df = make_packed_vector_df(
        spark, np.random.default_rng(0).normal(size=(500, 8))
    )
    with pytest.raises(RuntimeError, match="not settled"):
        fit_kmeans(vectors_df, 8, n_cells=20, max_unsettled=0, max_passes=1)


def test_near_duplicates_include_pairs_found_only_from_higher_id(spark, work_dir):
    vectors = normalize_rows(np.random.default_rng(0).normal(size=(300, 4)))
    master_df = spark.createDataFrame(
        pa.table({"id": np.arange(300), "embedding": to_list_array(vectors)})
    )
    index = VectorIndex(spark, work_dir, ReadyMadeVectors(4))
    reader = index.build(master_df, text="embedding", approximate=True).open()
    cell_by_id = dict(reader.entries().select("id", "_cell").collect())
    probes_by_id = dict(
        reader.cells.probed(reader.entries(), 2).select("id", "blocks").collect()
    )

    similar_pairs = list(zip(*np.nonzero(np.triu(vectors @ vectors.T, 1) >= 0.9)))
    from_lower = {(a, b) for a, b in similar_pairs if cell_by_id[b] in probes_by_id[a]}
    from_higher = {(a, b) for a, b in similar_pairs if cell_by_id[a] in probes_by_id[b]}
    assert from_higher - from_lower
    assert rows(reader.near_duplicates(0.9, 2)["id_a", "id_b"]) == rows(
        from_lower | from_higher
    )


def test_approximate_search_fanout_is_at_most_half_of_exact_search(
    spark, large_dir, work_dir, monkeypatch
):
    inputs = JobInputs(spark, large_dir, work_dir)
    reader = inputs.master_index(approximate=True).open()
    records_df = inputs.records().limit(2000)
    fanout_stats = []
    original_compare_in_tiles = tiles._compare_in_tiles

    def spy_compare_in_tiles(queries, targets, comparer, schema, grids, locality):
        routed_df = tiles._split_by_group(
            queries, lambda block: F.pmod(locality(block), len(grids))
        )
        n_copies = (
            routed_df.join(spark.createDataFrame(grids), "group")
            .agg(F.sum("shards"))
            .first()[0]
        )
        fanout_stats.append((len(grids), n_copies / 2000))
        return original_compare_in_tiles(
            queries, targets, comparer, schema, grids, locality
        )

    monkeypatch.setattr(tiles, "_compare_in_tiles", spy_compare_in_tiles)
    with configured(spark, {"spark.namesake.tileBytes": 200 * 4 * 256}):
        reader.knn_join(records_df)
        reader.knn_join(records_df, n_probe=EXACT)
    (n_groups, approximate_fanout), (_, exact_fanout) = fanout_stats[-2:]
    assert n_groups >= 50 and approximate_fanout <= exact_fanout / 2, fanout_stats
