"""Test the cost of selecting and encoding the cells that a search probes."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from namesake import ReadyMadeVectors, VectorIndex
from namesake.arrays import to_list_array
from namesake.operators.routing import SearchCells, cell_meetings, cell_sets
from namesake.operators.tiles import meetings

CELLS = st.builds(
    lambda region, part, offset: region << 40 | part << 18 | offset,
    st.sampled_from([0, 9000]),
    st.sampled_from([0, 1, 300]),
    st.sampled_from([0, 1, 15, 16, 1023]),
)


def test_probe_count_estimation_routes_bounded_sample(spark, work_dir, monkeypatch):
    vectors = to_list_array(np.random.default_rng(0).normal(size=(12_000, 4)))
    master_df = spark.createDataFrame(
        pa.table({"id": np.arange(12_000), "embedding": vectors})
    )
    index = VectorIndex(spark, work_dir, ReadyMadeVectors(4))
    reader = index.build(
        master_df, text="embedding", approximate=True, recall=None
    ).open()
    query_counts = []
    original_probed = SearchCells.probed

    def spy_probed(cells, queries, *args, **kwargs):
        query_counts.append(queries.count())
        return original_probed(cells, queries, *args, **kwargs)

    monkeypatch.setattr(SearchCells, "probed", spy_probed)
    assert reader.probes_for(0.95) < reader.cells.n_cells
    assert 3000 < max(query_counts) < 5000
    assert reader.entries().filter("_cell IS NOT NULL").count() == 12_000


@settings(deadline=None)
@given(st.lists(st.lists(CELLS, unique=True), min_size=1), st.lists(CELLS, unique=True))
def test_cell_bitsets_yield_same_pairs_as_cell_lists(probes, target_cells):
    cell_lists = pa.array([[7], *probes], pa.list_(pa.int64())).slice(1)
    targets = {cell: np.array([row]) for row, cell in enumerate(target_cells)}

    def get_pairs(match_blocks, blocks) -> list[tuple]:
        block_matches = match_blocks(pa.table({"blocks": blocks}), targets)
        return sorted(
            (query, target) for queries, (target,) in block_matches for query in queries
        )

    assert get_pairs(cell_meetings, cell_sets(cell_lists)) == get_pairs(
        meetings, cell_lists
    )


def test_adjacent_cells_share_a_bitset():
    assert len(cell_sets(pa.array([list(range(32))])).flatten()) == 2
