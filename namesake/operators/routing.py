"""Two-level approximate nearest-neighbour index: coarse regions subdivided into small cells.

Only the region centroids are broadcast, and their count grows with the cube root of the data size.
Cell centroids stay in a table. A query selects its nearest regions, then the nearest cells within
them. This co-locates its probes, so a join replicates the query to only a few partitions.
"""

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from namesake.arrays import pack_vectors, normalize_rows, unpack_vectors
from namesake.operators.cells import (
    Centres,
    fit_centres_in_memory,
    fit_kmeans,
    quantize_vectors,
)
from namesake.operators.tiles import (
    Router,
    compare_in_blocks,
    meetings,
    rows_by_block,
    rows_per_tile,
    chunk_rows,
)
from namesake.runtime import pin

# Cell id layout, from high to low bits: region, part of the region, cell index within the part.
_REGION_SHIFT, _PART_SHIFT = 40, 18
# A cell bitset is also one integer: region, part, run of consecutive cells, and one bit per cell.
_SET_PART_SHIFT, _RUN_LENGTH = 22, 16
_MAX_PART_CELLS = _RUN_LENGTH << (_SET_PART_SHIFT - _RUN_LENGTH)
# Larger regions are hash-partitioned into parts of about this many vectors, clustered separately.
_PART_ROWS = 1 << 15
_PLACES_PER_BATCH = 1 << 18
_QUERIES_PER_BATCH = 1 << 13
_UNFILLED = np.iinfo(np.int64).max
_ROUTE_SCHEMA = "vector binary, blocks array<bigint>, distances array<bigint>"


def region_of(cell: Column) -> Column:
    return F.shiftright(cell, _REGION_SHIFT)


def cell_sets(cells: pa.ListArray) -> pa.ListArray:
    """Compress lists of cell ids into bitsets that also support `region_of`. Runs on executors."""
    parents = pc.list_parent_indices(cells).to_numpy()
    singletons = _singleton_bitsets(cells.flatten().to_numpy())
    bitset_indices, bitset_parents = _factorize_by_owner(
        parents, singletons >> _RUN_LENGTH
    )
    bitsets = np.zeros(len(bitset_parents), dtype=np.int64)
    np.bitwise_or.at(bitsets, bitset_indices, singletons)
    return _group_by_owner(bitsets, bitset_parents, len(cells))


def cell_meetings(
    queries: pa.Table, target_rows: dict[int, np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and target row indices to compare for each cell. Runs on executors.

    Equivalent to `meetings` for queries whose `blocks` are encoded with `cell_sets`.
    """
    blocks = queries["blocks"].combine_chunks()
    parents = pc.list_parent_indices(blocks).to_numpy()
    bitsets = blocks.flatten().to_numpy()
    indices_by_run = rows_by_block(bitsets >> _RUN_LENGTH, np.arange(len(bitsets)))
    target_masks = _singleton_bitsets(np.fromiter(target_rows, np.int64))
    for mask, rows in zip(target_masks.tolist(), target_rows.values()):
        if (indices := indices_by_run.get(mask >> _RUN_LENGTH)) is not None:
            yield parents[indices[bitsets[indices] & mask == mask]], rows


def _singleton_bitsets(cells: np.ndarray) -> np.ndarray:
    region, local_id = np.divmod(cells, 1 << _REGION_SHIFT)
    part, cell_index = np.divmod(local_id, 1 << _PART_SHIFT)
    run, bit = np.divmod(cell_index, _RUN_LENGTH)
    return (
        region << _REGION_SHIFT
        | part << _SET_PART_SHIFT
        | run << _RUN_LENGTH
        | 1 << bit
    )


def _filter_to_first_regions(cells: pa.ListArray, n_regions: int) -> pa.ListArray:
    """Filter each list to the cells in its first `n_regions` distinct regions."""
    parents = pc.list_parent_indices(cells).to_numpy()
    cell_ids = cells.flatten().to_numpy()
    codes, region_parents = _factorize_by_owner(parents, cell_ids >> _REGION_SHIFT)
    mask = (
        codes - np.searchsorted(region_parents, np.arange(len(cells)))[parents]
        < n_regions
    )
    return _group_by_owner(cell_ids[mask], parents[mask], len(cells))


def _factorize_by_owner(
    parents: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a code per (parent, value) pair, in first-seen order, and each code's parent index."""
    value_codes, unique_values = pd.factorize(values)
    pair_codes, unique_pairs = pd.factorize(parents * len(unique_values) + value_codes)
    return pair_codes, unique_pairs // max(len(unique_values), 1)


def _group_by_owner(
    values: np.ndarray, parents: np.ndarray, n_lists: int
) -> pa.ListArray:
    offsets = np.searchsorted(parents, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


class SearchCells:
    """Centroid index backed by a `table` of (`cell`, `centre`). Region r is cell `-1 - r`."""

    def __init__(self, table: DataFrame, dimension: int):
        self.table = table
        self.dimension = dimension

    @classmethod
    def fit(
        cls, vectors: DataFrame, dimension: int, tolerance: float = 0.1
    ) -> "SearchCells":
        """Cluster all distinct values of `vector`.

        Regions are refined until the fraction of reassigned vectors is at most `tolerance`.
        For n vectors there are about 4 * sqrt(n) cells, since small cells reach a given recall
        with the fewest comparisons.
        """
        distinct = pin(vectors.select("vector").distinct())
        n_vectors = max(distinct.count(), 1)
        regions = fit_kmeans(
            distinct, dimension, math.ceil(2 * math.cbrt(n_vectors)), tolerance
        )
        n_parts = F.lit((regions.sizes // _PART_ROWS + 1).tolist())[F.col("region")]

        def fit_part(key: tuple, part: pa.Table) -> pa.Table:
            unit_vectors = normalize_rows(unpack_vectors(part["vector"], dimension))
            n_cells = min(
                math.ceil(4 * len(part) / math.sqrt(n_vectors)), _MAX_PART_CELLS
            )
            centroids = fit_centres_in_memory(unit_vectors, n_cells)
            first_cell_id = (
                key[0].as_py() << _REGION_SHIFT | key[1].as_py() << _PART_SHIFT
            )
            return _build_centre_table(
                first_cell_id + np.arange(len(centroids)), centroids
            )

        cell_table = (
            distinct.withColumn("region", regions.means.cell_of("vector"))
            .dropna()
            .groupBy("region", F.pmod(F.xxhash64("vector"), n_parts))
            .applyInArrow(fit_part, "cell bigint, centre binary")
        )
        region_table = _build_centre_table(
            -1 - np.arange(len(regions.means)), regions.means.matrix
        )
        region_table = vectors.sparkSession.createDataFrame(region_table).coalesce(1)
        return cls(pin(cell_table.union(region_table)), dimension)

    @functools.cached_property
    def _regions(self) -> pa.Table:
        """Each non-empty `region`, with its `centre` and `n_cells`."""
        cell = F.col("cell")
        region = F.when(cell < 0, -1 - cell).otherwise(region_of(cell)).alias("region")
        regions = self.table.groupBy(region).agg(
            F.max(F.when(cell < 0, F.col("centre"))).alias("centre"),
            F.count_if(cell >= 0).alias("n_cells"),
        )
        return regions.where("n_cells > 0").toArrow().sort_by("region")

    @property
    def n_cells(self) -> int:
        return int(self._regions["n_cells"].to_numpy().sum())

    def _region_finder(
        self, n_probe: int
    ) -> tuple[Callable[[pa.Array], pa.Array], int]:
        """Return a function mapping vectors to candidate regions, and how many regions to keep."""
        unit_vectors = normalize_rows(
            unpack_vectors(self._regions["centre"], self.dimension)
        )
        centroids = Centres(self.table.sparkSession, unit_vectors)
        budget = max(
            2.1 * math.sqrt(len(centroids)),
            1.4 * n_probe * len(centroids) / self.n_cells,
        )
        n_regions = min(math.ceil(budget), n_probe)
        return (
            centroids.finder(2 * n_regions, self._regions["region"].to_numpy()),
            n_regions,
        )

    def _by_region(self) -> DataFrame:
        cells = self.table.where("cell >= 0").select(
            "cell", region_of(F.col("cell")), "centre"
        )
        return cells.toDF("target_id", "block", "vector")

    def router(self, n_probe: int) -> Router | None:
        """Build an executor-side router equivalent to `probed` with `as_sets=True`.

        Return `None` if there are no cells or their centroids do not fit in one tile.
        """
        spark = self.table.sparkSession
        dimension = self.dimension
        if not 0 < self.n_cells <= rows_per_tile(spark, 4 * dimension):
            return None
        find_regions, n_regions = self._region_finder(n_probe)
        centroids = spark.sparkContext.broadcast(self._by_region().toArrow())

        def route_queries(tile: _CentreTile, queries: pa.Table) -> pa.Table:
            vectors = queries["vector"].combine_chunks()
            row_indices = []
            bitsets = []
            for ids in chunk_rows(np.arange(len(queries)), _QUERIES_PER_BATCH):
                chunk = vectors.take(ids)
                batch = pa.table(
                    {"query_id": ids, "blocks": find_regions(chunk), "vector": chunk}
                )
                for probes in tile.nearest(batch):
                    row_indices.append(probes["id"])
                    bitsets.append(
                        cell_sets(_filter_to_first_regions(probes["blocks"], n_regions))
                    )
            routed = queries.take(pa.chunked_array(row_indices, pa.int64()))
            return routed.append_column(
                "blocks", pa.chunked_array(bitsets, pa.list_(pa.int64()))
            )

        def build_route_fn() -> Callable[[pa.Table], pa.Table]:
            return functools.partial(
                route_queries, _CentreTile(centroids.value, dimension, n_probe)
            )

        return Router(build_route_fn, n_regions)

    def probed(
        self, queries: DataFrame, n_probe: int, as_sets: bool = False
    ) -> DataFrame:
        """Return each non-zero (`id`, `vector`) with up to `n_probe` cells to search in `blocks`.

        The nearest cells are restricted to the regions of the top-ranked cells. Any others would
        increase the query's shuffle fan-out for little gain in recall. With `as_sets`, cells are
        encoded with `cell_sets`, which is much more compact.
        """
        spark = queries.sparkSession
        dimension = self.dimension
        schema = StructType([queries.schema["id"], *StructType.fromDDL(_ROUTE_SCHEMA)])
        if not self.n_cells:
            return spark.createDataFrame([], schema).drop("distances")
        find_regions, n_regions = self._region_finder(n_probe)
        regions = F.arrow_udf(find_regions, "array<bigint>").asNondeterministic()(
            "vector"
        )

        def merge_probes(partial_results: DataFrame) -> DataFrame:
            ranked = F.sort_array(
                F.flatten(F.collect_list(F.arrays_zip("distances", "blocks")))
            )
            nearest_cells = F.slice(ranked, 1, n_probe)["blocks"].alias("blocks")
            return partial_results.groupBy("id", "vector").agg(nearest_cells)

        routes = compare_in_blocks(
            queries.select("id", regions, "vector").toDF(
                "query_id", "blocks", "vector"
            ),
            self._by_region(),
            lambda tile: _CentreTile(tile, dimension, n_probe).nearest,
            schema,
            row_bytes=4 * dimension,
            merge=merge_probes,
        )

        @F.arrow_udf("array<bigint>")
        def prune_probes(probes: pa.Array) -> pa.Array:
            batch_size = max(_PLACES_PER_BATCH // n_probe, 1)
            batches = (
                probes.slice(i, batch_size) for i in range(0, len(probes), batch_size)
            )
            pruned = (_filter_to_first_regions(cells, n_regions) for cells in batches)
            return pa.concat_arrays(list(map(cell_sets, pruned) if as_sets else pruned))

        if as_sets or n_regions < n_probe:
            routes = routes.withColumn(
                "blocks", prune_probes.asNondeterministic()("blocks")
            )
        return routes.select("id", "vector", "blocks")

    def placed(self, df: DataFrame, key: str, out_col: str) -> DataFrame:
        """Set `out_col` to the cell assigned to each row's `vector`, or null for a zero vector."""
        routes = self.probed(df.select(key, "vector").toDF("id", "vector"), 1)
        cells = routes.select("id", F.col("blocks")[0]).toDF(key, out_col)
        return (
            df.drop(out_col)
            .join(cells, key, "left")
            .select(*df.drop(out_col).columns, out_col)
        )


def _build_centre_table(cells: np.ndarray, centroids: np.ndarray) -> pa.Table:
    return pa.table({"cell": cells, "centre": pack_vectors(centroids)})


class _CentreTile:
    """Executor-side tile of cell centroids, used as the target side of a join on region."""

    def __init__(self, cells: pa.Table, dimension: int, n_probe: int):
        cells = cells.sort_by("target_id")
        self.dimension = dimension
        self.n_probe = min(n_probe, len(cells))
        self.cells = cells["target_id"].to_numpy()
        self.centres = quantize_vectors(
            normalize_rows(unpack_vectors(cells["vector"], dimension))
        )
        self.regions = rows_by_block(cells["block"], np.arange(len(cells)))

    def nearest(self, queries: pa.Table) -> Iterator[pa.RecordBatch]:
        non_zero = np.flatnonzero(
            unpack_vectors(queries["vector"], self.dimension).any(axis=1)
        )
        if self.n_probe:
            for rows in chunk_rows(non_zero, _PLACES_PER_BATCH // self.n_probe):
                yield self._nearest(queries.take(rows))

    def _nearest(self, queries: pa.Table) -> pa.RecordBatch:
        """Return up to `n_probe` nearest cells for each query.

        Distance and cell index are packed into one sort key, so ties are broken by lowest cell id.
        """
        vectors = quantize_vectors(
            normalize_rows(unpack_vectors(queries["vector"], self.dimension))
        )
        region_matches = list(meetings(queries, self.regions))
        free_slots = np.zeros(len(queries), dtype=np.int64)
        for rows, columns in region_matches:
            free_slots[rows] += min(len(columns), self.n_probe)
        top_keys = np.full((len(queries), free_slots.max()), _UNFILLED)
        for rows, columns in region_matches:
            scores = (vectors[rows] @ self.centres[columns].T).astype(np.int64)
            keys = columns - scores * len(self.cells)
            if len(columns) > self.n_probe:
                keys = np.partition(keys, self.n_probe - 1)[:, : self.n_probe]
            free_slots[rows] -= keys.shape[1]
            top_keys[
                rows[:, None], free_slots[rows, None] + np.arange(keys.shape[1])
            ] = keys
        top_keys.sort()
        top_keys = top_keys[:, : self.n_probe]
        distances, columns = np.divmod(top_keys[top_keys != _UNFILLED], len(self.cells))
        offsets = np.append(0, (top_keys != _UNFILLED).sum(axis=1).cumsum()).astype(
            np.int32
        )
        return pa.record_batch(
            {
                "id": queries["query_id"].combine_chunks(),
                "vector": queries["vector"].combine_chunks(),
                "blocks": pa.ListArray.from_arrays(offsets, self.cells[columns]),
                "distances": pa.ListArray.from_arrays(offsets, distances),
            }
        )
