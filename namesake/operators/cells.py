"""Cluster vectors into cells so that a search can prune most of them (Jégou et al., 2011).

Uses spherical k-means. Only the centres are collected to the driver, and their size is checked.
Integer-valued arithmetic makes sums independent of order, so cell assignments are deterministic
regardless of partitioning, batching or hardware.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namesake.arrays import to_list_array, to_matrix, normalize_rows, unpack_vectors
from namesake.operators.tiles import chunk_rows

# Broadcast size limit: the number of centres times their dimension.
MAX_CENTRE_VALUES = 1 << 25

# Vectors are scaled to this norm for comparison, which keeps every dot product exact in float32.
_MAX_COMPARISON_NORM = 4000
# Vectors are scaled to this norm for summation, which allows 100 billion per cell without overflow.
_MAX_SUMMATION_NORM = 1 << 26
_SCORES_PER_STEP = 1 << 18
# In-memory clustering has converged once a pass improves mean cosine similarity by less than this.
_MIN_GAIN = 1e-3


class Centres:
    """Unit-length centres, one per cell, with column expressions that operate on packed vectors."""

    def __init__(self, spark: SparkSession, matrix: np.ndarray):
        self.spark = spark
        self.matrix = matrix
        self.dimension = matrix.shape[1]
        self.shared = spark.sparkContext.broadcast(quantize_vectors(matrix))

    def __len__(self) -> int:
        return len(self.matrix)

    def to_frame(self) -> DataFrame:
        cells = np.arange(len(self), dtype=np.int32)
        table = pa.table({"cell": cells, "centre": to_list_array(self.matrix)})
        return self.spark.createDataFrame(table)

    def finder(self, n: int, cell_ids: np.ndarray) -> Callable[[pa.Array], pa.Array]:
        """Build an executor-side lookup of each vector's `n` nearest `cell_ids`, nearest first."""
        broadcast_centres = self.shared
        dimension = self.dimension

        def nearest_cells(vectors: pa.Array) -> pa.Array:
            unit_vectors = normalize_rows(unpack_vectors(vectors, dimension))
            return to_list_array(
                cell_ids[
                    _nearest_cells(
                        unit_vectors, broadcast_centres.value, min(n, len(cell_ids))
                    )
                ]
            )

        return nearest_cells

    def cell_of(self, vector: Column | str) -> Column:
        """Return the cell with the most similar centre, or null for a zero vector."""
        broadcast_centres = self.shared
        dimension = self.dimension

        @F.arrow_udf("int")
        def cell_of(vectors: pa.Array) -> pa.Array:
            unit_vectors = normalize_rows(unpack_vectors(vectors, dimension))
            return pa.array(
                _nearest_cells(unit_vectors, broadcast_centres.value, 1)[:, 0],
                mask=~unit_vectors.any(axis=1),
            )

        return cell_of.asNondeterministic()(vector)

    def similarity(self, vector: Column | str, cell: Column | str) -> Column:
        """Return the cosine similarity between `vector` and the centre of `cell`."""
        unquantized_centres = self.spark.sparkContext.broadcast(self.matrix)
        dimension = self.dimension

        @F.arrow_udf("double")
        def centre_similarity(vectors: pa.Array, cells: pa.Array) -> pa.Array:
            unit_vectors = normalize_rows(unpack_vectors(vectors, dimension))
            return pa.array(
                np.vecdot(unit_vectors, unquantized_centres.value[cells.to_numpy()])
            )

        return centre_similarity(vector, cell)


class Clustering(NamedTuple):
    """The input rows with their `cell` and `centre_similarity`, and the cells' centres."""

    members: DataFrame
    centres: Centres


class KMeansResult(NamedTuple):
    """The assignment `centres`, their cells' `means`, and `sizes` after reassignment to `means`."""

    centres: Centres
    means: Centres
    sizes: np.ndarray


def fit_kmeans(
    vectors: DataFrame,
    dimension: int,
    n_cells: int,
    max_unsettled: float,
    max_passes: int = 200,
) -> KMeansResult:
    """Run k-means on `vector` until the fraction of reassigned rows is at most `max_unsettled`."""
    centres = _init_centres(vectors, dimension, n_cells)
    means, *_ = _lloyd_step(vectors, centres)
    for _ in range(max_passes):
        next_means, sizes, n_reassigned = _lloyd_step(
            vectors, means, assigned_by=centres
        )
        if n_reassigned <= max_unsettled * sizes.sum():
            return KMeansResult(centres, means, sizes)
        centres.shared.destroy()
        centres, means = means, next_means
    raise RuntimeError(f"The clustering has not settled after {max_passes} passes.")


def cluster_vectors(
    vectors: DataFrame, dimension: int, max_unsettled: float = 0.025
) -> Clustering:
    """Cluster the non-zero `vector` column into ceil(sqrt(row count)) cells.

    A cell's centre is the mean direction of its members. Iterates until the fraction of vectors
    closer to another centre than to their own is at most `max_unsettled`.
    """
    n_cells = math.ceil(math.sqrt(vectors.count()))
    centres, means, _ = fit_kmeans(vectors, dimension, n_cells, max_unsettled)
    members = vectors.withColumn("cell", centres.cell_of("vector")).withColumn(
        "centre_similarity", means.similarity("vector", "cell")
    )
    return Clustering(members, means)


def fit_centres_in_memory(unit_vectors: np.ndarray, n_cells: int) -> np.ndarray:
    """Fit up to `n_cells` centres to convergence within one task, independent of input order."""
    quantized = quantize_vectors(unit_vectors)
    quantized = quantized[np.unique(_hash_directions(quantized), return_index=True)[1]]
    unit_vectors = normalize_rows(quantized)
    mean_cosine = 0.0
    centres = unit_vectors[:n_cells]
    while True:
        cells = _nearest_cells(unit_vectors, quantize_vectors(centres), 1)[:, 0]
        order = np.argsort(cells)
        offsets = np.unique(cells[order], return_index=True)[1]
        sums = np.add.reduceat(quantized[order], offsets, dtype=np.float64)
        centres = normalize_rows(sums)
        previous_cosine = mean_cosine
        mean_cosine = (
            np.linalg.norm(sums, axis=1).sum()
            / _MAX_COMPARISON_NORM
            / len(unit_vectors)
        )
        if mean_cosine - previous_cosine < _MIN_GAIN:
            return centres


def _hash_directions(quantized: np.ndarray) -> np.ndarray:
    """Hash each quantized vector."""
    coefficients = np.random.default_rng(0).integers(1 << 62, size=quantized.shape[1])
    return quantized.astype(np.int64) @ coefficients


def quantize_vectors(unit_vectors: np.ndarray) -> np.ndarray:
    """Scale and round unit vectors to integer values so that their dot products are exact."""
    return np.rint(unit_vectors * _MAX_COMPARISON_NORM).astype(np.float32)


def _nearest_cells(
    unit_vectors: np.ndarray, quantized_centres: np.ndarray, n: int
) -> np.ndarray:
    """Return the `n` nearest cells for each row, breaking ties by lowest cell index."""
    n_cells = len(quantized_centres)
    cells = np.empty((len(unit_vectors), n), dtype=np.int32)
    for rows in chunk_rows(
        np.arange(len(unit_vectors)), max(_SCORES_PER_STEP // n_cells, 64)
    ):
        scores = quantize_vectors(unit_vectors[rows]) @ quantized_centres.T
        if n == 1:
            cells[rows, 0] = scores.argmax(axis=1)
        else:
            sort_keys = np.arange(n_cells) - scores.astype(np.int64) * n_cells
            cells[rows] = (
                np.sort(np.partition(sort_keys, n - 1, axis=1)[:, :n], axis=1) % n_cells
            )
    return cells


def _init_centres(vectors: DataFrame, dimension: int, n_cells: int) -> Centres:
    """Sample up to `n_cells` distinct initial centres by hash. Always returns at least one."""
    if n_cells * dimension > MAX_CENTRE_VALUES:
        raise ValueError(
            f"{n_cells} centres of {dimension} numbers are too many to broadcast."
        )

    def sample_by_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quantized = quantize_vectors(
                normalize_rows(unpack_vectors(batch["vector"], dimension))
            )
            non_zero = np.flatnonzero(quantized.any(axis=1))
            hashes, rows = np.unique(
                _hash_directions(quantized[non_zero]), return_index=True
            )
            sampled = batch["vector"].take(non_zero[rows[:n_cells]])
            yield pa.record_batch({"lot": hashes[:n_cells], "vector": sampled})

    sampled = vectors.select("vector").mapInArrow(
        sample_by_hash, "lot bigint, vector binary"
    )
    distinct = sampled.groupBy("lot").agg(F.min("vector").alias("vector"))
    seeds = distinct.orderBy("lot").limit(n_cells).toArrow().sort_by("lot")["vector"]
    matrix = unpack_vectors(seeds, dimension) if len(seeds) else np.ones((1, dimension))
    return Centres(vectors.sparkSession, normalize_rows(matrix))


def _lloyd_step(
    vectors: DataFrame, centres: Centres, assigned_by: Centres | None = None
) -> tuple[Centres, np.ndarray, int]:
    """Run one iteration of Lloyd's algorithm.

    Returns the cell means, the cell sizes, and the number of vectors that changed cell relative
    to the `assigned_by` centres.
    """
    current_centres = centres.shared
    previous_centres = assigned_by and assigned_by.shared
    n_cells, dimension = centres.matrix.shape

    def assign_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cell and addends: coordinates, a count of 1, a reassigned flag."""
        unit_vectors = normalize_rows(unpack_vectors(batch["vector"], dimension))
        cells = _nearest_cells(unit_vectors, current_centres.value, 1)
        reassigned = cells != (
            _nearest_cells(unit_vectors, previous_centres.value, 1)
            if previous_centres
            else cells
        )
        addends = np.hstack(
            [
                np.rint(unit_vectors * _MAX_SUMMATION_NORM),
                np.ones_like(cells),
                reassigned,
            ]
        )
        return cells[:, 0], addends.astype(np.int64)

    def unpack_partial_sums(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return batch["cell"].to_numpy(), to_matrix(batch["totals"], dimension + 2)

    def sum_by_cell(
        parts: Iterator[tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_cells, dimension + 2), dtype=np.int64)
        for cells, addends in parts:
            order = np.argsort(cells)
            unique_cells, offsets = np.unique(cells[order], return_index=True)
            totals[unique_cells] += np.add.reduceat(addends[order], offsets)
        non_empty = np.flatnonzero(totals[:, dimension])
        yield pa.record_batch(
            {"cell": non_empty, "totals": to_list_array(totals[non_empty])}
        )

    schema = "cell bigint, totals array<bigint>"
    cell_sums = (
        vectors.select("vector")
        .mapInArrow(lambda batches: sum_by_cell(map(assign_batch, batches)), schema)
        .repartition("cell")
        .mapInArrow(
            lambda batches: sum_by_cell(map(unpack_partial_sums, batches)), schema
        )
        .toArrow()
    )
    totals = to_matrix(cell_sums["totals"], dimension + 2)
    means = centres.matrix.copy()
    means[cell_sums["cell"].to_numpy()] = normalize_rows(totals[:, :dimension])
    sizes = np.zeros(n_cells, dtype=np.int64)
    sizes[cell_sums["cell"].to_numpy()] = totals[:, dimension]
    return Centres(centres.spark, means), sizes, totals[:, -1].sum()
