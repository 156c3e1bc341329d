"""Cosine similarity scoring within one tile of a similarity join.

Single precision is twice as fast but is only used to select candidates; reported scores and final
ranks are computed in double precision. Scores are stored as fixed-point integers (millionths), so
that ranking and tie-breaking use exactly the reported value.
"""

import math
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from namesake.arrays import ArrowColumn, normalize_rows, unpack_vectors
from namesake.operators.tiles import BlockMatcher, meetings, rows_by_block, chunk_rows

_MILLION = 1_000_000
# Bits per encoded (score, target) entry. The higher bits can index up to 4,096 queries per step.
_ENTRY_BITS = 51
_UNFILLED = -(1 << _ENTRY_BITS - 1)
# Extra candidate slots beyond k, to retain near-ties at the cutoff.
_SPARE_PLACES = 2
# Matrices of this shape fit in the CPU cache.
_QUERIES_PER_STEP, _TARGETS_PER_STEP = 1024, 256
_PLACES_PER_BATCH = 1 << 20
# A double represents six bytes exactly, so six small dot products can be packed into one value.
# With fewer rows than this on either side, packing costs more than it saves.
_LEAST_SHARING_ROWS = 48
_SHORT_QUERIES_PER_STEP = 4096
_SHORT_TARGETS_PER_STEP = 512
_TARGETS_PER_BAND = 16
# Fraction of dimensions removed by folding, which only pays off with many rows on both sides.
_FOLDED_SHARE = 5 / 16
_LEAST_FOLDED_QUERIES = 1024
_LEAST_FOLDED_TARGETS = 16384
# A query uses folding if at most one in this many sampled targets still needs a full dot product.
_TARGETS_PER_CHECK = 128
_TRIAL_STRIDE = 128


def _millionths(cosines: np.ndarray) -> np.ndarray:
    """Round to integer millionths, half away from zero, with a tolerance for float error."""
    return (cosines * _MILLION + np.copysign(0.5 + 2e-8, cosines)).astype(np.int64)


class _UnitVectors:
    """A vector column stored once. `rough` and `exact` normalize its rows on demand."""

    def __init__(self, vectors: ArrowColumn, dimension: int):
        is_count_vector = np.asarray(pc.binary_length(vectors)) <= dimension
        dtype = np.uint8 if is_count_vector.all() else np.float32
        self.values = unpack_vectors(vectors, dimension, dtype)
        self.lengths = np.sqrt(
            np.einsum("ij,ij->i", self.values, self.values, dtype=np.float64)
        )
        self.non_zero = self.lengths > 0
        # Count vectors with an L2 norm below 16: the dot product of any two fits in a byte.
        self.is_short = is_count_vector & (self.lengths < 16)
        scales = 1 / np.where(self.non_zero, self.lengths, 1)[:, None]
        fits_float32 = ((scales > 1e-30) & (scales < 1e30)).all()
        self._scales = scales.astype(np.float32) if fits_float32 else scales

    @cached_property
    def counts(self) -> np.ndarray:
        """The values cast to uint8. Only valid for rows where `is_short` is true."""
        with np.errstate(invalid="ignore"):
            return self.values.astype(np.uint8, copy=False)

    def rough(self, rows: np.ndarray) -> np.ndarray:
        return (self.values[rows] * self._scales[rows]).astype(np.float32, copy=False)

    def exact(self, rows: np.ndarray) -> np.ndarray:
        return normalize_rows(self.values[rows])


class _FoldedCounts(NamedTuple):
    """Short count vectors with their rarest dimensions merged into others, and the original norms.

    Queries merge by sum and targets by maximum, so folding never decreases a dot product.
    """

    counts: np.ndarray
    lengths: np.ndarray


def _fold_rare_dimensions(
    side: _UnitVectors, rarest_first: np.ndarray, merge: np.ufunc
) -> _FoldedCounts:
    n_merged = int(len(rarest_first) * _FOLDED_SHARE)
    counts = side.counts.take(rarest_first[n_merged:], axis=1)
    rare_counts = side.counts.take(rarest_first[:n_merged][::-1], axis=1)
    merge(counts[:, :n_merged], rare_counts, out=counts[:, :n_merged])
    return _FoldedCounts(counts, side.lengths)


def _short_cosines(
    own: _UnitVectors,
    query_rows: np.ndarray,
    targets: _UnitVectors,
    target_rows: np.ndarray,
    to_beat: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield exact cosines between `is_short` rows, for the pairs that may reach `to_beat`.

    Queries with a high cutoff are first scored as `_FoldedCounts`, which gives an upper bound on
    their cosines. Full dot products are then computed only for pairs whose bound meets the cutoff.
    A sample of targets selects the cheaper strategy per query; both strategies cover every target.
    """
    eligible_rows = query_rows[to_beat[query_rows] > 0]
    if (
        len(eligible_rows) >= _LEAST_FOLDED_QUERIES
        and len(target_rows) >= _LEAST_FOLDED_TARGETS
    ):
        sample_rows = target_rows[::_TRIAL_STRIDE]
        rarest_first = np.argsort(targets.counts[sample_rows].sum(axis=0))
        sums = _fold_rare_dimensions(own, rarest_first, np.add)
        maxima = _fold_rare_dimensions(targets, rarest_first, np.maximum)

        def filter_by_bound(
            query_idx: np.ndarray, target_idx: np.ndarray
        ) -> Iterator[tuple]:
            for rows, columns, bounds in _shared_cosines(
                sums, query_idx, maxima, target_idx, to_beat
            ):
                row, column = _nonzero_indices(bounds >= to_beat[rows, None])
                for chunk in chunk_rows(np.arange(len(row)), _SHORT_QUERIES_PER_STEP):
                    yield rows[row[chunk]], columns[row[chunk], column[chunk]]

        stays_short = (
            np.einsum("ij,ij->i", sums.counts, sums.counts, dtype=np.int64) < 256
        )
        eligible_rows = eligible_rows[stays_short[eligible_rows]]
        n_candidates = np.zeros(len(to_beat), dtype=int)
        for rows, _ in filter_by_bound(eligible_rows, sample_rows):
            np.add.at(n_candidates, rows, 1)
        folded_rows = eligible_rows[
            n_candidates[eligible_rows] * _TARGETS_PER_CHECK <= len(sample_rows)
        ]
        for rows, columns in filter_by_bound(folded_rows, target_rows):
            left = own.counts.take(rows, axis=0)
            right = targets.counts.take(columns, axis=0)
            norms = own.lengths[rows] * targets.lengths[columns]
            yield rows, columns[:, None], (np.einsum("ij,ij->i", left, right) / norms)[
                :, None
            ]
        query_rows = query_rows[~np.isin(query_rows, folded_rows)]
    yield from _shared_cosines(own, query_rows, targets, target_rows, to_beat)


def _shared_cosines(
    own: _UnitVectors | _FoldedCounts,
    query_rows: np.ndarray,
    targets: _UnitVectors | _FoldedCounts,
    target_rows: np.ndarray,
    to_beat: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield cosines for rows whose dot products fit in a byte, with 6x fewer multiplications.

    Six queries are packed into the low bytes of one vector, so each result holds six dot products.
    The maximum dot product in a band of targets, divided by the band's minimum norm, bounds the
    cosines. Cosines are only computed for bands in which a query may reach its `to_beat` cutoff.
    """
    target_rows = target_rows[np.argsort(-targets.lengths[target_rows])]
    max_bands = math.ceil(
        min(len(target_rows), _SHORT_TARGETS_PER_STEP) / _TARGETS_PER_BAND
    )
    target_matrix = np.ones(
        (max_bands * _TARGETS_PER_BAND, targets.counts.shape[1] + 1)
    )
    for rows in chunk_rows(query_rows, _SHORT_QUERIES_PER_STEP):
        packed_queries = _pack_six_rows(own.counts, rows)
        products = np.empty((len(target_matrix), len(packed_queries)), dtype="<f8")
        packed_idx, byte_offset = np.divmod(np.arange(len(rows)), 6)
        query_byte = 8 * packed_idx + byte_offset
        norms = own.lengths[rows]
        for columns in chunk_rows(target_rows, _SHORT_TARGETS_PER_STEP):
            # Pad the last band to full size. The padding gets NaN cosines.
            n_targets = len(columns)
            n_bands = math.ceil(len(columns) / _TARGETS_PER_BAND)
            columns = columns.take(np.arange(n_bands * _TARGETS_PER_BAND), mode="clip")
            scales = 1 / targets.lengths[columns]
            band_scales = scales.reshape(n_bands, -1).max(axis=1)
            target_matrix[:n_targets, :-1] = targets.counts[columns[:n_targets]]
            np.matmul(
                target_matrix[:n_targets], packed_queries.T, out=products[:n_targets]
            )
            dots = products[: len(columns)].view(np.uint8)
            dots[n_targets:], scales[n_targets:] = 0, np.nan

            cutoffs = to_beat[rows] * norms
            for row in chunk_rows(np.flatnonzero(cutoffs <= 0), _QUERIES_PER_STEP):
                yield rows[row], columns, dots.T[query_byte[row]] * scales / norms[
                    row, None
                ]
            bands = dots.reshape(n_bands, _TARGETS_PER_BAND, -1)
            band_max = bands.max(axis=1)
            query_bounds = band_max.max(axis=0)[query_byte] * band_scales[-1]
            candidates = np.flatnonzero((cutoffs > 0) & (query_bounds >= cutoffs))
            band_bounds = band_max.T[query_byte[candidates]] * band_scales
            candidate_idx, band = _nonzero_indices(
                band_bounds >= cutoffs[candidates, None]
            )
            if len(band):
                row = candidates[candidate_idx]
                cosines = (
                    bands[band, :, query_byte[row]] * scales.reshape(n_bands, -1)[band]
                )
                yield rows[row], columns.reshape(n_bands, -1)[band], cosines / norms[
                    row, None
                ]


def _pack_six_rows(counts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Pack every six `rows` of `counts` into the bytes of one vector, with 2^52 appended.

    Adding 2^52 to a dot product aligns its integer value with the low bytes of the double, so the
    bytes can be read in place.
    """
    row_triples = rows.take(
        np.arange(6 * math.ceil(len(rows) / 6)), mode="clip"
    ).reshape(-1, 2, 3)
    low, middle, high = counts[row_triples.T]
    lower, upper = (high.astype(np.int32) << 8 | middle) << 8 | low
    packed = np.empty((len(lower), counts.shape[1] + 1))
    np.add(upper * 2.0**24, lower, out=packed[:, :-1])
    packed[:, -1] = 2.0**52
    return packed


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of true values. Faster than `np.nonzero` when sparse."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _top_k_candidates(
    cosines: np.ndarray, to_beat: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the cosines that may rank in their row's top `k`."""
    is_candidate = cosines >= to_beat.astype(cosines.dtype)[:, None]
    # Computing a per-row cutoff costs more than scoring the row, and few rows need one.
    if np.count_nonzero(is_candidate) > 2 * k * len(cosines):
        overflow_rows = np.flatnonzero(is_candidate.sum(axis=1) > k)
        cutoff = -np.partition(-cosines[overflow_rows], k - 1, axis=1)[:, [k - 1]]
        is_candidate[overflow_rows] &= cosines[overflow_rows] >= cutoff - 2 / _MILLION
    return _nonzero_indices(is_candidate)


def _update_top_k(
    top_k: np.ndarray, entry_rows: np.ndarray, entries: np.ndarray
) -> np.ndarray:
    """Merge `entries` into `top_k` in place and return the indices of the affected rows.

    `entry_rows` gives each entry's row. Entries for the same row must be contiguous.
    """
    starts = np.flatnonzero(np.append(True, entry_rows[1:] != entry_rows[:-1]))
    rows = entry_rows[starts]
    counts = np.append(starts[1:], len(entry_rows)) - starts
    k = top_k.shape[1]
    offsets = np.arange(len(rows))[:, None] << _ENTRY_BITS
    ranked = np.sort(np.append(offsets + top_k[rows], offsets.repeat(counts) + entries))
    ends = np.cumsum(counts + k)[:, None]
    top_k[rows] = ranked[ends - 1 - np.arange(k)] - offsets
    return rows


def no_scores(n_queries: int, k: int) -> np.ndarray:
    """Return the initial `top_scores` for `CosineTile.nearest`, capped in size to bound memory."""
    return np.full((n_queries, min(k, _PLACES_PER_BATCH // max(n_queries, 1))), -np.inf)


class CosineTile:
    """A tile of targets (`target_id`, `block`, `vector`) indexed for cosine similarity search."""

    def __init__(
        self, targets: pa.Table, dimension: int, block_matcher: BlockMatcher = meetings
    ):
        targets = targets.sort_by("target_id")
        self.dimension = dimension
        self.meet = block_matcher
        self.ids = targets["target_id"].combine_chunks()
        self.targets = _UnitVectors(targets["vector"], dimension)
        searchable = np.flatnonzero(self.targets.non_zero)
        self.blocks = rows_by_block(targets["block"].take(searchable), searchable)
        # Maximum error of a single-precision score, in millionths.
        self.error = 2 + int((dimension + 4) * 2**-24 * _MILLION)

    def nearest(
        self, queries: pa.Table, top_scores: np.ndarray | None = None
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top `k` targets, breaking ties by lowest id.

        `top_scores` holds each query's highest scores from earlier tiles in descending order, and
        is updated in place. Targets that score below `k` of them can't be hits and are skipped.
        """
        top_scores = no_scores(len(queries), 0) if top_scores is None else top_scores
        requested_k = queries["k"].to_numpy()
        min_scores = np.full(len(queries), -np.inf)
        tracked_rows = np.flatnonzero(
            (requested_k > 0) & (requested_k <= top_scores.shape[1])
        )
        min_scores[tracked_rows] = top_scores[
            tracked_rows, requested_k[tracked_rows] - 1
        ]
        effective_k = np.minimum(requested_k, len(self.ids))
        for k in np.unique(effective_k[effective_k > 0]).tolist():
            for rows in chunk_rows(
                np.flatnonzero(effective_k == k), _PLACES_PER_BATCH // k
            ):
                hits, scores = self._nearest(queries.take(rows), k, min_scores[rows])
                top_scores[rows] = -np.sort(-np.hstack([top_scores[rows], scores]))[
                    :, : top_scores.shape[1]
                ]
                yield hits

    def at_least(self, queries: pa.Table, threshold: float) -> Iterator[pa.RecordBatch]:
        """Yield all pairs that score at least `threshold`."""
        own = _UnitVectors(queries["vector"], self.dimension)
        cutoff = threshold - self.error / _MILLION
        to_beat = np.full(len(queries), cutoff)
        batches = self._cosines(queries, own, own.non_zero, _UnitVectors.rough, to_beat)
        for rows, columns, cosines in batches:
            row, column = _nonzero_indices(cosines >= cutoff)
            if len(row):
                columns = columns[column] if columns.ndim == 1 else columns[row, column]
                scores = self._scores(own, rows[row], columns)
                hits = self._hits(queries, rows[row], columns, scores)
                yield hits.filter(scores / _MILLION >= threshold)

    def _nearest(
        self, queries: pa.Table, k: int, min_scores: np.ndarray
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the top `k` hits that reach `min_scores`, and one row of hit scores per query."""
        own = _UnitVectors(queries["vector"], self.dimension)
        search = partial(self._best_entries, queries, own, min_scores)
        top_k = search(own.non_zero, _UnitVectors.rough, k + _SPARE_PLACES)

        # If even the last extra slot is close to the cutoff, a better target may have been missed.
        scores, columns = self._split(top_k)
        is_filled = top_k != _UNFILLED
        needs_exact = is_filled[:, -1] & (
            scores[:, k - 1] - scores[:, -1] <= 2 * self.error
        )
        rows = np.nonzero(is_filled)[0]
        columns = columns[is_filled]
        top_k[is_filled] = self._entries(self._scores(own, rows, columns), columns)
        top_k = np.sort(top_k, axis=1)[:, : -k - 1 : -1]
        if needs_exact.any():
            top_k[needs_exact] = search(needs_exact, _UnitVectors.exact, k)[needs_exact]

        scores, columns = self._split(top_k)
        is_hit = (top_k != _UNFILLED) & (scores >= min_scores[:, None])
        rows, ranks = np.nonzero(is_hit)
        hits = (
            self._hits(queries, rows, columns[is_hit], scores[is_hit])
            .append_column("hit_rank", pa.array(ranks + 1, pa.int32()))
            .append_column("k", queries["k"].take(rows).combine_chunks())
        )
        return hits, np.where(is_hit, scores, -np.inf)

    def _cosines(
        self,
        queries: pa.Table,
        own: _UnitVectors,
        query_mask: np.ndarray,
        normalize: Callable,
        to_beat: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query rows, target rows, cosines) for the blocks of the queries in `query_mask`.

        Pairs below their `to_beat` cutoff may be skipped, and cutoffs may rise during iteration.
        Target rows are either 1-D (shared by the batch's queries) or 2-D (one list per cosine row).
        """

        def score_unpacked(
            query_rows: np.ndarray, target_rows: np.ndarray
        ) -> Iterator[tuple]:
            for rows in chunk_rows(query_rows, _QUERIES_PER_STEP):
                unit_queries = normalize(own, rows)
                for columns in chunk_rows(target_rows, _TARGETS_PER_STEP):
                    cosines = unit_queries @ normalize(self.targets, columns).T
                    candidates = np.flatnonzero(cosines.max(axis=1) >= to_beat[rows])
                    if len(candidates):
                        yield rows[candidates], columns, cosines[candidates]

        can_pack = own.is_short.any()
        for rows, columns in self.meet(queries, self.blocks):
            rows = rows[query_mask[rows]]
            if can_pack and min(len(rows), len(columns)) >= _LEAST_SHARING_ROWS:
                short_rows, rows = rows[own.is_short[rows]], rows[~own.is_short[rows]]
                is_short = self.targets.is_short[columns]
                yield from _short_cosines(
                    own, short_rows, self.targets, columns[is_short], to_beat
                )
                if not is_short.all():
                    yield from score_unpacked(short_rows, columns[~is_short])
            yield from score_unpacked(rows, columns)

    def _best_entries(
        self,
        queries: pa.Table,
        own: _UnitVectors,
        min_scores: np.ndarray,
        query_mask: np.ndarray,
        normalize: Callable,
        k: int,
    ) -> np.ndarray:
        """Return each selected query's top `k` entries that may reach `min_scores`, best first."""
        top_k = np.full((len(queries), k), _UNFILLED)
        to_beat = (min_scores - self.error) / _MILLION
        for rows, columns, cosines in self._cosines(
            queries, own, query_mask, normalize, to_beat
        ):
            row, column = _top_k_candidates(cosines, to_beat[rows], k)
            if len(row):
                columns = columns[column] if columns.ndim == 1 else columns[row, column]
                entries = self._entries(_millionths(cosines[row, column]), columns)
                rows = _update_top_k(top_k, rows[row], entries)
                cutoffs = (top_k[rows, -1] // len(self.ids) - 1) / _MILLION
                to_beat[rows] = np.maximum(to_beat[rows], cutoffs)
        return top_k

    def _entries(self, scores: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Encode each score and target index as a single integer sort key."""
        return scores * len(self.ids) + (len(self.ids) - 1 - columns)

    def _split(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores, reverse_idx = np.divmod(entries, len(self.ids))
        return scores, len(self.ids) - 1 - reverse_idx

    def _scores(
        self, own: _UnitVectors, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Compute exact scores for the pairs (`rows[i]`, `columns[i]`)."""
        products = np.empty(len(rows))
        for chunk in chunk_rows(np.arange(len(rows)), _TARGETS_PER_STEP):
            left = own.values[rows[chunk]]
            right = self.targets.values[columns[chunk]]
            products[chunk] = np.einsum("ij,ij->i", left, right, dtype=np.float64)
        return _millionths(
            products / (own.lengths[rows] * self.targets.lengths[columns])
        )

    def _hits(
        self,
        queries: pa.Table,
        rows: np.ndarray,
        columns: np.ndarray,
        scores: np.ndarray,
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "record_id": queries["query_id"].take(rows).combine_chunks(),
                "master_id": self.ids.take(columns),
                "score": scores / _MILLION,
            }
        )
