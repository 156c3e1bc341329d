"""A cheap upper bound on field agreement, to prune a block's pairs before computing edit distance.

Two strings at edit distance d share at least `max_length - d` characters and `max_length - 1 - 2d`
bigrams (Ukkonen, 1992). Each string is sketched as bitsets that can only overestimate those shared
counts, so pruning never drops a pair that reaches the threshold.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from namesake.arrays import char_ngrams, to_list_array, to_matrix
from namesake.operators.tiles import meetings, rows_by_block


class _NgramSketchSpec(NamedTuple):
    """The encoding and position of one n-gram section of a sketch.

    Each hash bucket has one bit for each of its first `levels` n-grams. The word at offset `start`
    counts the overflow n-grams, and the bitset follows it.
    """

    n: int
    buckets: int
    levels: int
    start: int

    @property
    def words(self) -> range:
        return range(self.start + 1, self.start + 1 + self.buckets * self.levels // 64)


# Sketch layout: the string length, then the character section, then the bigram section.
_CHARACTERS = _NgramSketchSpec(n=1, buckets=32, levels=4, start=1)
_BIGRAMS = _NgramSketchSpec(n=2, buckets=256, levels=1, start=_CHARACTERS.words.stop)
SKETCH_WIDTH = _BIGRAMS.words.stop

_PAIRS_PER_STEP = 1 << 14
_MIXING_PRIME = 8161


def sketch_fields(values: Column) -> Column:
    """Encode an array of strings as fixed-width integer sketches, regardless of string length."""

    @F.arrow_udf("array<bigint>")
    def sketch_fields(rows: pa.Array) -> pa.Array:
        texts = pc.list_flatten(rows).fill_null("").to_pylist()
        batches = [
            sketch_texts(texts[i : i + 4096]) for i in range(0, len(texts), 4096)
        ]
        return to_list_array(np.vstack(batches).reshape(len(rows), -1))

    return sketch_fields.asNondeterministic()(values)


def sketch_texts(texts: list[str]) -> np.ndarray:
    columns = [np.array([len(text) for text in texts])]
    for spec in (_CHARACTERS, _BIGRAMS):
        rows, ngrams = char_ngrams(texts, spec.n)
        slots = rows * spec.buckets + ngrams % _MIXING_PRIME % spec.buckets
        counts = np.bincount(slots, minlength=len(texts) * spec.buckets).reshape(
            len(texts), -1
        )
        bits = np.hstack([counts > level for level in range(spec.levels)])
        columns += [
            counts.sum(axis=1) - bits.sum(axis=1),
            np.packbits(bits, axis=1).view(np.int64),
        ]
    return np.column_stack(columns)


def agreement_upper_bound(
    left: np.ndarray,
    right: np.ndarray,
    specs: Sequence[_NgramSketchSpec] = (_CHARACTERS, _BIGRAMS),
) -> np.ndarray:
    """Compute an upper bound on agreement. Input axes: sketch, field, then any broadcast axes."""
    max_length = np.maximum(left[0].astype(np.float32), right[0].astype(np.float32))
    min_edits = 0
    for spec in specs:
        overlap = np.minimum(
            left[spec.start].astype(np.float32), right[spec.start].astype(np.float32)
        )
        for word in spec.words:
            overlap += np.bitwise_count((left[word] & right[word]).view(np.uint64))
        min_edits = np.maximum(
            min_edits, np.ceil((max_length - (spec.n - 1) - overlap) / spec.n)
        )
    both_present = (left[0] > 0) & (right[0] > 0)
    similarities = both_present * (1 - min_edits / np.maximum(max_length, 1))
    return similarities.sum(axis=0) / np.maximum(both_present.sum(axis=0), 1)


class SketchTile:
    """A tile of targets (`target_id`, `block`, `label`, `sketch`) indexed for candidate search."""

    def __init__(
        self,
        targets: pa.Table,
        n_fields: int,
        threshold: float,
        max_candidates: int | None,
    ):
        targets = targets.sort_by("target_id")
        self.n_fields = n_fields
        # Allow a tolerance: agreement is rounded before comparison, and the bound is float32.
        self.floor = threshold - 1e-5
        self.partners = max_candidates
        self.ids = targets["target_id"].to_numpy()
        self.labels = targets["label"].to_numpy()
        self.sketches = self._unpacked(targets)
        self.blocks = rows_by_block(targets["block"], np.arange(len(targets)))

    def suspects(self, queries: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield pairs (`a` < `b`) with different labels whose upper bound reaches the threshold.

        If `self.partners` is set, each `b` keeps only that many top candidates, and `has_more`
        flags whether any were dropped.
        """
        queries = queries.sort_by("query_id")
        ids = queries["query_id"].to_numpy()
        labels = queries["label"].to_numpy()
        sketches = self._unpacked(queries)
        for query_rows, target_rows in meetings(queries, self.blocks):
            block = self.sketches.take(target_rows, axis=2)
            block_ids = self.ids[target_rows]
            block_labels = self.labels[target_rows]
            batch_size = max(_PAIRS_PER_STEP // len(target_rows), 1)
            for start in range(0, len(query_rows), batch_size):
                rows = query_rows[start : start + batch_size]
                end = np.searchsorted(block_ids, ids[rows[-1]])
                query_batch = sketches.take(rows, axis=2)
                char_bounds = agreement_upper_bound(
                    query_batch[..., None], block[:, :, None, :end], [_CHARACTERS]
                )
                row, column = np.nonzero(
                    (char_bounds >= self.floor)
                    & (block_ids[:end] < ids[rows, None])
                    & (block_labels[:end] != labels[rows, None])
                )
                if len(row):
                    upper_bounds = agreement_upper_bound(
                        query_batch[..., row], block[..., column]
                    )
                    yield self._best(block_ids[column], ids[rows[row]], upper_bounds)

    def _best(
        self, a: np.ndarray, b: np.ndarray, upper_bounds: np.ndarray
    ) -> pa.RecordBatch:
        order = np.lexsort((a, -upper_bounds, b))
        order = order[upper_bounds[order] >= self.floor]
        a, b = a[order], b[order]
        group_start = np.searchsorted(b, b)
        group_end = np.searchsorted(b, b, side="right")
        max_candidates = self.partners or len(b)
        mask = np.arange(len(b)) - group_start < max_candidates
        has_more = group_end - group_start > max_candidates
        return pa.record_batch({"a": a[mask], "b": b[mask], "has_more": has_more[mask]})

    def _unpacked(self, table: pa.Table) -> np.ndarray:
        flat = to_matrix(table["sketch"], self.n_fields * SKETCH_WIDTH)
        return np.ascontiguousarray(
            flat.reshape(len(table), self.n_fields, SKETCH_WIDTH).T
        )
