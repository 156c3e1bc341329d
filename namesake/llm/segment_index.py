"""Generate Jaccard join candidates using the partition filter of Deng, Li, Wen and Feng (2015).

Each set is partitioned into segments. Probing a segment's subset finds the sets that match it
exactly, and also probing its one-deletion neighbourhood finds those that differ by one shingle.
Each set allocates probes to its cheapest segments until any set not retrieved is guaranteed to fall
below the similarity threshold.

Equal signatures are combined map-side, so a subset shared by millions of sets produces only one
record per task.
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesake.llm.parcels import (
    RECORD_BLOCK_SCHEMA,
    Columns,
    RecordBlocks,
    bucket_count,
    group_by_bucket,
    iter_chunks,
    sum_by_key,
)
from namesake.llm.ragged import (
    as_lists,
    search_sorted,
    parent_indices,
    concat_ranges,
    find_runs,
)
from namesake.llm.shingles import Segments, Similarity, shingle_sets
from namesake.llm.words import mix64, split_batches

# Sentinel entry id for a subset that occurs in more than one set.
_MULTIPLE_ENTRIES = 0
# A signature's lowest bit distinguishes posting lists of whole subsets (0) from deletions (1).
_DELETED = np.uint64(1)
# Number of pivots each set is compared with first. Pairs still unconnected are compared later.
_N_PIVOTS = 2
_LOOKUPS_SCHEMA = (
    "rank bigint, n_shingles bigint, "
    "probes array<bigint>, pivots array<bigint>, member_of array<bigint>"
)


def count_shared_segments(
    texts: DataFrame, similarity: Similarity, n_subsets: int
) -> DataFrame:
    """Count the subsets that each `entry` (set fingerprint plus band) shares with other entries.

    `n_shared` is an upper bound: duplicates across tasks and collisions between truncated
    signatures can inflate it.
    """
    spark = texts.sparkSession
    subset_blocks = RecordBlocks(
        spark, bucket_count(spark, n_subsets), "u4", "i8", "u4"
    )
    count_blocks = RecordBlocks(spark, bucket_count(spark, n_subsets // 16), "i8", "i8")

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            _non_empty_subsets(batch["text"], similarity)
            for batch in split_batches(batches)
        )
        for chunk in iter_chunks(parts, subset_blocks.chunk_records // 2):
            signatures, entries, local_counts = _merge_equal_subsets(*chunk)
            yield subset_blocks.pack(
                subset_blocks.bucket_of(signatures), signatures, entries, local_counts
            )

    def count_shared(batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        signatures, entries, local_counts = subset_blocks.unpack_all(batches)
        n_shared = np.where(
            local_counts > 0,
            local_counts,
            _find_shared_signatures(signatures, entries)[0],
        )
        should_emit = (n_shared > 0) & (entries != _MULTIPLE_ENTRIES)
        [(entries, n_shared)] = sum_by_key(
            [(entries[should_emit], n_shared[should_emit])]
        )
        return count_blocks.pack(count_blocks.bucket_of(entries), entries, n_shared)

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        [totals] = sum_by_key(count_blocks.unpack(batches))
        return pa.record_batch(list(totals), ["entry", "n_shared"])

    partial_counts = subset_blocks.per_bucket(
        texts.select("text").mapInArrow(emit_signatures, RECORD_BLOCK_SCHEMA),
        count_shared,
        RECORD_BLOCK_SCHEMA,
    )
    return count_blocks.per_bucket(
        partial_counts, sum_counts, "entry bigint, n_shared bigint"
    )


def _non_empty_subsets(texts: pa.Array, similarity: Similarity) -> Columns:
    sets = shingle_sets(texts, similarity.width)
    segments = similarity.segments(sets)
    entries = sets.fingerprints()[0][segments.set_of_entry] + segments.band
    is_non_empty = segments.fill > 0
    return [
        segments.subsets()[is_non_empty],
        np.repeat(entries, segments.total(is_non_empty)),
    ]


def _find_shared_signatures(
    signatures: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flag the records whose signature occurs in multiple entries.

    Returns the mask and the index of one representative record per signature.
    """
    order = np.argsort(signatures)
    starts, lengths = find_runs(signatures[order])
    sorted_entries = entries[order]
    has_multiple_entries = np.minimum.reduceat(
        sorted_entries, starts
    ) != np.maximum.reduceat(sorted_entries, starts)
    is_shared = np.empty(len(order), dtype=bool)
    is_shared[order] = np.repeat(has_multiple_entries, lengths)
    return is_shared, np.sort(order[starts])


def _merge_equal_subsets(signatures: np.ndarray, entries: np.ndarray) -> Columns:
    """Deduplicate by signature and add one count record per entry with locally shared subsets."""
    is_shared, unique_indices = _find_shared_signatures(signatures, entries)
    shared_entries, local_counts = np.unique_counts(entries[is_shared])
    return [
        np.concatenate([signatures[unique_indices], mix64(shared_entries)]),
        np.concatenate(
            [
                np.where(
                    is_shared[unique_indices],
                    _MULTIPLE_ENTRIES,
                    entries[unique_indices],
                ),
                shared_entries,
            ]
        ),
        np.concatenate([np.zeros(len(unique_indices), np.int64), local_counts]),
    ]


def allocate_lookups(
    sets: DataFrame, similarity: Similarity, n_shingles: int, sparse_bands: list[int]
) -> DataFrame:
    """Return the posting lists that each (`rank`, `text`) row `probes` and is a `member_of`.

    If two sets meet the similarity threshold, each probes a list containing the other. Lists are
    identified by a digest of their members, which deduplicates lists with identical members.
    `pivots` are the most frequent minimum ranks among the probed lists. Empty subsets are indexed
    only in `sparse_bands`, where at least one set needs them.
    """
    spark = sets.sparkSession
    n_buckets = bucket_count(spark, 3 * n_shingles)
    # Posting list signature, size, minimum rank and digest. Requests also carry the source bucket.
    request_blocks = RecordBlocks(spark, n_buckets, "u8", "i8", "i8", "i8", "u4")
    response_blocks = RecordBlocks(spark, n_buckets, "u8", "i8", "i8", "i8")
    build_index = functools.partial(
        _build_index, similarity=similarity, sparse_bands=sparse_bands
    )

    def build_requests(bucket_sets: pa.Table) -> pa.Table:
        lists = build_index(bucket_sets).lists()
        lists = lists.rows(np.argsort(lists.pivot))
        source_bucket = np.full(len(lists.size), bucket_sets["bucket"][0].as_py())
        return pa.table(
            request_blocks.pack(
                request_blocks.bucket_of(lists.signature), *lists, source_bucket
            )
        )

    def build_responses(batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        *columns, source_bucket = request_blocks.unpack_all(batches)
        request_indices, global_lists = _candidate_posting_lists(_Lists(*columns))
        return response_blocks.pack(source_bucket[request_indices], *global_lists)

    def allocate_probes(bucket_sets: pa.Table, bucket_responses: pa.Table) -> pa.Table:
        global_lists = _Lists(
            *response_blocks.unpack_all(bucket_responses.to_batches())
        )
        return _select_cheapest_probes(
            build_index(bucket_sets),
            global_lists.rows(np.argsort(global_lists.signature)),
        )

    bucket = F.pmod(F.xxhash64("rank"), F.lit(n_buckets)).cast("int").alias("bucket")
    bucketed = sets.select(bucket, "rank", "text")
    requests = group_by_bucket(bucketed, n_buckets).applyInArrow(
        build_requests, RECORD_BLOCK_SCHEMA
    )
    responses = request_blocks.per_bucket(
        requests, build_responses, RECORD_BLOCK_SCHEMA
    )
    cogrouped = group_by_bucket(bucketed.toDF(*bucketed.columns), n_buckets).cogroup(
        response_blocks.delivered(responses)
    )
    return cogrouped.applyInArrow(allocate_probes, _LOOKUPS_SCHEMA)


class _Lists(NamedTuple):
    """Summaries of full or partial posting lists. The members themselves are not stored."""

    signature: np.ndarray
    size: np.ndarray
    pivot: np.ndarray
    digest: np.ndarray

    def rows(self, selection: np.ndarray) -> "_Lists":
        return _Lists(*(column[selection] for column in self))

    def merged(self) -> "_Lists":
        """Aggregate to one row per signature, sorted by signature."""
        order = np.argsort(self.signature)
        starts, _ = find_runs(self.signature[order])
        reducers = (np.minimum, np.add, np.minimum, np.add)
        return _Lists(
            *(
                reducer.reduceat(column[order], starts)
                for reducer, column in zip(reducers, self)
            )
        )

    def get(self, signatures: np.ndarray) -> "_Lists":
        """Look up `signatures`, returning an empty list for each one that is missing.

        The rows must already be sorted by signature.
        """
        found, indices = search_sorted(self.signature, signatures)
        indices[~found] = -1
        return _Lists(
            signatures, *(np.append(column, 0)[indices] for column in self[1:])
        )


class _SignatureIndex(NamedTuple):
    """Signatures for the sets in one bucket: one per segment and one per deleted shingle."""

    ranks: np.ndarray
    n_shingles: np.ndarray
    segments: Segments
    set_of_segment: np.ndarray
    # Maximum probe level per segment: 0 (none), 1 (exact subset) or 2 (also its neighbourhood).
    reach: np.ndarray
    subsets: np.ndarray
    deletions: np.ndarray
    segment_of_deletion: np.ndarray

    def lists(self) -> _Lists:
        indexed_segments = np.flatnonzero(self.reach)
        signatures = np.concatenate(
            [self.subsets[indexed_segments], self.deletions | _DELETED]
        )
        ranks = self.ranks[
            self.set_of_segment[
                np.concatenate([indexed_segments, self.segment_of_deletion])
            ]
        ]
        return _Lists(
            signatures, np.ones_like(ranks), ranks, mix64(ranks).view(np.int64)
        ).merged()


def _build_index(
    sets: pa.Table, similarity: Similarity, sparse_bands: list[int]
) -> _SignatureIndex:
    shingles = shingle_sets(sets["text"].combine_chunks(), similarity.width)
    segments = similarity.segments(shingles)
    is_sparse = np.repeat(np.isin(segments.band, sparse_bands), segments.n_segments)
    max_probe_level = np.where(is_sparse, 2, np.minimum(segments.fill, 2))
    segment_indices = parent_indices(segments.fill)
    is_deletable = max_probe_level[segment_indices] == 2
    return _SignatureIndex(
        sets["rank"].to_numpy(),
        shingles.sizes,
        segments,
        np.repeat(segments.set_of_entry, segments.n_segments),
        max_probe_level,
        segments.subsets() & ~_DELETED,
        segments.deletions()[is_deletable] & ~_DELETED,
        segment_indices[is_deletable],
    )


def _candidate_posting_lists(partial_lists: _Lists) -> tuple[np.ndarray, _Lists]:
    """Merge the partial posting lists of subsets that produce a candidate pair.

    Returns the indices of the requesting rows in `partial_lists` and the corresponding merged lists.
    """
    order = np.argsort(partial_lists.signature)
    starts, lengths = find_runs(partial_lists.signature[order] & ~_DELETED)
    has_whole_subset = partial_lists.signature[order[starts]] & _DELETED == 0
    request_indices = order[
        np.repeat(
            has_whole_subset & (np.add.reduceat(partial_lists.size[order], starts) > 1),
            lengths,
        )
    ]
    merged_lists = partial_lists.rows(request_indices).merged()
    subset_signatures = partial_lists.signature[request_indices] & ~_DELETED
    responses = merged_lists.get(
        np.concatenate([subset_signatures, subset_signatures | _DELETED])
    )
    return np.tile(request_indices, 2)[responses.size > 0], responses.rows(
        responses.size > 0
    )


def _select_cheapest_probes(index: _SignatureIndex, global_lists: _Lists) -> pa.Table:
    exact_lists = global_lists.get(index.subsets)
    superset_lists = global_lists.get(index.subsets | _DELETED)
    subset_lists = global_lists.get(index.deletions)
    deletion_lists = global_lists.get(index.deletions | _DELETED)
    n_segments = len(index.subsets)
    exact_cost = np.maximum(exact_lists.size - 1, 0)
    neighbour_cost = superset_lists.size + np.bincount(
        index.segment_of_deletion, subset_lists.size, n_segments
    )

    # Greedily pick the cheapest probes. A segment's exact probe must precede its neighbourhood probe.
    costs = np.stack([exact_cost, np.maximum(exact_cost, neighbour_cost) + 0.5], axis=1)
    costs[index.reach[:, None] <= np.arange(2)] = np.inf
    n_lookups = 2 * index.segments.n_segments
    cost_order = np.lexsort((costs.ravel(), parent_indices(n_lookups)))
    is_selected = np.zeros(2 * n_segments, dtype=bool)
    is_selected[
        cost_order[
            concat_ranges(np.cumsum(n_lookups) - n_lookups, index.segments.needed)
        ]
    ] = True
    probe_exact = is_selected[::2] & (exact_cost > 0)
    probe_neighbours = is_selected[1::2]

    set_of_segment = index.set_of_segment
    set_of_deletion = set_of_segment[index.segment_of_deletion]
    probes = [
        (set_of_segment, exact_lists, probe_exact),
        (set_of_segment, superset_lists, probe_neighbours),
        (set_of_deletion, subset_lists, probe_neighbours[index.segment_of_deletion]),
    ]
    memberships = [
        (set_of_segment, exact_lists, True),
        (set_of_deletion, deletion_lists, True),
    ]

    def collect_per_set(
        lookups: list[tuple], field: str, limit: float = np.inf
    ) -> pa.ListArray:
        """Collect up to `limit` distinct `field` values from each set's lists, most frequent first."""
        set_indices, values = [], []
        for set_of_list, lists, mask in lookups:
            set_indices.append(set_of_list[included := mask & (lists.size > 0)])
            values.append(getattr(lists, field)[included])
        set_indices = np.concatenate(set_indices)
        values = np.concatenate(values)
        order = np.lexsort((values, set_indices))
        starts, counts = find_runs(set_indices[order], values[order])
        top_indices = order[starts][np.lexsort((-counts, set_indices[order[starts]]))]
        top_indices = top_indices[
            concat_ranges(0, find_runs(set_indices[top_indices])[1]) < limit
        ]
        return as_lists(
            values[top_indices],
            np.bincount(set_indices[top_indices], minlength=len(index.ranks)),
        )

    return pa.table(
        {
            "rank": index.ranks,
            "n_shingles": index.n_shingles,
            "probes": collect_per_set(probes, "digest"),
            "pivots": collect_per_set(probes, "pivot", _N_PIVOTS),
            "member_of": collect_per_set(memberships, "digest"),
        }
    )
