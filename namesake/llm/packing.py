"""Pack documents into as few training sequences as possible, splitting only oversized ones."""

import functools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesake.llm.bin_packing import best_fit_decreasing, improve_by_swaps
from namesake.llm.corpus import select_id_and_text, ensure_parallelism
from namesake.llm.parcels import group_by_bucket
from namesake.llm.ragged import (
    as_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from namesake.llm.shared import SharedBroadcast
from namesake.llm.tokens import TokenEncoder
from namesake.llm.words import split_batches
from namesake.runtime import pin

_PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
_PLACE = "key bigint, sequence_id bigint, offset bigint"


def pack_documents(
    documents: DataFrame,
    encoder: TokenEncoder,
    capacity: int = 1024,
    group_size: int = 50_000,
    with_ids: bool = True,
) -> DataFrame:
    """Return one row per document piece, with its `sequence_id` and `offset` in that sequence.

    A document longer than `capacity` tokens is split: the first piece holds the remainder and the
    rest are full. Each row has `doc_id`, `piece`, `start` (the token offset within the document),
    `length`, `ids_crc32` and, if `with_ids` is set, the token `ids`.

    A full piece forms its own sequence and is never shuffled. The rest are distributed evenly into
    groups of about `group_size`, regardless of their ids, and each group is packed by best-fit
    decreasing and swap search. The search uses only lengths, so its memory usage does not scale
    with `capacity` times `group_size`.

    A null or empty text produces one piece containing the end token id. Duplicate rows are packed
    separately, and ties in length are broken by `doc_id`.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    broadcast_encoder = SharedBroadcast(documents.sparkSession, encoder)
    split_documents = functools.partial(
        _split_documents,
        encoder=broadcast_encoder,
        capacity=capacity,
        with_ids=with_ids,
    )
    schema = _PIECE + (", ids array<int>" if with_ids else "")
    # Materialize the pieces so that their generated keys stay stable.
    pieces = pin(
        ensure_parallelism(select_id_and_text(documents))
        .mapInArrow(split_documents, schema)
        .withColumn("key", F.monotonically_increasing_id())
    )
    short_pieces = pieces.filter(F.col("length") < capacity)
    packed_pieces = short_pieces.join(
        _assign_sequence_offsets(short_pieces, capacity, group_size), "key"
    )
    full_pieces = pieces.filter(F.col("length") == capacity).withColumns(
        {"sequence_id": F.col("key"), "offset": F.lit(0).cast("long")}
    )
    return full_pieces.unionByName(packed_pieces).drop("key")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Assemble packed pieces into training rows: `sequence_id`, `ids`, `doc_ids` and `offsets`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.flatten("parts.ids").alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _split_documents(
    batches: Iterator[pa.RecordBatch],
    encoder: SharedBroadcast[TokenEncoder],
    capacity: int,
    with_ids: bool,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        ids, n_tokens = encoder.value.encode(batch["text"])
        ids = ids.astype("<i4")
        n_full, remainder = np.divmod(n_tokens - 1, capacity)
        doc_indices = parent_indices(n_full + 1)
        piece_indices = concat_ranges(0, n_full + 1)
        lengths = np.where(piece_indices == 0, remainder[doc_indices] + 1, capacity)
        offsets = lengths_to_offsets(lengths)
        columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": offsets[:-1] - lengths_to_offsets(n_tokens)[doc_indices],
            "length": lengths,
            "ids_crc32": [zlib.crc32(piece) for piece in np.split(ids, offsets[1:-1])],
        }
        yield pa.record_batch(
            columns | ({"ids": as_lists(ids, lengths)} if with_ids else {})
        )


def _assign_sequence_offsets(
    pieces: DataFrame, capacity: int, group_size: int
) -> DataFrame:
    """Return a materialized table of each piece's `key`, `sequence_id` and `offset`."""
    n_groups = max(math.ceil(pieces.count() / group_size), 1)
    bucket = F.pmod(F.xxhash64("key"), F.lit(n_groups)).cast("int").alias("bucket")
    groups = group_by_bucket(pieces.select("key", "doc_id", "length", bucket), n_groups)
    return pin(groups.applyInArrow(lambda table: _pack(table, capacity), _PLACE))


def _pack(pieces: pa.Table, capacity: int) -> pa.Table:
    """Bin-pack one group's pieces into sequences. A sequence's id is the key of its first piece."""
    pieces = pieces.sort_by([("doc_id", "ascending"), ("key", "ascending")])
    lengths = pieces["length"].to_numpy()
    bins = improve_by_swaps(lengths, best_fit_decreasing(lengths, capacity), capacity)
    order = np.argsort(bins, kind="stable")
    keys = pieces["key"].to_numpy()[order]
    offsets = lengths_to_offsets(lengths[order])[:-1]
    bin_starts = np.repeat(*find_runs(bins[order]))
    return pa.table(
        {
            "key": keys,
            "sequence_id": keys[bin_starts],
            "offset": offsets - offsets[bin_starts],
        }
    )
