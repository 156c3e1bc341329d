"""Exact Jaccard similarity within groups of candidate sets, computed in tiles of bounded size."""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesake.llm.corpus import broadcast_if_small
from namesake.llm.parcels import BUCKET_RECORDS, bucket_count, group_by_bucket
from namesake.llm.ragged import lengths_to_offsets, find_runs
from namesake.llm.shingles import ShingleSets, Similarity, shingle_sets
from namesake.operators.skew import skew_join
from namesake.runtime import pin

_TILE_KEYS = ("group", "prober_block", "member_block")
_LINK_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64(), "jaccard": pa.float64()})


def verify_candidates(
    candidates: DataFrame,
    sets: DataFrame,
    similarity: Similarity,
    every_link: bool = False,
) -> DataFrame:
    """Compare each group's probers with its members. Return matches as edges (`a`, `b`, `jaccard`).

    `candidates` has `group`, `is_prober`, and each set's `rank`, `n_shingles` and current
    `component`; `sets` has the `text` for each rank. Unless `every_link` is set, a tile emits only
    edges that merge two of its components, so it never outputs more rows than it receives.
    """
    spark = candidates.sparkSession
    tiles = pin(_assign_tiles(pin(candidates), BUCKET_RECORDS.of(spark) // 8 + 1))
    n_buckets = bucket_count(spark, tiles.agg(F.sum("n_shingles")).first()[0] or 0)
    bucket = F.pmod(F.xxhash64(*_TILE_KEYS), F.lit(n_buckets)).cast("int")
    texts = sets.select("rank", "text").join(broadcast_if_small(tiles), "rank")
    return group_by_bucket(texts.withColumn("bucket", bucket), n_buckets).applyInArrow(
        lambda table: _verify_bundle(table, similarity, every_link),
        "a long, b long, jaccard double",
    )


def _assign_tiles(candidates: DataFrame, shingles_per_block: int) -> DataFrame:
    """Split each side of a group into blocks, and replicate each per block on the other side."""

    def count_blocks(on_side: Column) -> Column:
        n_blocks_by_size = F.ceil(
            F.sum(F.when(on_side, F.col("n_shingles"))) / shingles_per_block
        )
        return F.least(n_blocks_by_size, F.count_if(on_side))

    def explode_block_ids(on_side: Column, count_column: str) -> Column:
        hashed_block = F.array(F.pmod(F.xxhash64("rank"), F.col(count_column)))
        return F.explode(
            F.when(on_side, hashed_block).otherwise(
                F.sequence(F.lit(0), F.col(count_column) - 1)
            )
        )

    is_prober = F.col("is_prober")
    count_exprs = count_blocks(is_prober).alias("p"), count_blocks(~is_prober).alias(
        "m"
    )
    block_counts = pin(candidates.groupBy("group").agg(*count_exprs).hint("rebalance"))
    return (
        skew_join(candidates, block_counts, ["group"])
        .withColumn("prober_block", explode_block_ids(is_prober, "p"))
        .withColumn("member_block", explode_block_ids(~is_prober, "m"))
        .drop("p", "m")
    )


def _verify_bundle(
    table: pa.Table, similarity: Similarity, every_link: bool
) -> pa.Table:
    table = table.sort_by(
        [(name, "ascending") for name in (*_TILE_KEYS, "is_prober", "rank")]
    )
    get_column = functools.cache(lambda name: table[name].to_numpy())
    sets = shingle_sets(table["text"].combine_chunks(), similarity.width)
    offsets = lengths_to_offsets(sets.sizes)
    edges = []
    for start, length in zip(*find_runs(*map(get_column, _TILE_KEYS))):
        rows = slice(start, start + length)
        tile = ShingleSets(
            sets.values[offsets[rows.start] : offsets[rows.stop]], sets.sizes[rows]
        )
        ranks, labels = get_column("rank")[rows], get_column("component")[rows].copy()
        n_members = length - get_column("is_prober")[rows].sum()
        for row, match_rows, jaccard in _find_tile_links(tile, n_members, similarity):
            _, first_indices = np.unique(labels[match_rows], return_index=True)
            new_matches = first_indices[
                labels[match_rows[first_indices]] != labels[row]
            ]
            edges += [
                (ranks[row], ranks[match_rows[i]], jaccard[i]) for i in new_matches
            ]
            if not every_link:
                labels[np.isin(labels, labels[match_rows[new_matches]])] = labels[row]
    return pa.table(list(zip(*edges)) or [[], [], []], schema=_LINK_SCHEMA)


def _find_tile_links(
    tile: ShingleSets, n_members: int, similarity: Similarity
) -> Iterator[tuple]:
    """Yield (row, matching rows, similarities) for each matched set on the tile's smaller side."""
    small_side, large_side = sorted(
        (range(n_members), range(n_members, len(tile.sizes))), key=len
    )
    unique_shingles, shingle_ids = np.unique(tile.values, return_inverse=True)
    offsets = lengths_to_offsets(tile.sizes)
    large_side_ids = shingle_ids[offsets[large_side.start] : offsets[large_side.stop]]
    sizes = tile.sizes[large_side]
    in_current_set = np.zeros(len(unique_shingles), dtype=np.int32)
    for row in small_side:
        current_ids = shingle_ids[offsets[row] : offsets[row + 1]]
        in_current_set[current_ids] = 1
        n_common = np.add.reduceat(
            in_current_set[large_side_ids],
            lengths_to_offsets(sizes)[:-1],
            dtype=np.int64,
        )
        in_current_set[current_ids] = 0
        n_union = len(current_ids) + sizes - n_common
        if len(matches := np.flatnonzero(similarity.links(n_common, n_union))):
            yield row, large_side.start + matches, n_common[matches] / n_union[matches]
