"""Physical execution of a similarity join: co-locate queries and targets in bounded-size tiles.

Each target belongs to one `block`, and each query lists the `blocks` it searches. A block can be a
postal code, an index cell, or the whole table. Pairs are never materialized as Spark rows: a task
compares a chunk of each side as matrices and emits only the qualifying pairs.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from namesake.arrays import ArrowColumn
from namesake.runtime import COPY_BYTES, TILE_BYTES, parallelism, pin

# Prepares a table of targets and returns a function that compares a table of queries against it.
Comparer = Callable[[pa.Table], Callable[[pa.Table], Iterator[pa.RecordBatch]]]
Transform = Callable[[DataFrame], DataFrame]
# Maps a block to a numeric locality key. Blocks with the same key are assigned to the same group.
Locality = Callable[[Column], Column]
# Matches query rows to target rows using the queries' `blocks`. See `meetings`.
BlockMatcher = Callable[[pa.Table, dict], Iterator[tuple[np.ndarray, np.ndarray]]]
# Allocates a state array with one row per query, in which a comparer tracks its results so far.
QueryStateFactory = Callable[[int], np.ndarray]

# Per-row overhead dominates for narrow rows, so tiles are capped by row count as well as by size.
_MAX_TILE_ROWS = 1 << 17
# Maximum number of block hash buckets used for row counts, which bounds the size of the grid table.
_MAX_BUCKETS = 1 << 18
_BUCKETS_PER_GROUP = 64
_CROWDS_PER_TILE = 16
_QUERIES_PER_CALL = 1 << 14
_QUERIES_PER_SHARED_SLICE = 1 << 16
# Every slice scans all targets, so cap the factor by which the slice count grows to use idle cores.
_MAX_THINNING = 8
# Approximate maximum number of shards that one task compares sequentially with a query slice.
_SHARDS_PER_TASK = 16
# Re-reading a row is at least this many times cheaper than shuffling and sorting a copy.
_READS_PER_COPY = 4
# If a query probes at least one in this many target tiles, it may as well be read for all of them.
_TILES_PER_VISIT = 2


class Router(NamedTuple):
    """Computes each query's numeric `blocks` inside a task, to avoid materializing them.

    `prepare` returns a function that adds them to a table and may drop queries that have none.
    `reach` is the maximum number of distinct locality keys among a query's blocks.
    """

    prepare: Callable[[], Callable[[pa.Table], pa.Table]]
    reach: int

    def routed(self, queries: DataFrame) -> DataFrame:
        def add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            route = self.prepare()
            for batch in batches:
                yield from route(pa.table(batch)).to_batches()

        blocks_field = StructField("blocks", ArrayType(LongType()))
        return queries.mapInArrow(
            add_blocks, StructType([*queries.schema, blocks_field])
        )


def rows_per_tile(spark: SparkSession, row_bytes: int) -> int:
    return min(max(TILE_BYTES.of(spark) // row_bytes, 1), _MAX_TILE_ROWS)


def compare_in_blocks(
    queries: DataFrame,
    targets: DataFrame,
    comparer: Comparer,
    schema: StructType,
    row_bytes: int,
    thin: Transform = lambda targets: targets,
    merge: Transform = lambda partial_results: partial_results,
    locality: Locality = F.xxhash64,
    broadcast_rows: int = _MAX_TILE_ROWS,
    router: Router | None = None,
    notes: QueryStateFactory | None = None,
) -> DataFrame:
    """Compare each query (`query_id`, `blocks`) with its blocks' targets (`target_id`, `block`).

    Each pair is compared exactly once. `row_bytes` is the in-memory size of a row in a task. If one
    side has few enough rows, it is broadcast and the other is not shuffled; otherwise both are
    partitioned into tiles. `thin` prunes targets that can't affect the result before they are
    replicated. `merge` combines partial results when a query's targets may span several tiles or
    batches. A `locality` that co-locates a query's blocks reduces replication of that query.
    Broadcasts pass through the driver, so lower `broadcast_rows` for wide targets. With a `router`,
    the input queries have no `blocks` column. `notes` creates the per-query state that is carried
    across tiles when a task processes several in sequence.
    """
    tile_rows = rows_per_tile(queries.sparkSession, row_bytes)
    broadcast = queries.sparkSession.sparkContext.broadcast

    n_targets = targets.count()
    if n_targets <= min(tile_rows, broadcast_rows):
        broadcast_targets = broadcast(thin(targets).toArrow())

        def scan_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            compare = comparer(broadcast_targets.value)
            route = _prepare_router(router)
            for batch in batches:
                yield from _compare_in_batches(compare, route(pa.table(batch)))

        return queries.mapInArrow(scan_queries, schema)

    n_queries = queries.count()
    if n_queries <= min(tile_rows, _QUERIES_PER_CALL):
        broadcast_queries = broadcast(
            (router.routed(queries) if router else queries).toArrow()
        )

        def scan_targets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from comparer(pa.table(batch))(broadcast_queries.value)

        return merge(targets.mapInArrow(scan_targets, schema))

    n_slices = _count_slices(queries.sparkSession, n_queries, tile_rows)
    # If queries would probe a large share of the shards anyway, route them in the comparison task.
    if router and n_targets <= _TILES_PER_VISIT * router.reach * tile_rows:
        shard_plan = _plan_shards(targets, locality, n_targets, tile_rows)
        if _has_oversized_block(shard_plan, tile_rows):
            targets = pin(thin(targets))
            shard_plan = _plan_shards(targets, locality, n_targets, tile_rows)
        partial_results = _compare_cartesian(
            queries,
            targets,
            comparer,
            schema,
            shard_plan,
            locality,
            n_slices,
            notes,
            router,
        )
        return merge(partial_results)
    if router:
        queries = pin(router.routed(queries))

    grids = _plan_grids(queries, targets, locality, n_queries, n_targets, tile_rows)
    if _has_oversized_block(grids, tile_rows):
        targets = pin(thin(targets))
        grids = _plan_grids(queries, targets, locality, n_queries, n_targets, tile_rows)
    n_copies = pc.sum(grids["rows"]).as_py() - n_queries - n_targets
    n_reads = n_queries * pc.sum(grids["shards"]).as_py() + n_targets * n_slices
    if n_copies > max(
        COPY_BYTES.of(queries.sparkSession) / row_bytes, n_reads / _READS_PER_COPY
    ):
        partial_results = _compare_cartesian(
            queries, targets, comparer, schema, grids, locality, n_slices, notes
        )
        return merge(partial_results)
    results = _compare_in_tiles(queries, targets, comparer, schema, grids, locality)
    return merge(results) if pc.any(grids["in_pieces"]).as_py() else results


def _prepare_router(router: Router | None) -> Callable[[pa.Table], pa.Table]:
    return router.prepare() if router else lambda queries: queries


def _has_oversized_block(plan: pa.Table, tile_rows: int) -> bool:
    """Return whether any block is large enough to justify the extra shuffle that pruning needs."""
    return pc.max(plan["crowd"]).as_py() > tile_rows / _CROWDS_PER_TILE


def _count_slices(spark: SparkSession, n_queries: int, tile_rows: int) -> int:
    """Return the query slice count, rounded up to keep all cores busy (slices have equal cost)."""
    min_slices = math.ceil(n_queries / min(tile_rows, _QUERIES_PER_SHARED_SLICE))
    n_cores = spark.sparkContext.defaultParallelism
    return min(math.ceil(min_slices / n_cores) * n_cores, _MAX_THINNING * min_slices)


def _compare_cartesian(
    queries: DataFrame,
    targets: DataFrame,
    comparer: Comparer,
    schema: StructType,
    grids: pa.Table,
    locality: Locality,
    n_slices: int,
    notes: QueryStateFactory | None,
    router: Router | None = None,
) -> DataFrame:
    """Compare every query slice with every target shard, shuffling each row once.

    A Cartesian product runs one task per pair of partitions, which reads both. Each packed array of
    rows joins only to the other side's sentinel row, so it reaches the comparer once.

    A task processes several shards in sequence. This lets Spark reduce a query's hits to the top k
    across all of them before the shuffle, instead of shuffling the top k of every shard.
    """
    shards = grids["shards"].to_numpy()
    n_shards = max(int(shards.sum()), 1)
    cores_per_slice = queries.sparkSession.sparkContext.defaultParallelism / n_slices
    tasks_per_slice = math.ceil(max(n_shards / _SHARDS_PER_TASK, cores_per_slice))
    layout = grids.select(["group", "shards"]).append_column(
        "first", [shards.cumsum() - shards]
    )
    assigned_targets = targets.withColumn(
        "group", F.pmod(locality(F.col("block")), len(grids))
    ).join(F.broadcast(queries.sparkSession.createDataFrame(layout)), "group")
    shard_id = F.col("first") + F.pmod(F.hash("target_id"), F.col("shards"))
    query_slices = _pack_partitions(
        queries, queries.columns, F.pmod(F.xxhash64("query_id"), n_slices), n_slices
    )
    target_shards = _pack_partitions(
        assigned_targets, targets.columns, shard_id, n_shards
    ).coalesce(tasks_per_slice)

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed_rows = (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        )
        routed_queries = None
        for _, tile in itertools.groupby(
            packed_rows, lambda row: row["shard"][0].as_py()
        ):
            tile_queries, tile_targets = (
                pa.Table.from_batches(
                    pa.RecordBatch.from_struct_array(b.flatten()) for b in side
                )
                for side in zip(*((row["queries"], row["targets"]) for row in tile))
            )
            # All shards in a task share the same queries, so route them only once.
            if routed_queries is None:
                routed_queries = _prepare_router(router)(tile_queries)
                states = [notes(len(routed_queries))] if notes else []
            yield from _compare_in_batches(
                comparer(tile_targets), routed_queries, *states
            )

    # The product streams its left side and buffers only its right, so shards arrive sequentially.
    has_one_sentinel = F.isnull("queries") != F.isnull("targets")
    query_slices = query_slices.select(F.col("rows").alias("queries")).hint(
        "shuffle_replicate_nl"
    )
    joined = target_shards.toDF("shard", "targets").join(query_slices, has_one_sentinel)
    return joined.mapInArrow(compare_tiles, schema)


def _pack_partitions(
    df: DataFrame, columns: list[str], part: Column, n_partitions: int
) -> DataFrame:
    """Repartition by `part`, packing each partition into a few arrays plus one null sentinel."""

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("part")
            partition_ids, starts = np.unique(batch["part"], return_index=True)
            offsets = np.append(starts, len(batch)).astype(np.int32)
            packed_rows = pa.ListArray.from_arrays(offsets, batch["row"])
            yield pa.record_batch({"part": partition_ids, "rows": packed_rows})

    rows = df.select(part.cast("int").alias("part"), F.struct(*columns).alias("row"))
    schema = (
        StructType()
        .add("part", "integer")
        .add("rows", ArrayType(rows.schema["row"].dataType))
    )
    sentinels = df.sparkSession.range(0, n_partitions, 1, 1).selectExpr(
        "int(id) AS part"
    )
    return (
        rows.mapInArrow(pack_rows, schema)
        .unionByName(sentinels, allowMissingColumns=True)
        .repartitionById(n_partitions, "part")
    )


def _compare_in_batches(
    compare: Callable, queries: pa.Table, *states: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(queries), _QUERIES_PER_CALL):
        span = slice(start, start + _QUERIES_PER_CALL)
        yield from compare(
            queries[span].combine_chunks(), *(state[span] for state in states)
        )


def _compare_in_tiles(
    queries: DataFrame,
    targets: DataFrame,
    comparer: Comparer,
    schema: StructType,
    grids: pa.Table,
    locality: Locality,
) -> DataFrame:
    """Pack small blocks into groups and compare each as a grid of query slices by target shards.

    Each query is replicated to every shard of its group and each target to every slice, so a skewed
    block is split into many regular-sized tiles (Okcan and Riedewald, 2011).
    """

    def get_group_id(block: Column) -> Column:
        return F.pmod(locality(block), len(grids))

    def hash_to_bucket(count_col: str, key_col: str) -> Column:
        return F.pmod(F.hash(key_col), F.col(count_col))

    def explode_buckets(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    spark = queries.sparkSession
    query_columns = queries.columns
    target_columns = targets.columns
    queries = _split_by_group(queries, get_group_id)
    targets = targets.withColumn("group", get_group_id(F.col("block")))
    nonempty_grids = F.broadcast(
        spark.createDataFrame(grids).filter(F.col("tiles") > 0)
    )

    def assign_tiles(rows: DataFrame, slice_id: Column, shard_id: Column) -> DataFrame:
        tile_id = (
            F.col("first_tile") + F.col("slice") * F.col("shards") + F.col("shard")
        )
        return (
            rows.join(nonempty_grids, "group")
            .select("*", slice_id.alias("slice"), shard_id.alias("shard"))
            .select(tile_id.alias("tile"), *rows.drop("group").columns)
        )

    def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        compare = comparer(
            tile.select(target_columns).filter(tile["target_id"].is_valid())
        )
        tile_queries = tile.select(query_columns).filter(tile["query_id"].is_valid())
        yield from _compare_in_batches(compare, tile_queries)

    # Give targets an empty list, because Arrow is slow to write long runs of null lists.
    targets = targets.withColumn("blocks", F.array())
    rows = assign_tiles(
        queries, hash_to_bucket("slices", "query_id"), explode_buckets("shards")
    ).unionByName(
        assign_tiles(
            targets, explode_buckets("slices"), hash_to_bucket("shards", "target_id")
        ),
        allowMissingColumns=True,
    )
    # Assign tiles to tasks round-robin, since hash partitioning so few keys would cause skew.
    n_tasks = min(max(pc.sum(grids["tiles"]).as_py(), 1), 8 * parallelism(spark))
    return (
        rows.withColumn("task", (F.col("tile") % n_tasks).cast("int"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "tile")
        .applyInArrow(compare_tile, schema)
    )


def _split_by_group(
    queries: DataFrame, get_group_id: Callable[[Column], Column]
) -> DataFrame:
    """Explode each query into one row per `group` it searches, with only that group's `blocks`."""
    tagged_blocks = F.transform(
        "blocks", lambda b: F.struct(get_group_id(b).alias("g"), b.alias("b"))
    )
    ends_expr = """array_compact(
        transform(tagged, (it, i) -> if(it.g = get(tagged, i + 1).g, NULL, i + 1)))"""
    runs_expr = """transform(ends, (stop, i) -> slice(
        tagged, zeroifnull(get(ends, i - 1)) + 1, stop - zeroifnull(get(ends, i - 1))))"""
    return (
        queries.withColumn("tagged", F.sort_array(tagged_blocks))
        .withColumn("ends", F.expr(ends_expr))
        .withColumn("run", F.explode(F.expr(runs_expr)))
        .withColumns({"group": F.col("run")[0]["g"], "blocks": F.col("run.b")})
        .drop("tagged", "ends", "run")
    )


def _count_groups(n_targets: int, tile_rows: int) -> int:
    """Return the group count at an 80% fill factor, so random variation does not add a shard."""
    return min(math.ceil(1.25 * n_targets / tile_rows), _MAX_BUCKETS)


def _plan_shards(
    targets: DataFrame, locality: Locality, n_targets: int, tile_rows: int
) -> pa.Table:
    """Return each group's number of `shards` and its largest block's target count (`crowd`)."""
    n_groups = _count_groups(n_targets, tile_rows)
    by_group = (
        targets.groupBy("block")
        .count()
        .groupBy(F.pmod(locality(F.col("block")), n_groups))
    )
    groups, *counts = (
        by_group.agg(F.sum("count"), F.max("count")).toArrow().drop_null().columns
    )
    target_counts, max_block_sizes = (
        np.bincount(groups, column, n_groups) for column in counts
    )
    shards = np.ceil(target_counts / tile_rows).astype(int)
    return pa.table(
        {"group": np.arange(n_groups), "shards": shards, "crowd": max_block_sizes}
    )


def _plan_grids(
    queries: DataFrame,
    targets: DataFrame,
    locality: Locality,
    n_queries: int,
    n_targets: int,
    tile_rows: int,
) -> pa.Table:
    """Plan each group's grid: its counts of `slices`, `shards`, `tiles` and `rows`.

    `first_tile` is the group's tile offset and `crowd` is an upper bound on the target count of any
    of its blocks. `in_pieces` indicates whether a query's targets may span several tiles.
    """
    n_groups = _count_groups(n_targets, tile_rows)
    n_fine_groups = n_groups * min(
        math.ceil(n_queries / n_targets), _MAX_BUCKETS // n_groups
    )
    n_buckets = n_fine_groups * min(_BUCKETS_PER_GROUP, _MAX_BUCKETS // n_fine_groups)

    def count_by_bucket(rows: DataFrame, localities: Column) -> tuple[np.ndarray, bool]:
        """Return the row count per bucket and whether any row has multiple locality keys."""
        exploded = rows.select(F.posexplode(localities).alias("nth", "place")).dropna()
        stats = exploded.groupBy(F.pmod("place", n_buckets)).agg(
            F.count("*"), F.max("nth")
        )
        buckets, counts, max_positions = stats.toArrow().columns
        return np.bincount(buckets, counts, n_buckets), bool(
            pc.max(max_positions).as_py()
        )

    query_localities = F.array_distinct(
        F.transform("blocks", lambda block: locality(block))
    )
    query_counts, spans_localities = count_by_bucket(queries, query_localities)
    target_counts, _ = count_by_bucket(targets, F.array(locality(F.col("block"))))
    # Finer groups replicate a target to fewer slices, but fan out queries with multiple localities.
    n_groups = n_groups if spans_localities else n_fine_groups
    query_counts = query_counts.reshape(-1, n_groups)
    target_counts = target_counts.reshape(-1, n_groups)
    queries_per_group = query_counts.sum(axis=0)
    cost = (query_counts * target_counts).sum(axis=0)
    shards = np.ceil(target_counts.sum(axis=0) / tile_rows).astype(int)

    # Give expensive groups more slices, up to a limit, to balance the load across cores.
    ideal_tiles = 2 * parallelism(queries.sparkSession) * cost / max(cost.sum(), 1)
    min_slices = queries_per_group / tile_rows
    slices = np.ceil(
        np.clip(ideal_tiles / np.maximum(shards, 1), min_slices, 16 * min_slices)
    ).astype(int)
    tiles = slices * shards
    grids = {
        "group": np.arange(n_groups),
        "slices": slices,
        "shards": shards,
        "tiles": tiles,
    }
    grids |= {
        "crowd": target_counts.max(axis=0),
        "in_pieces": spans_localities | (shards > 1),
    }
    row_counts = queries_per_group * shards + target_counts.sum(axis=0) * slices
    return pa.table(grids | {"first_tile": tiles.cumsum() - tiles, "rows": row_counts})


def chunk_rows(rows: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Split `rows` into consecutive chunks of `length` (at least 1). Runs inside a task."""
    length = max(length, 1)
    return (rows[start : start + length] for start in range(0, len(rows), length))


def rows_by_block(blocks: ArrowColumn, rows: np.ndarray) -> dict[object, np.ndarray]:
    """Group `rows` by their corresponding block, preserving order. Runs inside a task."""
    table = pa.table({"block": blocks, "row": rows}).drop_null()
    grouped = table.group_by("block", use_threads=False).aggregate([("row", "list")])
    return dict(zip(grouped["block"].to_pylist(), grouped["row_list"].to_numpy()))


def meetings(
    queries: pa.Table, target_rows: dict[object, np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and target row indices of each block that has both. Runs inside a task."""
    blocks = queries["blocks"].combine_chunks()
    query_indices = pc.list_parent_indices(blocks).to_numpy()
    for block, query_rows in rows_by_block(blocks.flatten(), query_indices).items():
        if block in target_rows:
            yield query_rows, target_rows[block]
