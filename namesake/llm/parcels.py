"""Shuffle large numbers of small records as a few compressed blocks.

Shuffling a Spark row costs about 30 bytes and a microsecond, which is excessive overhead for just a
hash and a count. Each task therefore packs its records into one block per bucket (the `parcel`
column), Spark groups the blocks by bucket, and the downstream task unpacks them.
"""

import functools
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from namesake.llm.ragged import find_runs
from namesake.runtime import SizeLimit, parallelism

RECORD_BLOCK_SCHEMA = "bucket int, parcel binary"

# Approximate number of records that one task holds in memory.
BUCKET_RECORDS = SizeLimit("spark.namesake.bucketRecords", 1_000_000)
# Maximum number of blocks those records are split into. More buckets require a multi-hop shuffle.
FAN_OUT = SizeLimit("spark.namesake.parcelFanOut", 4096)

Columns = list[np.ndarray]


def bucket_count(spark: SparkSession, n_records: int) -> int:
    """Return a bucket count that bounds bucket size and uses all cores if there is enough data."""
    min_buckets = n_records / BUCKET_RECORDS.of(spark)
    return math.ceil(
        max(
            min_buckets, min(16 * min_buckets, spark.sparkContext.defaultParallelism), 1
        )
    )


def group_by_bucket(df: DataFrame, n_buckets: int) -> GroupedData:
    """Group by the integer `bucket` column, partitioning buckets round-robin to avoid hash skew."""
    n_partitions = min(n_buckets, 8 * parallelism(df.sparkSession))
    return df.repartitionById(n_partitions, "bucket").groupBy("bucket")


class RecordBlocks:
    """Packs records with one NumPy dtype per column and shuffles them into `n_buckets` buckets."""

    def __init__(self, spark: SparkSession, n_buckets: int, *types: str):
        self.n_buckets = n_buckets
        self.types = [np.dtype(name) for name in ("u4", *types)]
        self.chunk_records = BUCKET_RECORDS.of(spark)
        # Number of adjacent buckets that share a block at each hop, from first to last.
        self.strides = [1]
        while self.strides[0] * FAN_OUT.of(spark) < n_buckets:
            self.strides.insert(0, self.strides[0] * FAN_OUT.of(spark))

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map 64-bit hashes to buckets using their upper 32 bits."""
        return (hashes.view(np.uint64) >> 32) * np.uint64(self.n_buckets) >> 32

    def pack(
        self, buckets: np.ndarray, *columns: np.ndarray, hop: int = 0
    ) -> pa.RecordBatch:
        """Pack records into `RECORD_BLOCK_SCHEMA` rows.

        Record order is preserved within each block so that runs of equal values compress well.
        """
        targets = (buckets // self.strides[hop]).astype(
            np.min_scalar_type(self.n_buckets)
        )
        order = np.argsort(targets, kind="stable")
        starts, lengths = find_runs(targets[order])
        typed_columns = zip((buckets, *columns), self.types, strict=True)
        columns = [
            column.astype(dtype, copy=False)[order] for column, dtype in typed_columns
        ]
        compress = zstandard.ZstdCompressor(level=1).compress
        blocks = [
            compress(b"".join(column[start:end] for column in columns))
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ]
        bucket_ids = targets[order[starts]].astype(np.int32)
        return pa.record_batch(
            {"bucket": bucket_ids, "parcel": pa.array(blocks, pa.binary())}
        )

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the decoded columns of each block, excluding the bucket column."""
        return (columns[1:] for columns in self._opened(batches))

    def unpack_all(self, batches: Iterable[pa.RecordBatch]) -> Columns:
        return concat_parts(
            [[np.zeros(0, dtype) for dtype in self.types[1:]], *self.unpack(batches)]
        )

    def delivered(self, blocks: DataFrame) -> GroupedData:
        """Run any remaining shuffle hops and return the blocks grouped by bucket."""
        for hop in range(1, len(self.strides)):
            # Salt the partition key to spread an early hop's few coarse buckets over all tasks.
            salt_factor = (
                parallelism(blocks.sparkSession)
                * self.strides[hop - 1]
                // self.n_buckets
            )
            shuffled = blocks.repartition(
                "bucket", F.spark_partition_id() % (4 * salt_factor + 1)
            )
            repack = functools.partial(self._repack, hop=hop)
            blocks = shuffled.sortWithinPartitions("bucket").mapInArrow(
                repack, RECORD_BLOCK_SCHEMA
            )
        return group_by_bucket(blocks, self.n_buckets)

    def per_bucket(self, blocks: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Apply `func` to each bucket's batch iterator. It must return one batch of `schema`."""

        def process_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield func(batches)

        return self.delivered(blocks).applyInArrow(process_bucket, schema)

    def _opened(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        decompress = zstandard.ZstdDecompressor().decompress
        byte_offsets = np.cumsum(
            [0, *(dtype.itemsize for dtype in self.types)]
        ).tolist()
        for batch in batches:
            for block in batch["parcel"]:
                data = decompress(block.as_buffer())
                n = len(data) // byte_offsets[-1]
                yield [
                    np.frombuffer(data, dtype, n, n * offset)
                    for dtype, offset in zip(self.types, byte_offsets)
                ]

    def _repack(
        self, batches: Iterator[pa.RecordBatch], hop: int
    ) -> Iterator[pa.RecordBatch]:
        for columns in iter_chunks(self._opened(batches), self.chunk_records):
            yield self.pack(*columns, hop=hop)


def concat_parts(parts: Iterable[Columns]) -> Columns:
    return [np.concatenate(column) for column in zip(*parts)]


def iter_chunks(parts: Iterable[Columns], n_records: int) -> Iterator[Columns]:
    """Concatenate parts into chunks of at least `n_records` records. The last may be smaller."""
    buffer, n_buffered = [], 0
    for part in parts:
        buffer.append(part)
        if (n_buffered := n_buffered + len(part[0])) >= n_records:
            chunk = concat_parts(buffer)
            buffer = []
            n_buffered = 0
            yield chunk
    if buffer:
        yield concat_parts(buffer)


class KeyCounter:
    """Sums counts by 64-bit key. Memory usage scales with the number of distinct keys."""

    def __init__(self):
        self.parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        self.unmerged = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        self.unmerged += len(keys)
        if self.unmerged > max(self.size() // 2, 1 << 19):
            self.totals()

    def size(self) -> int:
        """Return the number of distinct keys as of the last merge."""
        return len(self.parts[0][0])

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge pending counts and return the keys in ascending order with their sums."""
        keys, counts = concat_parts(self.parts)
        self.parts, self.unmerged = [], 0
        order = np.argsort(keys, kind="stable")
        starts, _ = find_runs(keys := keys[order])
        self.parts.append((keys[starts], np.add.reduceat(counts[order], starts)))
        return self.parts[0]


def sum_by_key(
    parts: Iterable[Columns], max_keys: float = math.inf
) -> Iterator[Columns]:
    """Sum (keys, counts) by key, flushing when distinct keys exceed `max_keys` and at the end."""
    counter = KeyCounter()
    for keys, counts in parts:
        counter.add(keys, counts)
        if counter.size() > max_keys:
            yield counter.totals()
            counter = KeyCounter()
    yield counter.totals()
