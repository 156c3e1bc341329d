"""Spark runtime helpers: configurable size limits and materialization to shared scratch storage."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesake.sources import files


class SizeLimit(NamedTuple):
    """A threshold that affects physical plans but never results. Override it in the Spark conf."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Keys with more rows than this are treated as skewed and split across multiple tasks.
HOT_KEY_ROWS = SizeLimit("spark.namesake.hotKeyRows", 100_000)
# Maximum bytes per side that a similarity join may hold in one task or broadcast.
TILE_BYTES = SizeLimit("spark.namesake.tileBytes", 128 << 20)
# If tiling would replicate more bytes than this, a similarity join shares the rows instead.
COPY_BYTES = SizeLimit("spark.namesake.copyBytes", 256 << 20)
# An iterative graph job finishes in a single task once its edge count drops to this threshold.
FINISH_EDGES = SizeLimit("spark.namesake.finishEdges", 500_000)
# Approximate micro-batch size for a stream's backlog. Progress is checkpointed after each batch.
BATCH_BYTES = SizeLimit("spark.namesake.batchBytes", 256 << 30)

# Parquet data below this size is often one row group, which Spark reads in a single task.
_ROW_GROUP_BYTES = 128 << 20
_LEAST_TASK_BYTES = 8 << 10
# Without this, Spark keeps a query's shuffle files until garbage collection runs on the driver.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimated_bytes(frame: DataFrame) -> int:
    """Return Catalyst's size estimate for `frame` without triggering a job."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(frame: DataFrame) -> bool:
    """Whether `frame` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimated_bytes(frame) <= frame.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_if_small(frame: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small DataFrame across cores to parallelize expensive per-row work.

    Large and streaming DataFrames are returned unchanged.
    """
    if frame.isStreaming or (size_bytes := estimated_bytes(frame)) > _ROW_GROUP_BYTES:
        return frame
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(
        min(n_cores, 1 + size_bytes // _LEAST_TASK_BYTES), *partition_cols
    )


def new_folder(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder named by `spark.checkpoint.dir`."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        base_dir = "file://" + _local_folder().name
    return f"{base_dir.rstrip('/')}/namesake-{label}-{uuid.uuid4().hex}"


@functools.cache
def _local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="namesake-", ignore_cleanup_errors=True)


def scratch_folder(spark: SparkSession) -> str:
    """Return a `new_folder` path, registered for cleanup with the active `scratch_scope` if any."""
    folder = new_folder(spark, "scratch")
    if (scope := _scoped_folders.get()) is not None:
        scope.append(folder)
    return folder


def pin(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `frame` as Parquet in the shared scratch directory and read it back.

    The result survives executor loss and has no lineage. Unlike `DataFrame.checkpoint`, it also
    has accurate size statistics for join planning and supports column pruning. Upstream shuffle
    files are cleaned up immediately.
    """
    return _materialize_parquet(frame, scratch_folder(frame.sparkSession), partition_by)


def pin_with_cleanup(spark: SparkSession, work: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `work`, then delete any intermediate data it materialized."""
    folder = scratch_folder(spark)
    with scratch_scope(spark):
        return _materialize_parquet(work(), folder)


def _materialize_parquet(
    frame: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    spark = frame.sparkSession
    with _shuffle_cleanup(spark):
        frame.write.parquet(folder, partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable per-query shuffle file cleanup, unless the session sets it explicitly."""
    if spark.conf.get(_FREE_SHUFFLES, None) is not None:
        yield
        return
    spark.conf.set(_FREE_SHUFFLES, True)
    try:
        yield
    finally:
        spark.conf.unset(_FREE_SHUFFLES)


def pin_if_large(frame: DataFrame) -> DataFrame:
    """Materialize `frame` unless it is known to be small enough that recomputing is cheaper."""
    return frame if is_small(frame) else pin(frame)


def pin_in_parts(
    frame: DataFrame, key: str, n_buckets: int, n_partitions: int | None = None
) -> Iterator[DataFrame]:
    """Split `frame` by a hash of `key` into `n_buckets` independently readable DataFrames.

    If `frame` is already hash-partitioned by `key` into `n_partitions`, whole partitions are
    assigned to buckets to avoid a shuffle.
    """
    if n_buckets <= 1:
        return iter([frame] * n_buckets)
    if n_partitions:
        partition_id = F.pmod(F.hash(key), n_partitions)
        bucketed = frame.withColumn(
            "_part", F.floor(partition_id / (n_partitions / n_buckets))
        )
    else:
        bucketed = frame.withColumn("_part", F.pmod(F.xxhash64(key), n_buckets))
        bucketed = bucketed.hint("rebalance", "_part")
    materialized = pin(bucketed, partition_by="_part")
    return (
        materialized.filter(F.col("_part") == i).drop("_part") for i in range(n_buckets)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories that `pin` wrote inside this block.

    Use it around work whose results are persisted to tables.
    """
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            fs, hadoop_path = files.resolve_filesystem(spark, folder)
            fs.delete(hadoop_path, True)
