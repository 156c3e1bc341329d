"""Helpers for document DataFrames, shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namesake.runtime import SizeLimit, repartition_if_small

# Maximum row count for broadcasting a table of ids or hashes. Larger tables are shuffled.
BROADCAST_ROWS = SizeLimit("spark.namesake.broadcastRows", 1_000_000)

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_SIZE = "4m"


def select_id_and_text(documents: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Select the id and text columns, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        F.col(id_col).cast("long").alias(id_col), text.alias("text")
    )


def ensure_parallelism(documents: DataFrame) -> DataFrame:
    """Prepare documents for parallel processing in Arrow batches of bounded size.

    Small tables stored in too few files are repartitioned. Others are returned unchanged.
    """
    limit_arrow_batch_size(documents.sparkSession)
    repartitioned = repartition_if_small(documents)
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    return (
        documents
        if repartitioned is documents or 2 * len(documents.inputFiles()) > parallelism
        else repartitioned
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's maximum Arrow batch size, unless it is already configured.

    Each batch has several off-heap copies, plus another in the Python worker. At Spark's default
    of 64 MB, text batches consume much of an executor's memory overhead.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_SIZE)


def row_key() -> Column:
    """Return a non-null key that distinguishes documents even when ids are null or duplicated."""
    doc_id = F.col("doc_id").cast("long")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.xxhash64(doc_id, text)
    return F.struct(F.coalesce(doc_id, F.lit(0)).alias("id"), digest.alias("hash"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized DataFrame of narrow rows and add a broadcast hint if it is small."""
    is_small = df.count() <= BROADCAST_ROWS.of(df.sparkSession)
    return F.broadcast(df) if is_small else df


def filter_by_row_keys(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents by a `left_semi` or `left_anti` join to materialized `keys` on `row_key`."""
    key_col = unused_name(documents.columns, "row_key")
    join_keys = broadcast_if_small(keys.select(F.col("row_key").alias(key_col)))
    return documents.join(join_keys, row_key() == F.col(key_col), how)


def unused_name(existing_names: Sequence[str], name: str) -> str:
    lowercase_names = {column.lower() for column in existing_names}
    while name in lowercase_names:
        name += "_"
    return name


def pack_other_columns(df: DataFrame, excluded_cols: Sequence[str]) -> Column:
    """Pack all but `excluded_cols` into a struct to avoid name collisions with temporary columns."""
    passthrough_cols = [
        name for name in df.columns if name.lower() not in excluded_cols
    ]
    return F.struct(
        *(F.col("`" + name.replace("`", "``") + "`") for name in passthrough_cols)
    )


def is_held_out(n_folds: int) -> Column:
    """Flag one in `n_folds` ids as held out, by CRC-32 of the id string. Null ids are held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )
