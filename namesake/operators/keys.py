"""Surrogate key generation and primary key validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesake.operators.skew import skew_join
from namesake.runtime import pin, pin_if_large


class KeyViolation(ValueError):
    """Raised when a key is null or duplicated."""


def require_distinct_names(names: Sequence[str]) -> None:
    """Raise if any column names are duplicated, ignoring case."""
    lowercase_names = [name.lower() for name in names]
    if duplicates := [
        name for name in names if lowercase_names.count(name.lower()) > 1
    ]:
        raise ValueError(f"These column names clash: {duplicates}.")


def add_read_order_index(
    frame: DataFrame, group_key: Column, split_key: Column, out: str
) -> DataFrame:
    """Add a zero-based row index per `group_key`, ordered by `split_key`, then Spark's read order.

    The rows of a split must be contiguous within one partition, as in a file split or a sorted
    range. Only one count per split is shuffled, not the rows themselves.
    """
    indexed_df = pin(
        frame.withColumns(
            {
                "_series": group_key,
                "_part": split_key,
                out: F.monotonically_increasing_id(),
            }
        )
    )
    splits = indexed_df.groupBy("_series", "_part").agg(
        F.count("*").alias("n"), F.max(out).alias("end")
    )
    running_count = F.sum("n").over(Window.partitionBy("_series").orderBy("_part"))
    offsets = splits.select(
        "_series", "_part", (running_count - 1 - F.col("end")).alias("_shift")
    )
    joined_df = skew_join(indexed_df, pin_if_large(offsets), ["_series", "_part"])
    return joined_df.select(*frame.columns, (F.col(out) + F.col("_shift")).alias(out))


def assign_ids(frame: DataFrame, key: str = "id", start: int = 1) -> DataFrame:
    """Prepend a sequential surrogate key from `start`, ordering rows by all columns.

    Duplicate rows each get their own key. The result does not depend on how the input is ordered or
    partitioned.
    """
    require_distinct_names([key, *frame.columns])
    # Sort by input partition last so a large group of duplicates can span several range partitions.
    sorted_df = frame.withColumn("_origin", F.spark_partition_id()).orderBy(
        *frame.columns, "_origin"
    )
    indexed_df = add_read_order_index(
        sorted_df.drop("_origin"), F.lit(0), F.spark_partition_id(), key
    )
    return indexed_df.select((F.col(key) + start).alias(key), *frame.columns)


def check_primary_key(frame: DataFrame, key: str = "id") -> DataFrame:
    """Return `n_rows`, `n_variants` (distinct rows) and `problem` per null or duplicate key."""
    violation_type = (
        F.when(F.isnull(key), "null_key")
        .when(F.col("n_variants") == 1, "repeated")
        .otherwise("conflict")
    )
    return (
        frame.groupBy(*frame.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(key)
        .agg(F.sum("_copies").alias("n_rows"), F.count("*").alias("n_variants"))
        .filter(F.isnull(key) | (F.col("n_rows") > 1))
        .withColumn("problem", violation_type)
    )


def require_primary_key(frame: DataFrame, key: str = "id") -> int | None:
    """Raise `KeyViolation` unless the key is non-null and unique. Returns the maximum key."""
    is_invalid = F.isnull(key) | (F.col("_copies") > 1)
    n_invalid, example, max_key = (
        frame.groupBy(key)
        .agg(F.count("*").alias("_copies"))
        .agg(F.count_if(is_invalid), F.min(F.when(is_invalid, F.col(key))), F.max(key))
        .first()
    )
    if n_invalid:
        raise KeyViolation(
            f"{n_invalid} values of {key} are null or repeated, such as {example}."
        )
    return max_key
