"""Skew-aware joins and window functions that stay parallel when the data has hot keys.

Aggregations need no skew handling, because Spark partially aggregates before the shuffle. Joins and
windows send all rows for a key to one task, and adaptive query execution splits neither a window
nor a join with an aggregate. These functions return the same results as the plain join or window.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesake.runtime import HOT_KEY_ROWS, is_small, parallelism, pin, pin_if_large

# An associative aggregate function (`F.sum`, `F.min` or `F.max`) and its input column.
Fold = tuple[Callable[[str], Column], Column]

# Caps the broadcast table of hot keys. Any key past the cap has under a millionth of the rows.
_MAX_HOT_KEYS = 1 << 20
# Keys are counted on a sample. This is the expected count for a key at the hot-key threshold.
_SAMPLES_PER_HOT_KEY = 1000
# The default of `spark.sql.optimizer.windowGroupLimitThreshold`.
_MAX_PRUNED_RANK = 1000


def find_hot_keys(frame: DataFrame, key_columns: Sequence[str]) -> DataFrame | None:
    """Return the hash (`_hot_hash`) and salt factor (`_ways`) of each key too large for one task.

    Return `None` if there are no hot keys. Small DataFrames are skipped without a scan.
    """
    if is_small(frame):
        return None
    spark = frame.sparkSession
    row_threshold = HOT_KEY_ROWS.of(spark)
    sample_threshold = min(row_threshold, _SAMPLES_PER_HOT_KEY)
    salt_factor = F.least(
        F.floor(F.col("n") / sample_threshold) + 1, F.lit(4 * parallelism(spark))
    )
    hot_keys = (
        frame.select(F.xxhash64(*key_columns).alias("_hot_hash"))
        .sample(sample_threshold / row_threshold, seed=0)
        .groupBy("_hot_hash")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > sample_threshold)
        .orderBy(F.desc("n"))
        .select("_hot_hash", salt_factor.alias("_ways"))
        .limit(_MAX_HOT_KEYS)
        .toArrow()
    )
    return spark.createDataFrame(hot_keys) if len(hot_keys) else None


def _with_salt_factor(
    frame: DataFrame, key: Sequence[Column | str], hot_keys: DataFrame
) -> DataFrame:
    """Add the salt factor column `_ways`, which is 1 unless the row has a hot key."""
    hashed = frame.withColumn("_hot_hash", F.xxhash64(*key))
    joined = hashed.join(F.broadcast(hot_keys), "_hot_hash", "left")
    return joined.withColumn("_ways", F.coalesce("_ways", F.lit(1))).drop("_hot_hash")


def skew_join(
    facts: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `facts`, whose keys may be skewed, to a dimension table `dim` with few rows per key.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. A small dimension is broadcast. Otherwise
    the hot keys of `facts` are salted, and only their dimension rows are replicated. Detecting hot
    keys scans `facts`, or `keys_from`, a cheaper DataFrame with a similar key distribution.
    """
    on = list(on)
    if is_small(dim):
        return facts.join(F.broadcast(dim), on, how)
    hot_keys = find_hot_keys(facts if keys_from is None else keys_from, on)
    if hot_keys is None:
        return facts.join(dim, on, how)

    key = [F.col(name).try_cast(facts.schema[name].dataType) for name in on]
    salt_factor = F.col("_ways")
    facts, dim = _with_salt_factor(facts, key, hot_keys), _with_salt_factor(
        dim, key, hot_keys
    )
    # Salt by input partition id: it spreads even identical rows and is stable across task retries.
    salted = facts.withColumn("_salt", F.spark_partition_id() % salt_factor)
    replicated = dim.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_factor - 1))
    )
    return salted.join(replicated.drop("_ways"), [*on, "_salt"], how).drop(
        "_salt", "_ways"
    )


def top_per_group(
    frame: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank: str,
) -> DataFrame:
    """Return the top `k` rows per group, with a 1-based row number in `rank`.

    For `k` up to `_MAX_PRUNED_RANK`, Spark prunes each partition to `k` rows per group before the
    shuffle.
    """
    if k > _MAX_PRUNED_RANK:
        return rank_within_group(pin_if_large(frame), group, order, rank).filter(
            F.col(rank) <= k
        )
    window = Window.partitionBy(*group).orderBy(*order)
    return frame.withColumn(rank, F.row_number().over(window)).filter(F.col(rank) <= k)


def first_per_group(
    frame: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    return top_per_group(frame, group, order, 1, "_place").drop("_place")


def aggregate_preceding(
    frame: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    keys_from: DataFrame | None = None,
    **aggs: Fold,
) -> DataFrame:
    """Add a column per keyword that aggregates the preceding rows in the group (null if none).

    Skewed groups are range-partitioned by `order`. Each range is windowed separately, prefixed with
    a carry-in row holding the aggregate of all earlier ranges. See `skew_join` for `keys_from`.
    """

    def accumulate(
        df: DataFrame, keys: Sequence[str], ordering: Sequence[Column | str]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*ordering)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {name: fn(name).over(preceding) for name, (fn, _) in aggs.items()}
        )

    hot_keys = find_hot_keys(frame if keys_from is None else keys_from, group)
    frame = frame.withColumns({name: value for name, (_, value) in aggs.items()})
    if hot_keys is None:
        return accumulate(frame, group, order)

    if keys_from is not None:
        frame = pin(frame)
    frame = _with_salt_factor(frame, group, hot_keys)
    hot_ranges = pin(
        frame.filter("_ways > 1")
        .repartitionByRange(parallelism(frame.sparkSession), *group, *order)
        .withColumn("_range", F.spark_partition_id())
    )
    range_totals = hot_ranges.groupBy(*group, "_range").agg(
        *(fn(name).alias(name) for name, (fn, _) in aggs.items())
    )
    carry_rows = accumulate(range_totals, group, ["_range"]).withColumn(
        "_carried", F.lit(True)
    )
    combined = (
        frame.filter("_ways = 1")
        .unionByName(hot_ranges, allowMissingColumns=True)
        .unionByName(carry_rows, allowMissingColumns=True)
    )
    return (
        accumulate(
            combined, [*group, "_range"], [F.desc_nulls_last("_carried"), *order]
        )
        .filter(F.isnull("_carried"))
        .drop("_range", "_carried", "_ways")
    )


def rank_within_group(
    frame: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    rank: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group as the column `rank`."""
    counted = aggregate_preceding(
        frame, group, order, keys_from, **{rank: (F.sum, F.lit(1))}
    )
    return counted.withColumn(rank, (F.zeroifnull(rank) + 1).cast("int"))
