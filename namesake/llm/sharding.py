"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998), using only SQL functions.

Each record's key is hashed to one score per shard, and the record goes to the shard with the lowest
score. Scores are independent across shards, so adding a shard or increasing its weight only moves
records into that shard, and removing a shard only moves the records it held.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesake.llm.corpus import pack_other_columns
from namesake.operators.keys import add_read_order_index

# Either a count of equally weighted shards, numbered from 0, or a mapping of shard id to weight.
Shards = int | Mapping[int, float]


def shard_for_key(key: Column, shards: Shards, seed: int = 0) -> Column:
    """Return the shard id for each key. Shards receive records in proportion to their weights.

    The shard with the lowest score `-ln(u) / weight` is selected, where `u` is a hash between 0 and
    1 (Schindelhauer and Schomaker, 2005). Null is treated like any other key, and ties go to the
    lowest shard id.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    shard_ids = sorted(shard_id for shard_id, weight in weights.items() if weight > 0)
    if not shard_ids or min(weights.values()) < 0:
        raise ValueError(
            "Shard weights must not be negative, and one must be positive."
        )

    def score_shard(shard_id: Column, weight: Column) -> Column:
        top_bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed), shard_id), 12)
        return -F.log((top_bits + 0.5) / 2**52) / weight

    scores = F.zip_with(
        F.lit(shard_ids), F.lit([float(weights[n]) for n in shard_ids]), score_shard
    )
    min_position = F.transform(
        F.array(scores), lambda arr: F.array_position(arr, F.array_min(arr))
    )[0]
    return F.element_at(F.lit(shard_ids), min_position.cast("int"))


def assign_shards(
    records: DataFrame, shards: Shards, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add `shard` and `slot`, the 0-based position in a deterministic shuffle of that shard.

    All rows are preserved regardless of their other columns. Rows with equal or null keys share a
    shard and get consecutive slots. Existing `shard` and `slot` columns are replaced. Slots are
    computed from a range-partitioned sort and per-partition counts, so neither a shard nor a hot key
    has to fit in one task.
    """
    sharded = records.select(
        pack_other_columns(records, ("shard", "slot")).alias("record"),
        shard_for_key(F.col(key), shards, seed).alias("shard"),
        F.xxhash64(F.lit(seed), key).alias("draw"),
        F.col(key).alias("key"),
        F.spark_partition_id().alias("origin"),
    )
    ordered = sharded.orderBy("shard", "draw", "key", "origin").select(
        "record", "shard"
    )
    indexed = add_read_order_index(
        ordered, F.col("shard"), F.spark_partition_id(), "slot"
    )
    return indexed.select("record.*", "shard", "slot")


def records_to_move(
    records: DataFrame,
    before: Shards,
    after: Shards,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return the records whose shard changes, adding `from_shard` and `to_shard` without a shuffle."""
    assignments = records.withColumns(
        {
            "from_shard": shard_for_key(F.col(key), before, seed),
            "to_shard": shard_for_key(F.col(key), after, seed),
        }
    )
    return assignments.filter(F.col("from_shard") != F.col("to_shard"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by `shard`."""
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
