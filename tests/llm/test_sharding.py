from collections import Counter

import pytest
from pyspark.sql import functions as F

from namesake.llm.sharding import (
    assign_shards,
    records_to_move,
    shard_for_key,
    write_shards,
)
from tests.llm.texts import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, records, table
from tests.support import rows


def test_slots_are_contiguous_and_equal_keys_share_a_shard(
    spark, in_small_pieces, work_dir
):
    input_rows = [(n, "text") for n in range(200)] + [(7, "hot")] * 100 + EDGE_CASE_ROWS
    sharded_df = assign_shards(
        table(spark, input_rows).withColumn("Shard", F.lit("stale")), 5
    )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "shard",
        "slot",
    ]
    write_shards(sharded_df, work_dir)
    output_rows = records(spark.read.parquet(work_dir))
    assert Counter((row["doc_id"], row["text"]) for row in output_rows) == Counter(
        input_rows
    )
    for shard in range(5):
        slots = sorted(row["slot"] for row in output_rows if row["shard"] == shard)
        assert slots and slots == list(range(len(slots)))
    assert len({(row["doc_id"], row["shard"]) for row in output_rows}) == len(
        dict(input_rows)
    )


def test_shard_assignment_is_independent_of_partitioning(spark):
    keys = spark.range(300)
    assert rows(assign_shards(keys, 4, "id")) == rows(
        assign_shards(keys.repartition(3), 4, "id")
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    shard = shard_for_key(F.col("id"), {0: 1, 3: 2, 4: 0, 9: 5})
    counts = dict(spark.range(40_000).groupBy(shard).count().collect())
    assert counts == pytest.approx({0: 5000, 3: 10_000, 9: 25_000}, rel=0.05)


def test_resharding_minimizes_data_movement(spark):
    keys = spark.range(20_000)
    scale_out_moves = records(records_to_move(keys, 9, 10, "id"))
    assert {row["to_shard"] for row in scale_out_moves} == {9}
    assert len(scale_out_moves) == pytest.approx(2000, rel=0.1)
    scale_in_moves = records(records_to_move(keys, 3, {0: 1, 2: 1}, "id"))
    assert {row["from_shard"] for row in scale_in_moves} == {1}


def test_accepts_empty_input_but_rejects_zero_shards(spark):
    assert assign_shards(table(spark, []), 3).count() == 0
    with pytest.raises(ValueError):
        shard_for_key(F.col("id"), 0)
