import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from namesake.operators.skew import (
    find_hot_keys,
    aggregate_preceding,
    skew_join,
    rank_within_group,
    top_per_group,
)
from tests.support import configured, get_physical_plan, rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the keys are 0, about a tenth null, the rest unique."""
    key = (
        F.when(F.col("id") % 3 == 0, 0)
        .when(F.col("id") % 7 > 0, F.col("id"))
        .cast("int")
    )
    return spark.range(900, numPartitions=8).withColumns(
        {"key": key, "v": F.hash("id") % 5}
    )


def max_partition_size(df) -> int:
    return max(count for _, count in rows(df.groupBy(F.spark_partition_id()).count()))


def test_small_dataframe_is_not_scanned_for_hot_keys(facts):
    assert (
        find_hot_keys(facts.withColumn("key", F.raise_error(F.lit("scanned"))), ["key"])
        is None
    )


def test_finds_only_hot_keys(facts, as_if_large):
    assert find_hot_keys(facts, ["key"]).count() == 2
    assert find_hot_keys(facts, ["id"]) is None


def test_finds_thousands_of_hot_keys(spark, as_if_large):
    words_df = spark.range(30_000).select((F.col("id") % 3000).alias("word"))
    assert find_hot_keys(words_df, ["word"]).count() == 3000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, facts, as_if_large, how):
    dim_df = spark.range(0, 600, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("w")
    )
    assert rows(skew_join(facts, dim_df, ["key"], how)) == rows(
        facts.join(dim_df, "key", how)
    )


def test_salted_join_spreads_identical_rows_across_partitions(spark, as_if_large):
    skewed_df = spark.range(8000, numPartitions=32).select(
        F.lit(1).cast("bigint").alias("key")
    )
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        assert (
            max_partition_size(
                skew_join(skewed_df, spark.range(5).toDF("key"), ["key"])
            )
            <= 8000 / 3
        )


def test_dimension_table_is_broadcast_only_if_small(spark, facts):
    small_df, large_df = (spark.range(n).toDF("key") for n in (10, 10**9))
    assert "Broadcast" in get_physical_plan(skew_join(facts, small_df, ["key"], "left"))
    assert "Broadcast" not in get_physical_plan(
        skew_join(facts, large_df, ["key"], "left")
    )


def test_aggregate_preceding_matches_plain_window(facts, as_if_large):
    order_by = [F.desc("v"), "id"]
    window = (
        Window.partitionBy("key")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggs = {"total": (F.sum, F.col("v")), "top": (F.max, F.col("id"))}
    expected_df = facts.withColumns(
        {name: fn(col).over(window) for name, (fn, col) in aggs.items()}
    )
    actual_df = aggregate_preceding(facts, ["key"], order_by, **aggs)
    assert rows(actual_df) == rows(expected_df)


def test_ranking_single_large_group_uses_multiple_partitions(spark, as_if_large):
    single_group_df = spark.range(4000, numPartitions=8).withColumn("key", F.lit(1))
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        ranked_df = rank_within_group(single_group_df, ["key"], [F.desc("id")], "rank")
        ranked_rows = rows(ranked_df.select("id", "rank", F.spark_partition_id()))
    assert {(id_, rank) for id_, rank, _ in ranked_rows} == {
        (n, 4000 - n) for n in range(4000)
    }
    assert len({partition_id for *_, partition_id in ranked_rows}) >= 4


def test_top_per_group_prunes_before_the_shuffle(facts):
    plan = get_physical_plan(top_per_group(facts, ["key"], ["id"], 3, "rank"))
    assert "row_number(), 3, Partial" in plan
