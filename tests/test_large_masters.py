"""Test driver memory use when finding duplicates in a large table."""

from pyspark.sql import functions as F

from namesake.operators.duplicates import duplicate_groups
from tests.support import rows


def test_large_table_sketches_are_not_collected_to_driver(spark, monkeypatch):
    # Synthetic names: rows 0 and 1 differ by one character, and all others are unrelated.
    firms_df = spark.range(120_000).selectExpr(
        "id",
        "concat(md5(string(greatest(id, 1))), id) AS name",
        "string(id div 2) AS code",
    )
    collected_bytes = [0]
    original_to_arrow = type(firms_df).toArrow

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        collected_bytes.append(table.nbytes)
        return table

    monkeypatch.setattr(type(firms_df), "toArrow", spy_to_arrow)
    groups_df = duplicate_groups(firms_df, ["name", "code"], F.col("code"), 0.85)
    assert rows(groups_df.filter("group_size > 1")) == rows(
        [(0, 0, 2, 0), (1, 0, 2, 0)]
    )
    assert max(collected_bytes) < 1 << 20
