"""Test duplicate detection on long attributes, which use a separate agreement code path."""

from pyspark.sql import functions as F

from namesake.jobs import upkeep
from namesake.operators.agreement import with_agreement
from tests.support import configured, get_physical_plan, rows, write_tables


def test_agreement_filter_does_not_recompute_edit_distances(spark):
    values = [("acme", "acne"), ("ab" * 100, "ba" * 100)]
    pairs_df = spark.createDataFrame(values, "a string, b string").selectExpr(
        "struct(a AS name) AS metadata", "struct(b AS name) AS master_metadata"
    )
    similar_df = (
        with_agreement(pairs_df).filter(F.col("agreement") >= 0.85).select("agreement")
    )
    assert get_physical_plan(similar_df).count("levenshtein(") == 1
    assert rows(similar_df) == rows([(0.99,)])


def test_masters_with_long_descriptions_are_grouped(spark, tmp_path):
    # These firms are synthetic test data.
    contact = ("12 Main Street", "Springfield", "02134", "555 0100")
    description = "anvils and rope; " * 12
    masters = [
        (1, "Acme Corporation", *contact, description),
        (2, "Acme Corporatoin", *contact, description + "soap"),
        (3, "Blue River Wines", "45 Vine Avenue", "Napa", "02134", "555 0199", "wine"),
    ]
    data_dir = write_tables(tmp_path, {"master_records": masters})
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        groups_df = upkeep.master_duplicate_groups(spark, data_dir)
    assert rows(groups_df) == rows([(1, 1, 2, 1), (2, 1, 2, 1), (3, 3, 1, 3)])
