import pytest

from namesake.functions.text import fingerprint
from namesake.operators.documents import prepare_records, serialize_records
from namesake.operators.keys import KeyViolation, assign_ids, require_primary_key
from tests.support import configured, rows


def test_ids_are_contiguous_and_independent_of_partitioning(spark, as_if_large):
    values = [("copy",)] * 300 + [(None,)] * 5 + [(f"firm {n:03}",) for n in range(100)]
    expected = rows(enumerate([None] * 5 + sorted(v for (v,) in values if v), 10))
    df = spark.createDataFrame(values, "name string")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        for partitioned_df in (df.coalesce(1), df.repartition(5)):
            assert rows(assign_ids(partitioned_df, start=10)) == expected


@pytest.mark.parametrize("keys", [[1, 2, 2], [1, None]])
def test_duplicate_or_null_primary_key_is_rejected(spark, keys):
    with pytest.raises(KeyViolation):
        require_primary_key(
            spark.createDataFrame([(key,) for key in keys], "id bigint")
        )


def test_generated_columns_never_overwrite_input_columns(spark):
    df = spark.createDataFrame([("a", "b")], "ID string, Content string")
    for transform in (assign_ids, serialize_records, prepare_records):
        with pytest.raises(ValueError, match="clash"):
            transform(df)


def test_content_skips_nulls_and_keeps_empty_values(spark):
    values = [(" a", None, 1), ("", "b", None), (None, None, None)]
    df = spark.createDataFrame(values, "x string, y string, z int")
    assert rows(serialize_records(df).select("content")) == rows(
        [(" a | 1",), (" | b",), ("",)]
    )


def test_fingerprints_are_sensitive_to_value_position(spark):
    values = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a", "null"),
        ('a","y":"', None),
    ]
    fingerprints_df = spark.createDataFrame(values, "x string, y string").select(
        fingerprint("x", "y")
    )
    assert len(rows(fingerprints_df)) == len(values)
