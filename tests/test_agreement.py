import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from namesake import AgreementJudge
from namesake.functions.distances import bit_parallel_distance
from namesake.operators.agreement import with_agreement
from namesake.operators.edit_bounds import agreement_upper_bound, sketch_texts
from tests.support import agreement, levenshtein, rows

TEXTS = st.text("abcé🍇0", max_size=90)


@settings(deadline=None)
@given(TEXTS, TEXTS)
def test_bit_parallel_distance_matches_levenshtein(left, right):
    assert bit_parallel_distance(left, right) == levenshtein(left, right)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(TEXTS, TEXTS, TEXTS), min_size=1, max_size=4))
def test_upper_bound_is_never_below_agreement(fields):
    left = [shared + extra for shared, extra, _ in fields]
    right = [extra[:3] + shared for shared, _, extra in fields]
    sketches = (np.ascontiguousarray(sketch_texts(side).T) for side in (left, right))
    assert agreement_upper_bound(*sketches) >= agreement(left, right) - 1e-6


def test_upper_bound_rules_out_unrelated_companies():
    left = sketch_texts(["acme corporation", "12 main street", "springfield", "02134"])
    right = sketch_texts(["blue river wines", "45 vine avenue", "springfield", "02134"])
    assert agreement_upper_bound(left.T, right.T) < 0.85


def test_agreement_matches_reference_in_both_directions(spark):
    long_text = "anvils, rope and café tables; " * 12
    records = [
        (" Acme ", "x", None),
        ("acme", "", "y"),
        ("\tacme", "  ", long_text),
        ("Café 🍇", "n/a", long_text.replace("rope", "soap") + "!"),
        (None, None, None),
    ]
    pairs = [(a, b) for a in records for b in records]
    struct_ddl = "struct<a: string, b: string, c: string>"
    df = spark.createDataFrame(
        pairs, f"metadata {struct_ddl}, master_metadata {struct_ddl}"
    )
    scored_pairs = rows(with_agreement(df).select(*df.columns, "agreement"))
    assert len(scored_pairs) == len(pairs)
    for left, right, score in scored_pairs:
        assert score == pytest.approx(agreement(left, right), abs=5e-7)


def test_agreement_rounds_half_up(spark):
    left = ("a" * 32, "b" * 10, "c", "d")
    right = ("a" * 31, "b" * 9, "c", "d")
    df = spark.createDataFrame([(left, right)], ["metadata", "master_metadata"])
    assert with_agreement(df).first().agreement == 0.967188


@pytest.mark.parametrize("as_map", [False, True], ids=["struct", "map"])
@pytest.mark.parametrize(
    ("column", "renamed", "confidence"),
    [("NAME", None, 1.0), ("Firma", {"name": "firma"}, 1.0), ("Firma", None, 0.5)],
)
def test_columns_are_matched_only_by_name_or_mapping(
    spark, as_map, column, renamed, confidence
):
    value = F.lit("Acme")
    metadata = (
        F.create_map(F.lit(column), value) if as_map else F.struct(value.alias(column))
    )
    pair_df = spark.range(1).select(
        metadata.alias("metadata"),
        F.struct(value.alias("name"), F.lit(7).alias("size")).alias("master_metadata"),
        value.alias("content"),
        F.lit("Acme | 7").alias("master_content"),
    )
    assert AgreementJudge(renamed).rate(pair_df).first().confidence_score == confidence
