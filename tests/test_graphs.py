"""Test connected components, duplicate groups and one-to-one matching against brute force."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from namesake.jobs import resolution, sql_parts
from namesake.operators.assignment import assign_one_to_one
from namesake.operators.components import connected_components
from namesake.operators.duplicates import duplicate_groups
from tests.support import agreement, components, configured, rows, run_sql


def greedy_match(pairs: list[tuple]) -> list[tuple]:
    matches = []
    for pair in sorted(pairs, key=lambda pair: (-pair[2], pair[0], pair[1])):
        if all(pair[0] != other[0] and pair[1] != other[1] for other in matches):
            matches.append(pair)
    return matches


@pytest.mark.parametrize("finish_edges", [10**6, 60])
def test_connected_components_handles_chain_star_and_isolated_pairs(
    spark, finish_edges
):
    chain = random.Random(0).sample(range(-200, 200), 400)
    edges = [
        *itertools.pairwise(chain),
        *((1500, leaf) for leaf in range(1000, 1200)),
        *((2**60 + n, 2**60 + n + 1) for n in range(0, 40, 2)),
        (1500, 1500),
        (1000, 1500),
    ]
    with configured(spark, {"spark.namesake.finishEdges": finish_edges}):
        components_df = connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        )
    assert rows(components_df) == rows(components(edges).items())


def test_one_to_one_matches_equal_greedy_matching(spark, awkward_dir):
    ranked = run_sql(
        awkward_dir, f"FROM {sql_parts.rank_candidates(sql_parts.CANDIDATES)}"
    ).fetchall()
    assert rows(resolution.one_to_one_matches(spark, awkward_dir)) == rows(
        greedy_match(ranked)
    )


def test_one_to_one_handles_chain_of_tied_scores(spark):
    chain = [(n // 2, (n + 1) // 2, 0.5) for n in range(160)]
    star = [(record_id, 7, record_id % 5 / 5) for record_id in range(1000, 1080)]
    pairs_df = spark.createDataFrame(
        chain + star, "record_id bigint, master_id bigint, score double"
    )
    with configured(spark, {"spark.namesake.finishEdges": 70}):
        assert rows(assign_one_to_one(pairs_df)) == rows(greedy_match(chain + star))
    assert not rows(assign_one_to_one(pairs_df.limit(0)))


def test_disjoint_chains_are_matched_in_parallel(spark, monkeypatch):
    chains = [
        (s + n // 2, s + (n + 1) // 2, 0.5)
        for s in range(0, 1000, 100)
        for n in range(60)
    ]
    pairs_df = spark.createDataFrame(
        chains, "record_id bigint, master_id bigint, score double"
    )
    monkeypatch.delattr("namesake.operators.assignment._walk_strongest")
    with configured(spark, {"spark.namesake.finishEdges": 70}):
        assert rows(assign_one_to_one(pairs_df)) == rows(greedy_match(chains))


def test_duplicate_groups_in_skewed_block_match_brute_force(spark):
    """A two-letter alphabet makes most pairs similar, which forces both passes and many tiles."""
    rng = random.Random(1)
    values = [
        ("".join(rng.choices("ab", k=16)), rng.choice(["x", "x", None]), "hot")
        for _ in range(150)
    ]
    values += values[:5]
    edges = [
        (a, b)
        for a, b in itertools.combinations_with_replacement(range(len(values)), 2)
        if agreement(values[a], values[b]) >= 0.93
    ]
    expected = components(edges)
    assert 1 < len(set(expected.values())) < 100

    df = spark.createDataFrame(
        [(key, *row) for key, row in enumerate(values)],
        "id bigint, name string, tag string, zip string",
    )
    with configured(spark, {"spark.namesake.tileBytes": 20_000}):
        groups_df = duplicate_groups(df, ["name", "tag", "zip"], F.col("zip"), 0.93)
    assert rows(groups_df.select("id", "group_id")) == rows(expected.items())
