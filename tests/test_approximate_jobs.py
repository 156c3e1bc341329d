"""Tests that approximate jobs stay within error bounds and score the returned matches exactly."""

import bisect
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from namesake.jobs import (
    indexing,
    reports,
    reports_sql,
    resolution,
    resolution_sql,
    sql_parts,
    upkeep,
    upkeep_sql,
)
from namesake.sources.deliveries import LINE_KEY
from tests.support import rows, run_sql


def compare_with_exact(
    result, data_dir: str, query: str, join_keys: list[str]
) -> pd.DataFrame:
    """Return the exact rows, flagging those in `result` as `found`. Matched rows must be equal."""
    exact = run_sql(data_dir, query)
    assert result.columns == exact.columns
    key_indices = [result.columns.index(name) for name in join_keys]
    actual_by_key = {tuple(row[i] for i in key_indices): row for row in rows(result)}
    expected = list(rows(exact.fetchall()))
    matches = [
        actual_by_key.get(tuple(row[i] for i in key_indices)) for row in expected
    ]
    assert all(match in (None, row) for match, row in zip(matches, expected))
    found = [match is not None for match in matches]
    return pd.DataFrame(expected, columns=result.columns).assign(found=found)


def compare_hits_with_exact(hits, data_dir: str, query: str) -> pd.DataFrame:
    """Run `compare_with_exact` without `hit_rank`, as ranks shift when a better hit is missed."""
    hits_pdf = hits.toPandas()
    ordered = hits_pdf.sort_values(
        ["similarity_score", "master_id"], ascending=[False, True]
    )
    assert (ordered["hit_rank"] == ordered.groupby("record_id").cumcount() + 1).all()
    unranked_sql = f"SELECT * EXCLUDE (hit_rank) FROM ({query})"
    comparison = compare_with_exact(
        hits.drop("hit_rank"), data_dir, unranked_sql, ["record_id", "master_id"]
    )
    assert set(comparison["record_id"]) == set(ordered["record_id"])
    return comparison


def filter_high_similarity(comparison: pd.DataFrame) -> pd.DataFrame:
    return comparison[comparison["similarity_score"] >= 0.8]


@pytest.mark.parametrize(
    ("job", "exact", "on", "least"),
    [
        (
            resolution.resolve_listwise_approx,
            "RESOLVE_LISTWISE",
            ["record_id", "matched_id"],
            0.85,
        ),
        (
            resolution.resolve_by_vectors,
            "EXACT_VECTOR_MATCHES",
            ["record_id", "matched_id"],
            0.9,
        ),
        (
            resolution.ingest_index_resolve,
            "EXACT_PIPELINE_MATCHES",
            [*LINE_KEY, "source"],
            0.85,
        ),
    ],
)
def test_approximate_resolution_meets_minimum_recall(
    spark, medium_dir, job, exact, on, least
):
    comparison = compare_with_exact(
        job(spark, medium_dir), medium_dir, getattr(resolution_sql, exact), on
    )
    assert comparison["found"].mean() >= least
    assert filter_high_similarity(comparison)["found"].mean() >= 0.95
    assert comparison[comparison["similarity_score"].isna()]["found"].all()


def test_near_duplicates_have_no_false_positives_and_high_recall(spark, awkward_dir):
    actual = rows(upkeep.master_near_duplicates(spark, awkward_dir))
    expected = rows(run_sql(awkward_dir, upkeep_sql.ALL_NEAR_DUPLICATES).fetchall())
    assert actual <= expected and actual.total() >= 0.95 * expected.total()
    assert all(score < 1 for *_, score in expected - actual)


def test_index_cells_are_converged_populated_and_partitioned(
    spark, medium_dir, work_dir
):
    cells = (
        indexing.index_cells(spark, medium_dir, work_dir).toPandas().sort_values("id")
    )
    valid_vectors = sorted(
        run_sql(medium_dir, sql_parts.dense_vectors("master_vectors", "id")).fetchall()
    )
    assert cells["id"].tolist() == [key for key, _ in valid_vectors]

    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for _, vector in valid_vectors]
    )
    cell_ids, assignments = np.unique(cells["cell"], return_inverse=True)
    centroids = np.array(
        [
            unit_vectors[assignments == cell].mean(axis=0)
            for cell in range(len(cell_ids))
        ]
    )
    similarities = (
        unit_vectors @ (centroids / np.linalg.norm(centroids, axis=1, keepdims=True)).T
    )
    assigned_similarities = similarities[np.arange(len(unit_vectors)), assignments]
    k = math.ceil(math.sqrt(len(unit_vectors)))

    assert cells["centre_similarity"].to_numpy() == pytest.approx(
        assigned_similarities, abs=1e-7
    )
    assert (similarities.max(axis=1) <= assigned_similarities + 1e-4).mean() >= 0.97
    assert 0 <= cell_ids.min() and cell_ids.max() < k and len(cell_ids) >= 0.8 * k
    assert len(list(Path(work_dir).glob("cells/data/*/cell=*"))) == len(cell_ids)


def test_profile_is_exact_except_for_distinct_counts(spark, awkward_dir, empty_dir):
    exact = run_sql(awkward_dir, reports_sql.EXACT_ATTRIBUTE_PROFILE).fetchall()
    profile = rows(reports.profile_attributes(spark, awkward_dir))
    for actual, expected in zip(sorted(profile), sorted(exact), strict=True):
        assert actual[:-1] == expected[:-1]
        assert actual[-1] == pytest.approx(expected[-1], rel=0.05, abs=2)
    empty_profile = rows(
        reports.profile_attributes(spark, empty_dir).drop("side", "attribute")
    )
    assert empty_profile == rows([(0, 0, 0, None, 0)] * 12)


def test_score_quantile_rank_error_is_within_one_percent(spark, medium_dir):
    ranked_sql = sql_parts.rank_candidates(sql_parts.CANDIDATES)
    query = (
        f"SELECT hit_rank, list(score ORDER BY score) FROM {ranked_sql} GROUP BY ALL"
    )
    scores_by_rank = dict(run_sql(medium_dir, query).fetchall())
    for hit_rank, n_pairs, *estimates in rows(
        reports.score_quantiles(spark, medium_dir)
    ):
        scores = scores_by_rank.pop(hit_rank)
        assert n_pairs == len(scores)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = scores.index(estimate) + 1
            max_rank = bisect.bisect_right(scores, estimate)
            tolerance = 0.01 * n_pairs + 1
            assert min_rank - tolerance <= quantile * n_pairs <= max_rank + tolerance
    assert not scores_by_rank
