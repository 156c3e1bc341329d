import math
import string
from collections import Counter

import numpy as np
import pytest

from namesake.llm.block_max import BlockMaxIndex
from namesake.llm.bm25 import Bm25Index
from tests.llm.texts import EDGE_CASE_ROWS, Row, make_prose, table, words
from tests.support import configured, rows

DOCUMENTS = [(n, make_prose(n, 5 + n % 60)) for n in range(250)]
DOCUMENTS += [(1000 - n, make_prose(3, 8)) for n in range(80)] + EDGE_CASE_ROWS
QUERIES = DOCUMENTS[:12] + EDGE_CASE_ROWS + [(50, "unheard-of"), (51, "KA, lo!")]


def brute_force_top_k(documents: list[Row], queries: list[Row], k: int) -> list[tuple]:
    def count_terms(text: str | None) -> Counter:
        return Counter(words(text, string.whitespace + string.punctuation))

    term_freqs = [count_terms(text) for _, text in documents]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    avg_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)

    def score_term(term: str, tf: Counter) -> float:
        idf = math.log(
            1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / avg_length))
        )

    hits = []
    for query_id, text in queries:
        query_terms = count_terms(text).keys()
        scores = [
            round(sum(score_term(term, tf) for term in query_terms & tf.keys()), 6)
            for tf in term_freqs
        ]
        matches = [
            (doc_id, score) for (doc_id, _), score in zip(documents, scores) if score
        ]
        matches.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        hits += [(query_id, rank, *hit) for rank, hit in enumerate(matches[:k], 1)]
    return hits


def test_search_matches_brute_force(spark, either_plan):
    hits = Bm25Index.build(table(spark, DOCUMENTS)).search(
        table(spark, QUERIES, "query_id"), k=7
    )
    assert rows(hits) == rows(brute_force_top_k(DOCUMENTS, QUERIES, 7))


def test_score_thresholds_from_earlier_shard_batches_do_not_drop_hits(spark, work_dir):
    n_files = 2 * spark.sparkContext.defaultParallelism + 1
    table(spark, DOCUMENTS).repartition(n_files).write.parquet(work_dir)
    with configured(spark, {"spark.sql.files.minPartitionNum": 2 * n_files}):
        index = Bm25Index.build(spark.read.parquet(work_dir))
    assert index.shards.count() > spark.sparkContext.defaultParallelism
    hits = index.search(table(spark, QUERIES, "query_id"), k=3)
    assert rows(hits) == rows(brute_force_top_k(DOCUMENTS, QUERIES, 3))


@pytest.mark.parametrize(
    ("documents", "queries"),
    [([], QUERIES), (EDGE_CASE_ROWS[:3], QUERIES), (DOCUMENTS, [])],
)
def test_returns_no_hits_when_documents_or_queries_have_no_terms(
    spark, documents, queries
):
    index = Bm25Index.build(table(spark, documents))
    assert index.search(table(spark, queries, "query_id")).count() == 0


def random_index(seed: int) -> tuple[BlockMaxIndex, np.ndarray]:
    rng = np.random.default_rng(seed)
    density = 1 / np.arange(1, 201)[:, None]
    impacts = rng.integers(1, 4, (200, 3000)) * (rng.random((200, 3000)) < density) / 3
    term_ids, doc_ids = np.nonzero(impacts)
    return (
        BlockMaxIndex(3000, np.bincount(term_ids), doc_ids, impacts[term_ids, doc_ids]),
        impacts,
    )


@pytest.mark.parametrize("k", [1, 10, 5000])
def test_pruning_preserves_exact_top_k_and_tie_order(k):
    index, impacts = random_index(k)
    rng = np.random.default_rng(0)
    for n_terms in (0, 1, 2, 5, 20, 200):
        term_ids = rng.choice(200, n_terms, replace=False)
        weights = rng.integers(1, 4, n_terms).astype(float)
        scores = (weights @ impacts[term_ids]).round(6)
        for min_score in (0.0, np.sort(scores)[-5]):
            expected = np.argsort(-scores, kind="stable")[:k]
            expected = expected[
                (scores[expected] > 0) & (scores[expected] >= min_score)
            ]
            assert (
                index.top(term_ids, weights, k, min_score)[0].tolist()
                == expected.tolist()
            )


def test_skips_posting_lists_of_common_terms(monkeypatch):
    index, _ = random_index(0)
    terms_read, original_read = [], index._read
    monkeypatch.setattr(
        index, "_read", lambda *args: terms_read.extend(args[0]) or original_read(*args)
    )
    index.top(np.array([0, 1, 2, 150, 160]), np.array([0.1, 0.5, 1.0, 5.0, 5.0]), 5)
    assert sorted(terms_read) == [150, 160]
