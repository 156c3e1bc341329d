import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from namesake.llm import quality
from namesake.llm.classifiers import sample_labelled_examples
from namesake.llm.quality import drop_low_quality, fit_quality, quality_scores
from namesake.llm.ragged import parent_indices
from namesake.llm.toxicity import drop_toxic, fit_toxicity, toxicity_scores
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    apply_random_edits,
    labels,
    make_prose,
    records,
    table,
)
from tests.support import rows

# The insults and corrupted texts are synthetic test data.
INSULTS = ("grobnak", "grobnaks", "snivelwort", "Dribbet!")


def make_junk_text(seed: int) -> str:
    tokens = make_prose(seed, 60).split()
    variants = (
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(sorted(tokens[:4] * 15)),
    )
    return variants[seed // 4 % 3]


def make_toxic_text(seed: int) -> str:
    insults = " ".join(random.Random(seed).sample(INSULTS, 2))
    return f"{make_prose(seed, 150)} {insults} {make_prose(-seed, 50)}"


# Every fourth document is junk or toxic. The first 300 are labelled and the rest are held out.
QUALITY_ROWS = [
    (n, make_prose(n, 60) if n % 4 else make_junk_text(n)) for n in range(400)
]
TOXICITY_ROWS = [
    (n, make_prose(n, 200) if n % 4 else make_toxic_text(n)) for n in range(400)
]


@pytest.fixture(scope="module")
def quality_model(spark):
    return fit_quality(
        table(spark, QUALITY_ROWS),
        labels(spark, [(n, min(n % 4, 1)) for n in range(300)]),
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    labels_df = labels(spark, [(n, int(n % 4 == 0)) for n in range(300)])
    return fit_toxicity(table(spark, TOXICITY_ROWS + EDGE_CASE_ROWS), labels_df)


def test_sampling_respects_limit_and_skips_invalid_labels_and_duplicates(spark):
    near_duplicates = [
        (500 + n, apply_random_edits(make_prose(500, 400), n, n % 2)) for n in range(40)
    ]
    label_rows = [
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (777, 1),
        (9001, 0),
        (9008, 0),
    ]
    label_rows += [(doc_id, 1) for doc_id, _ in near_duplicates]
    documents = table(spark, QUALITY_ROWS + near_duplicates + EDGE_CASE_ROWS)
    actual = sample_labelled_examples(documents, labels(spark, label_rows), 100).select(
        "doc_id", "label"
    )
    assert rows(actual) == rows([(1, 1), (500, 1), (9001, 0), (9008, 0)])
    positive_labels = labels(spark, [(n, 1) for n in range(1, 400, 4)])
    assert sample_labelled_examples(documents, positive_labels, 9).count() == 9


def test_drops_low_quality_held_out_documents(spark, quality_model):
    duplicates = [(None, make_prose(9006, 6000))] * 2
    filtered_df = drop_low_quality(
        table(spark, QUALITY_ROWS[300:] + EDGE_CASE_ROWS[:3] + duplicates),
        quality_model,
    )
    expected = [row for row in QUALITY_ROWS[300:] if row[0] % 4] + duplicates
    assert rows(filtered_df) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_quality_score_matches_weighted_knn_vote(spark, quality_model):
    documents = [
        (n, f"{make_prose(n, 25 * n)} {make_junk_text(n)}") for n in range(40)
    ] + EDGE_CASE_ROWS
    [counts] = quality._iter_term_count_blocks(
        pa.array([text for _, text in documents])
    )

    def compute_knn_score(term_counts: np.ndarray) -> float:
        if not term_counts.any():
            return 0.0
        embedding = np.sqrt(term_counts) @ quality_model.projection
        cosines = quality_model.examples @ embedding / np.linalg.norm(embedding)
        nearest = np.argsort(cosines)[-quality_model.k :]
        return round(
            np.average(quality_model.labels[nearest], weights=cosines[nearest].clip(0)),
            6,
        )

    expected = [
        (doc_id, float(compute_knn_score(term_counts)))
        for (doc_id, _), term_counts in zip(documents, counts)
    ]
    assert any(0 < score < 1 for _, score in expected)
    assert rows(quality_scores(table(spark, documents), quality_model)) == rows(
        expected
    )


def test_knn_vote_includes_all_tied_neighbours():
    model = quality.QualityModel(
        np.ones((1024, 1)), np.ones((4, 1)), np.array([0, 0, 0, 1]), k=1
    )
    assert model.scores(pa.array(["any text"])).to_pylist() == [0.25]


def test_drops_toxic_held_out_documents(spark, toxicity_model):
    hard_positives = [
        (600, f"{make_prose(9006, 6000)} SNIVELWORT"),
        (601, f"{make_prose(1, 50)} grobnakish"),
    ]
    filtered_df = drop_toxic(
        table(spark, TOXICITY_ROWS[300:] + EDGE_CASE_ROWS + hard_positives),
        toxicity_model,
    )
    expected = [row for row in TOXICITY_ROWS[300:] if row[0] % 4] + EDGE_CASE_ROWS
    assert rows(filtered_df) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_learns_every_toxic_term_from_labels(spark):
    # Each synthetic insult appears in eight toxic examples and no clean ones.
    rng = random.Random(0)
    insults = ["".join(rng.choices("bcdfghjpqwxy", k=9)) for _ in range(1200)]
    shuffled = [word for _ in range(8) for word in rng.sample(insults, len(insults))]
    toxic_texts = [
        " ".join(shuffled[start : start + 20]) for start in range(0, len(shuffled), 20)
    ]
    texts = toxic_texts + [make_prose(n, 20) for n in range(4 * len(toxic_texts))]
    labels_df = labels(
        spark, [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    )
    model = fit_toxicity(table(spark, enumerate(texts)), labels_df)
    scored = records(toxicity_scores(table(spark, enumerate(insults)), model))
    assert sum(bool(row["evidence"]) and row["score"] > 0.5 for row in scored) == len(
        insults
    )


def test_toxicity_evidence_matches_exact_nearest_neighbours(spark, toxicity_model):
    term_indices, weights, sizes = toxicity_model.cues.unit_vectors(
        pa.array(dict(TOXICITY_ROWS).values())
    )
    vectors = np.zeros((len(TOXICITY_ROWS), len(toxicity_model.cues.terms)))
    vectors[parent_indices(sizes), term_indices] = weights
    ids = toxicity_model.example_ids
    for row in records(
        toxicity_scores(table(spark, TOXICITY_ROWS[300:]), toxicity_model)
    ):
        cosines = (vectors[ids] @ vectors[row["doc_id"]]).round(6)
        nearest = [
            (ids[i], cosines[i]) for i in np.argsort(-cosines, kind="stable")[:10]
        ]
        actual = [(hit["example_id"], hit["cosine"]) for hit in row["evidence"]]
        assert actual == [hit for hit in nearest if hit[1] > 0]
        assert row["score"] == pytest.approx(float(row["doc_id"] % 4 == 0), abs=0.05)


@pytest.mark.parametrize("documents", [[], QUALITY_ROWS[:8]])
def test_returns_default_scores_without_training_examples(spark, documents):
    documents_df = table(spark, documents)
    labels_df = labels(spark, [])
    scored = quality_scores(documents_df, fit_quality(documents_df, labels_df))
    assert rows(scored) == rows((n, 0.5) for n, _ in documents)
    scored = toxicity_scores(documents_df, fit_toxicity(documents_df, labels_df))
    assert rows(scored) == rows((n, 0.0, []) for n, _ in documents)
