import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from namesake.llm import word_classes
from namesake.llm.language_model import ClassBigramModel
from tests.llm.texts import EDGE_CASE_ROWS, records, table, words

PARTS_OF_SPEECH = ["the a this", "cat dog bird fish horse", "sees hears likes bites"]


def make_sentences(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(part.split()) for _ in range(6) for part in PARTS_OF_SPEECH
    )


GRAMMATICAL = [(n, make_sentences(n)) for n in range(150)]


def test_scores_match_count_based_reference(spark, either_plan):
    training = GRAMMATICAL + EDGE_CASE_ROWS
    unseen = [(500, "the unicorn sees a cat"), (501, "Zz " * 50)]
    model = ClassBigramModel.fit(
        table(spark, training), n_classes=6, n_words=30, max_rounds=2
    )

    def tag_tokens(text: str | None) -> list[tuple[str, int]]:
        return list(
            zip([*words(text), "<end of text>"], [*model.classes_of(text or ""), 0])
        )

    def get_class_bigrams(text: str | None) -> list[tuple[int, int]]:
        return list(
            itertools.pairwise([0, *(class_id for _, class_id in tag_tokens(text))])
        )

    token_counts = Counter(token for _, text in training for token in tag_tokens(text))
    bigram_counts = Counter(
        bigram for _, text in training for bigram in get_class_bigrams(text)
    )
    class_counts = Counter(class_id for _, class_id in token_counts.elements())
    vocab_sizes = Counter(class_id for _, class_id in token_counts)
    vocab_sizes.update(model.clustering.classes[1 + len(model.words) :].tolist())

    expected_rows = []
    for doc_id, text in training + unseen:
        smoothed = [token_counts[token] + 0.1 for token in tag_tokens(text)]
        base_score = sum(
            math.log10(n / (token_counts.total() + 0.1 * (len(token_counts) + 1)))
            for n in smoothed
        )
        score = sum(
            math.log10(
                (bigram_counts[prev, curr] + 0.1)
                / (class_counts[prev] + 0.1 * len(vocab_sizes))
            )
            + math.log10(n / (class_counts[curr] + 0.1 * vocab_sizes[curr]))
            for n, (prev, curr) in zip(smoothed, get_class_bigrams(text))
        )
        n_known = sum(n > 1 for n in smoothed)
        perplexity = 10 ** (-score / len(smoothed))
        expected_rows.append(
            (
                doc_id,
                len(smoothed),
                n_known,
                token_counts.total(),
                base_score,
                score,
                perplexity,
            )
        )
    actual_rows = model.score(table(spark, training + unseen)).collect()
    sorted_rows = (
        sorted(side, key=lambda row: (str(row[0]), row[4]))
        for side in (actual_rows, expected_rows)
    )
    for actual, expected in zip(*sorted_rows, strict=True):
        assert tuple(actual) == pytest.approx(expected)


def test_classes_match_parts_of_speech_and_generalize_to_unseen_text(spark):
    model = ClassBigramModel.fit(table(spark, GRAMMATICAL), n_classes=4)
    classes = [set(model.classes_of(part)) for part in PARTS_OF_SPEECH]
    assert sorted(map(sorted, classes)) == [[1], [2], [3]]
    fluent_text = make_sentences(999)
    texts = [(0, fluent_text), (1, " ".join(reversed(fluent_text.split())))]
    forward, backward = records(model.score(table(spark, texts)).orderBy("doc_id"))
    assert (
        forward["score"]
        > forward["base_score"] + 5
        > backward["base_score"]
        > backward["score"]
    )


def test_frequent_words_in_large_vocabulary_are_clustered_individually(spark):
    # All nouns and verbs share a suffix, so pooling by suffix could not distinguish them.
    nouns, verbs = (
        [f"{prefix}{n}ing" for n in range(17_000)] for prefix in ("noun", "verb")
    )
    texts = [f"the {noun} will {verb} " * 20 for noun, verb in zip(nouns, verbs)]
    documents = table(spark, enumerate([*texts, "the unicorn will sing"]))
    model = ClassBigramModel.fit(documents, n_classes=16, max_rounds=4)
    assert len(model.words) == len(nouns) + len(verbs) + 2
    assert model.clustering.transitions.sum() == 81 * len(texts) + 5
    assert set(model.classes_of(" ".join(nouns))).isdisjoint(
        model.classes_of(" ".join(verbs))
    )


def test_reassignment_gain_equals_log_likelihood_change():
    rng = np.random.default_rng(0)
    transitions = rng.integers(0, 9, (5, 5)).astype(float)
    after = np.array([3.0, 0, 1, 0, 2])
    before = np.array([0.0, 4, 1, 0, 1])

    def log_likelihood(target: int) -> float:
        word_classes._shift(counts := transitions.copy(), target, after, before, 2)
        return (
            word_classes._x_log_x(counts).sum()
            - 2 * word_classes._x_log_x(counts.sum(1)).sum()
        )

    gains = word_classes._log_likelihood_gains(transitions, after, before, 2)
    assert np.diff(gains) == pytest.approx(
        np.diff([log_likelihood(target) for target in range(5)])
    )


def test_handles_empty_training_or_scoring_data(spark):
    model = ClassBigramModel.fit(table(spark, []))
    assert model.score(table(spark, [])).count() == 0
    for row in records(model.score(table(spark, EDGE_CASE_ROWS))):
        assert (row["n_known"], row["train_tokens"]) == (0, 0)
        assert row["base_score"] == pytest.approx(0) and -math.inf < row["score"] < 0
