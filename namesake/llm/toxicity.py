"""Toxicity scoring with a k-nearest-neighbour classifier that returns its neighbours as evidence.

Toxic and clean texts differ by only a few words in hundreds, so cosine similarity over the full
vocabulary would match on topic. The TF-IDF features are therefore limited to cues: the words and
word prefixes associated with the toxic label. Clean examples containing a cue vote as non-toxic.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesake.llm.block_max import BlockMaxIndex
from namesake.llm.classifiers import (
    apply_text_model,
    compute_idf,
    sample_labelled_examples,
)
from namesake.llm.corpus import select_id_and_text, ensure_parallelism
from namesake.llm.parcels import BUCKET_RECORDS, sum_by_key
from namesake.llm.ragged import (
    as_lists,
    lengths_to_offsets,
    search_sorted,
    parent_indices,
)
from namesake.llm.shared import SharedBroadcast
from namesake.llm.words import (
    PUNCTUATION_TRANSLATION,
    TermCounts,
    count_terms,
    leading_bytes,
    mix64,
    split_batches,
    split_words,
)
from namesake.runtime import pin

# Word prefixes of these byte lengths are also terms, so unseen forms of a known stem still match.
_STEM_BYTES = (4, 6)
# A cue must at least triple the odds that a text is toxic.
_MIN_ODDS_RATIO = 3
# Weight of a clean pseudo-neighbour, which dominates the vote when all similarities are low.
_SMOOTHING = 0.1
_FILTER_BITS = 20
_SCORE_SCHEMA = "score double, evidence array<struct<example_id: bigint, cosine: double, label: int>>"


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    k: int = 10,
    max_examples: int = 32_768,
) -> "ToxicityModel":
    """Fit on `labels` (`doc_id`, and `label` 1 for toxic), sampled by `sample_labelled_examples`.

    The model stores one posting per (example, cue) pair. Document frequencies are computed over all
    documents. Scores are calibrated on the examples' leave-one-out votes.
    """
    sample = sample_labelled_examples(documents, labels, max_examples)
    cues = _weighted(_Cues(_select_toxic_terms(sample)), documents)
    model = _build_model(cues, cues.vectors_of(sample).toArrow().sort_by("doc_id"), k)
    if not len(cues.terms):
        return model
    broadcast = SharedBroadcast(sample.sparkSession, model)

    def compute_vote_shares(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shares = broadcast.value.shares_without(
                batch["text"], batch["doc_id"].to_numpy()
            )
            yield pa.record_batch({"share": shares, "label": batch["label"]})

    votes = sample.mapInArrow(compute_vote_shares, "share double, label int").toArrow()
    return replace(
        model,
        curve=_fit_platt_scaling(*(column.to_numpy() for column in votes.columns)),
    )


def toxicity_scores(documents: DataFrame, model: "ToxicityModel") -> DataFrame:
    """Return `doc_id`, `score` (the probability of being toxic) and `evidence` for each document.

    `evidence` lists up to `k` nearest examples, with ties broken by lowest id. Votes are weighted
    by squared cosine similarity. Texts without cues, including null and empty ones, have no
    evidence and get the same score as examples with no toxic votes. If the model has no cues, for
    example because either class is missing from the labels, every score is 0.
    """
    prediction = apply_text_model(
        documents.sparkSession, model.verdicts, _SCORE_SCHEMA
    ).alias("of")
    return (
        ensure_parallelism(select_id_and_text(documents))
        .select("doc_id", prediction)
        .select("doc_id", "of.*")
    )


def drop_toxic(
    documents: DataFrame, model: "ToxicityModel", threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose score (see `toxicity_scores`) is below `threshold`."""
    prediction = apply_text_model(documents.sparkSession, model.verdicts, _SCORE_SCHEMA)
    return ensure_parallelism(documents).filter(prediction.score < threshold)


class _Neighbours(NamedTuple):
    """The nearest examples, one row per text, most similar first. A cosine of 0 marks padding."""

    examples: np.ndarray
    cosines: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """An inverted index of examples by cue, and a logistic curve mapping vote shares to scores."""

    cues: "_Cues"
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    k: int
    curve: tuple[float, float] = (0.0, -math.inf)

    def verdicts(self, texts: pa.Array) -> pa.StructArray:
        nearest = self._nearest(texts, self.k)
        slope, intercept = self.curve
        scores = _sigmoid(slope * self._toxic_share(nearest) + intercept).round(6)
        is_valid = nearest.cosines > 0
        examples = nearest.examples[is_valid]
        evidence = pa.StructArray.from_arrays(
            [
                self.example_ids[examples],
                nearest.cosines[is_valid],
                self.labels[examples],
            ],
            ["example_id", "cosine", "label"],
        )
        evidence_lists = as_lists(evidence, is_valid.sum(axis=1))
        return pa.StructArray.from_arrays(
            [scores, evidence_lists], ["score", "evidence"]
        )

    def shares_without(self, texts: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
        """Return the leave-one-out toxic vote share of each example."""
        nearest = self._nearest(texts, self.k + 1)
        nearest.cosines[self.example_ids[nearest.examples] == doc_ids[:, None]] = 0
        nearest.cosines[np.cumsum(nearest.cosines > 0, axis=1) > self.k] = 0
        return self._toxic_share(nearest)

    def _nearest(self, texts: pa.Array, k: int) -> _Neighbours:
        cues, weights, sizes = self.cues.unit_vectors(texts)
        offsets = lengths_to_offsets(sizes)
        examples = np.zeros((len(texts), k), np.int64)
        cosines = np.zeros((len(texts), k))
        for row in np.flatnonzero(sizes):
            row_slice = slice(offsets[row], offsets[row + 1])
            matches, scores = self.index.top(cues[row_slice], weights[row_slice], k)
            examples[row, : len(matches)], cosines[row, : len(matches)] = (
                matches,
                scores,
            )
        return _Neighbours(examples, cosines)

    def _toxic_share(self, nearest: _Neighbours) -> np.ndarray:
        votes = nearest.cosines**2
        is_toxic = np.isin(nearest.examples, np.flatnonzero(self.labels))
        return (votes * is_toxic).sum(axis=1) / (votes.sum(axis=1) + _SMOOTHING)


def _build_model(cues: "_Cues", vectors: pa.Table, k: int) -> ToxicityModel:
    # Only examples with a cue can be neighbours, so only those are indexed.
    vectors = vectors.filter(pc.list_value_length(vectors["cues"]).to_numpy() > 0)
    example_indices = parent_indices(pc.list_value_length(vectors["cues"]).to_numpy())
    cue_ids, weights = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("cues", "weights")
    )
    order = np.argsort(cue_ids, kind="stable")
    lengths = np.bincount(cue_ids, minlength=len(cues.terms))
    index = BlockMaxIndex(len(vectors), lengths, example_indices[order], weights[order])
    return ToxicityModel(
        cues, index, vectors["doc_id"].to_numpy(), vectors["label"].to_numpy(), k
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_platt_scaling(shares: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method, with the smoothed targets of Platt (1999)."""
    n_toxic = labels.sum()
    n_clean = len(labels) - labels.sum()
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.stack([shares, np.ones_like(shares)], axis=1)
    coefficients = np.zeros(2)
    for _ in range(100):
        fitted = _sigmoid(inputs @ coefficients)
        hessian = (inputs.T * fitted * (1 - fitted)) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - fitted))
        coefficients += step / max(np.abs(step).max() / 2, 1)
    return float(coefficients[0]), float(coefficients[1])


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word and stem hashes with the lowest bit cleared, and the term count of each text."""
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    prefixes = leading_bytes(words.folded, words.starts, words.lengths)
    stems = (mix64(prefixes << np.uint64(64 - 8 * n)) for n in _STEM_BYTES)
    terms = np.stack([words.hashes(), *stems], axis=1).view(np.int64)
    return terms.ravel() & ~1, terms.shape[1] * words.counts


def _select_toxic_terms(sample: DataFrame) -> np.ndarray:
    """Return the terms that are significantly more frequent in toxic examples, in ascending order.

    A term's log-likelihood ratio (Dunning, 1993) must exceed the logarithm of the number of terms
    that were frequent enough to be tested.
    """
    max_keys = BUCKET_RECORDS.of(sample.sparkSession)

    def count_terms_by_label(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        bags = count_terms(*_hash_terms(batch["text"]))
        return np.unique_counts(
            bags.terms | np.repeat(batch["label"].to_numpy(), bags.sizes)
        )

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, n in sum_by_key(
            map(count_terms_by_label, split_batches(batches)), max_keys
        ):
            yield pa.record_batch(
                {"term": keys & ~1, "toxic": n * (keys & 1), "all": n}
            )

    def llr_contribution(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    n_toxic, n_total = sample.agg(F.count_if(F.col("label") == 1), F.count("*")).first()
    if n_toxic in (0, n_total):
        return np.zeros(0, dtype=np.int64)
    candidates = pin(
        sample.mapInArrow(
            count_partition_terms, "term bigint, toxic bigint, all bigint"
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
        .filter(F.col("toxic") >= 3)
    )
    toxic_freq = F.col("toxic")
    doc_freq = F.col("all")
    prior = n_toxic / n_total
    log_likelihood_ratio = sum(
        llr_contribution(positives, size * prior)
        + llr_contribution(size - positives, size * (1 - prior))
        for positives, size in (
            (toxic_freq, doc_freq),
            (n_toxic - toxic_freq, n_total - doc_freq),
        )
    )
    significant_terms = (
        candidates.filter(
            toxic_freq * (1 - prior)
            >= _MIN_ODDS_RATIO * (doc_freq - toxic_freq) * prior
        )
        .filter(log_likelihood_ratio > math.log(1 + candidates.count()))
        .select("term")
    )
    return np.sort(significant_terms.toArrow()["term"].to_numpy())


class _Cues:
    """The vocabulary of the TF-IDF vectors, with a weight for each term."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray | None = None):
        self.terms, self.weights = terms, weights
        self.may_be_cue = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.may_be_cue[terms >> 64 - _FILTER_BITS] = True

    def bags(self, texts: pa.Array) -> TermCounts:
        """Count the cues in each text, keyed by vocabulary index."""
        terms, n_terms = _hash_terms(texts)
        candidates = np.flatnonzero(self.may_be_cue[terms >> 64 - _FILTER_BITS])
        is_cue, cue_ids = search_sorted(self.terms, terms[candidates])
        n_cues = np.diff(
            np.searchsorted(candidates[is_cue], lengths_to_offsets(n_terms))
        )
        return count_terms(cue_ids[is_cue], n_cues)

    def unit_vectors(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalized sparse `(1 + ln tf) idf` vectors: cues, weights, count per text."""
        cues, counts, sizes = self.bags(texts)
        weights = (1 + np.log(counts)) * self.weights[cues]
        text_indices = parent_indices(sizes)
        return (
            cues,
            weights / np.sqrt(np.bincount(text_indices, weights**2))[text_indices],
            sizes,
        )

    def vectors_of(self, sample: DataFrame) -> DataFrame:
        def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                cues, weights, sizes = self.unit_vectors(batch["text"])
                vectors = {
                    "cues": as_lists(cues, sizes),
                    "weights": as_lists(weights, sizes),
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "label": batch["label"]} | vectors
                )

        schema = "doc_id long, label int, cues array<long>, weights array<double>"
        return sample.mapInArrow(vectorize, schema)


def _weighted(cues: _Cues, documents: DataFrame) -> _Cues:
    """Return the cues weighted by their smoothed inverse document frequencies."""
    n_cues = len(cues.terms)

    def compute_doc_freq(texts: pa.Array) -> np.ndarray:
        return np.bincount(cues.bags(texts).terms, minlength=n_cues)

    return _Cues(cues.terms, compute_idf(documents, compute_doc_freq, n_cues))
