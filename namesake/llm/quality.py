"""A k-nearest-neighbour quality classifier based on latent semantic analysis (LSA).

Each text is represented as a TF-IDF vector of hashed words and word shapes. Shape features (case,
last character, length, repetition) capture language-independent signs of low quality. A truncated
SVD of the training vectors defines the latent space (Deerwester et al., 1990). The neighbour search
is exact: every document is compared with every training example.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from namesake.arrays import pack_vectors, normalize_rows, unpack_vectors
from namesake.llm.classifiers import (
    apply_text_model,
    compute_idf,
    sample_labelled_examples,
)
from namesake.llm.corpus import select_id_and_text, ensure_parallelism
from namesake.llm.ragged import parent_indices
from namesake.llm.words import mix64, split_batches, split_words

_WORD_TERMS, _SHAPE_TERMS = 512, 512
_N_TERMS = _WORD_TERMS + _SHAPE_TERMS
_BLOCK_ROWS = 128
# Similarities within this tolerance of the k-th highest are treated as ties.
_TIE_TOLERANCE = 1e-9

# Byte classes for word shapes: lowercase, uppercase, digit and non-ASCII. Others map to themselves.
_BYTE_CLASS = np.minimum(np.arange(256), 128)
for _group in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
    _BYTE_CLASS[list(_group.encode())] = ord(_group[0])


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    k: int = 15,
    dimensions: int = 64,
    max_examples: int = 4096,
) -> "QualityModel":
    """Fit a quality model on the examples selected by `sample_labelled_examples`.

    `labels` has the columns `doc_id` and `label` (1 for high quality). `max_examples` limits the
    model size, which is 8 bytes per example per dimension. Document frequencies are computed over
    all documents.
    """
    idf = compute_idf(documents, _document_frequencies, _N_TERMS)
    sample = sample_labelled_examples(documents, labels, max_examples)
    term_counts = sample.mapInArrow(
        _count_example_terms, "doc_id bigint, label int, counts binary"
    )
    table = term_counts.toArrow().sort_by("doc_id")
    vectors = normalize_rows(
        np.sqrt(unpack_vectors(table["counts"], _N_TERMS), dtype=float) * idf
    )
    eigenvalues, components = np.linalg.eigh(vectors.T @ vectors)
    components = components[:, eigenvalues > _TIE_TOLERANCE][:, -dimensions:]
    examples = normalize_rows(vectors @ components)
    return QualityModel(
        components * idf[:, None], examples, table["label"].to_numpy(), k
    )


def quality_scores(documents: DataFrame, model: "QualityModel") -> DataFrame:
    """Return each document's `doc_id` and `score`, the weighted fraction of positive neighbours.

    The neighbours are the `k` most similar examples, including ties, weighted by cosine similarity.
    Null texts and texts without words score 0. A text with no similar examples (for instance, when
    the training set is empty) scores 0.5.
    """
    score = apply_text_model(documents.sparkSession, model.scores, "double")
    return ensure_parallelism(select_id_and_text(documents)).select(
        "doc_id", score.alias("score")
    )


def drop_low_quality(
    documents: DataFrame, model: "QualityModel", threshold: float = 0.3
) -> DataFrame:
    """Keep the rows that score at least `threshold` (see `quality_scores`)."""
    score = apply_text_model(documents.sparkSession, model.scores, "double")
    return ensure_parallelism(documents).filter(score >= threshold)


@dataclass(frozen=True)
class QualityModel:
    """A fitted k-nearest-neighbour quality model.

    `projection` maps term weights to the latent space, and `examples` holds the training examples
    as unit vectors in that space.
    """

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    k: int

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [self._vote(counts) for counts in _iter_term_count_blocks(texts)]
            )
        )

    def _vote(self, counts: np.ndarray) -> np.ndarray:
        similarities = (
            normalize_rows(np.sqrt(counts) @ self.projection) @ self.examples.T
        )
        cutoff = np.full((len(counts), 1), _TIE_TOLERANCE)
        if len(self.examples) > self.k:
            cutoff = np.maximum(
                np.partition(similarities, -self.k)[:, [-self.k]] - _TIE_TOLERANCE,
                cutoff,
            )
        doc_indices, neighbour_indices = np.nonzero(similarities >= cutoff)
        weights = similarities[doc_indices, neighbour_indices]
        positive_weight = np.bincount(
            doc_indices, weights * self.labels[neighbour_indices], len(counts)
        )
        total_weight = np.bincount(doc_indices, weights, len(counts))
        return np.divide(
            positive_weight,
            total_weight,
            out=0.5 * counts.any(axis=1),
            where=total_weight > 0,
        ).round(6)


def _iter_term_count_blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a document-term count matrix for each block of texts."""
    words = split_words(texts)
    hashes = words.hashes()
    doc_indices = parent_indices(words.counts)
    is_repeat = np.zeros(len(hashes), dtype=np.int64)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    first_class = _BYTE_CLASS[words.written[words.starts]]
    last_class = _BYTE_CLASS[words.written[words.starts + words.lengths - 1]]
    shapes = mix64(
        first_class << 16
        | last_class << 8
        | np.minimum(words.lengths // 3, 7) << 1
        | is_repeat
    )
    flat_indices = doc_indices * _N_TERMS + np.stack(
        [
            hashes.view(np.int64) % _WORD_TERMS,
            _WORD_TERMS + shapes.view(np.int64) % _SHAPE_TERMS,
        ]
    )
    for start in range(0, len(texts), _BLOCK_ROWS):
        n_rows = min(_BLOCK_ROWS, len(texts) - start)
        block_indices = (
            flat_indices[
                :, slice(*np.searchsorted(doc_indices, [start, start + n_rows]))
            ]
            - start * _N_TERMS
        )
        yield np.bincount(block_indices.ravel(), minlength=n_rows * _N_TERMS).reshape(
            n_rows, _N_TERMS
        )


def _count_example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        counts = pa.concat_arrays(
            [pack_vectors(block) for block in _iter_term_count_blocks(batch["text"])]
        )
        yield batch.select(["doc_id", "label"]).append_column("counts", counts)


def _document_frequencies(texts: pa.Array) -> np.ndarray:
    return sum(
        np.count_nonzero(counts, axis=0) for counts in _iter_term_count_blocks(texts)
    )
