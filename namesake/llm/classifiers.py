"""Shared helpers for the nearest-neighbour classifiers: sampling, IDF weights and inference."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namesake.llm.corpus import select_id_and_text, ensure_parallelism
from namesake.llm.ragged import lengths_to_offsets
from namesake.llm.shared import SharedBroadcast
from namesake.llm.shingles import shingle_sets
from namesake.llm.words import split_batches, text_slices
from namesake.operators.skew import first_per_group
from namesake.runtime import pin

_SHINGLE_WORDS = 5


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` rows of `doc_id`, `label` and `text` by hashing the id.

    `labels` has `doc_id` and `label` (0 or 1). Nulls, other values and unknown ids are ignored, and
    conflicting labels resolve to 1. Exact duplicates and most near-duplicates are removed within
    each label, since they would otherwise dominate the vote.
    """
    texts = select_id_and_text(documents)
    sampled_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    sample = texts.join(F.broadcast(pin(sampled_labels)), "doc_id")
    sample = pin(sample.groupBy("doc_id", "label").agg(F.min("text").alias("text")))
    deduped = sample.mapInArrow(
        _min_max_shingle_hashes, "doc_id long, label int, low long, high long"
    )
    for hash_col in ("low", "high"):
        deduped = first_per_group(deduped, ["label", hash_col], ["doc_id"])
    return sample.join(F.broadcast(pin(deduped.select("doc_id"))), "doc_id")


def _min_max_shingle_hashes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's min and max shingle hashes, which near-duplicates are likely to share."""
    for batch in split_batches(batches):
        hashes, sizes = shingle_sets(batch["text"], _SHINGLE_WORDS)
        offsets, padded = lengths_to_offsets(sizes), np.append(hashes.view(np.int64), 0)
        min_hash, max_hash = (
            np.where(sizes > 0, padded[idx], 0)
            for idx in (offsets[:-1], offsets[1:] - 1)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "label": batch["label"],
                "low": min_hash,
                "high": max_hash,
            }
        )


def compute_idf(
    documents: DataFrame, doc_freq_fn: Callable[[pa.Array], np.ndarray], n_terms: int
) -> np.ndarray:
    """Return each term's smoothed IDF, `1 + ln((1 + N) / (1 + n))`, with `n` from `doc_freq_fn`."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last element holds the total document count.
        totals = np.zeros(n_terms + 1, dtype=np.int64)
        for batch in split_batches(batches):
            totals += np.append(doc_freq_fn(batch["text"]), len(batch))
        yield pa.record_batch({"term": np.arange(len(totals)), "n": totals})

    texts = ensure_parallelism(select_id_and_text(documents).select("text"))
    partial_counts = texts.mapInArrow(count_doc_freqs, "term long, n long")
    terms, sums = partial_counts.groupBy("term").sum("n").toArrow().columns
    totals = np.bincount(terms.to_numpy(), sums.to_numpy(), n_terms + 1)
    return 1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))


def apply_text_model(
    spark: SparkSession, predict_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Broadcast `predict_fn` and apply it to `text`, returning a column of type `return_type`."""
    broadcast_model = SharedBroadcast(spark, predict_fn)

    @F.arrow_udf(return_type)
    def predict_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_model.value(texts[rows]) for rows in text_slices(texts)]
        )

    # Mark as nondeterministic, or Catalyst may rerun the model for each filter or field that uses it.
    return predict_udf.asNondeterministic()(F.col("text").cast("string"))
