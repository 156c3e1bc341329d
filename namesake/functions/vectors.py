"""Validate precomputed `array<float>` embeddings and decode the library's packed vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from namesake.arrays import to_list_array, unpack_vectors


def get_embedding_error(embedding: Column, dimension: int) -> Column:
    """Return an error code if the embedding is invalid for search, otherwise null."""
    max_abs = F.greatest(F.array_max(embedding), -F.array_min(embedding))
    # `array_contains` returns null if the array has no NaN but contains a null element.
    has_nan_or_null = F.coalesce(
        F.array_contains(embedding, F.lit("NaN").cast("float")), F.lit(True)
    )
    return (
        F.when(embedding.isNull(), "null_vector")
        .when(F.size(embedding) != dimension, "wrong_length")
        .when(has_nan_or_null | (max_abs == float("inf")), "not_finite")
        .when(max_abs == 0, "zero")
    )


def unpack_to_floats(vector: Column | str, dimension: int) -> Column:
    """Decode a packed vector to an `array<float>`."""

    @F.arrow_udf("array<float>")
    def unpack(vectors: pa.Array) -> pa.Array:
        return to_list_array(unpack_vectors(vectors, dimension))

    return unpack.asNondeterministic()(vector)


def count_vector_stats(vector: Column | str, dimension: int) -> Column:
    """Summarize a packed count vector: `dimension`, `sq_norm`, non-zero `n_buckets`, `top_bucket`."""

    @F.arrow_udf("dimension int, sq_norm bigint, n_buckets int, top_bucket int")
    def describe(vectors: pa.Array) -> pa.Array:
        counts = unpack_vectors(vectors, dimension).astype(np.int64)
        stats = {
            "dimension": np.full(len(counts), counts.shape[1], np.int32),
            "sq_norm": np.vecdot(counts, counts),
            "n_buckets": np.count_nonzero(counts, axis=1).astype(np.int32),
            "top_bucket": pa.array(
                counts.argmax(axis=1), pa.int32(), mask=~counts.any(axis=1)
            ),
        }
        return pa.record_batch(stats).to_struct_array()

    return describe(vector)
