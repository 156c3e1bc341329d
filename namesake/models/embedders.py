"""Embedders for built-in lexical features, user-provided hosted models and precomputed vectors."""

import hashlib
import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesake.arrays import char_ngrams, decode_ngram, pack_vectors, to_matrix
from namesake.functions.text import normalize_text
from namesake.functions.vectors import get_embedding_error
from namesake.models.ledger import Ledger
from namesake.models.retries import Retries
from namesake.runtime import repartition_if_small


class Embedder(Protocol):
    """An embedding model identified by `name`. Vectors with different names are never compared."""

    name: str
    dimension: int

    def embed(self, df: DataFrame, input_col: str = "content") -> DataFrame:
        """Add a `vector` column (see `pack_vectors`), all zeros if there is nothing to embed."""


def trigram_counts(texts: list[str | None], dimension: int) -> np.ndarray:
    """Count each space-padded text's trigrams by bucket (first 8 MD5 hex digits mod `dimension`)."""
    rows, trigrams = char_ngrams([f" {text} " if text else "" for text in texts], 3)
    codes, unique_trigrams = pd.factorize(trigrams)
    digests = b"".join(
        hashlib.md5(decode_ngram(trigram, 3).encode(), usedforsecurity=False).digest()[
            :4
        ]
        for trigram in unique_trigrams.tolist()
    )
    buckets = np.frombuffer(digests, dtype=">u4") % dimension
    counts = np.bincount(
        rows * dimension + buckets[codes], minlength=len(texts) * dimension
    )
    return counts.reshape(len(texts), dimension).astype(np.float32)


@dataclass(frozen=True)
class TrigramEmbedder:
    """Feature-hashed character trigrams (Weinberger et al., 2009), ignoring case and punctuation.

    Robust to typos and word reordering and needs no external service, but captures no semantics.
    """

    dimension: int = 256

    @property
    def name(self) -> str:
        return f"trigrams-{self.dimension}"

    def embed(self, df: DataFrame, input_col: str = "content") -> DataFrame:
        dimension = self.dimension

        @F.arrow_udf("binary")
        def count_trigrams(texts: pa.Array) -> pa.Array:
            return pack_vectors(trigram_counts(texts.to_pylist(), dimension))

        # Mark the UDF nondeterministic so the optimizer can't copy it into a filter and run it twice.
        vector = count_trigrams.asNondeterministic()(normalize_text(input_col))
        return repartition_if_small(df).withColumn("vector", vector)


@dataclass(frozen=True)
class HostedEmbedder:
    """A user-provided model. `connect` runs once per task and returns a `texts -> matrix` client.

    Each distinct text is sent once, and at most `max_tasks` requests are in flight. A batch that
    exhausts its retries fails the job, since a missing vector would silently exclude a record.
    """

    name: str
    dimension: int
    connect: Callable[[], Callable[[list[str]], ArrayLike]]
    batch_size: int = 128
    max_tasks: int = 8
    retries: Retries = Retries()
    ledger: Ledger = Ledger(slice_size=2_000_000)

    def embed(self, df: DataFrame, input_col: str = "content") -> DataFrame:
        name = self.name
        dimension = self.dimension
        connect = self.connect
        batch_size = self.batch_size
        retries = self.retries

        def embed_batch(client: Callable, texts: list[str]) -> np.ndarray:
            result = retries.call(client, texts)
            if result.failure:
                raise RuntimeError(
                    f"The embedding model {name} failed."
                ) from result.failure
            vectors = np.asarray(result.answer, dtype=np.float32)
            if (
                vectors.shape != (len(texts), dimension)
                or not np.isfinite(vectors).all()
            ):
                raise ValueError(
                    f"{name} must return {dimension} finite numbers per text."
                )
            return vectors

        @F.arrow_udf("binary")
        def call_embedder(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            client = connect()
            for batch in batches:
                texts = batch.to_pylist()
                vectors = np.zeros((len(texts), dimension), dtype=np.float32)
                non_blank = (
                    row for row, text in enumerate(texts) if text and not text.isspace()
                )
                for rows in itertools.batched(non_blank, batch_size):
                    vectors[list(rows)] = embed_batch(
                        client, [texts[row] for row in rows]
                    )
                yield pack_vectors(vectors)

        def embed_column(text_col: str) -> Column:
            vector = call_embedder.asNondeterministic()(text_col)
            return F.struct(
                vector.alias("vector"), F.lit(None).cast("string").alias("failure")
            )

        schema = "vector binary, failure string"
        model_key = f"{name}/{dimension}"
        embedded = self.ledger.answer(
            df, input_col, model_key, embed_column, schema, self.max_tasks
        )
        return repartition_if_small(embedded.drop("failure"))


@dataclass(frozen=True)
class ReadyMadeVectors:
    """Packs a column of precomputed `array<float>` embeddings. Invalid ones become zero vectors.

    `adjust` transforms the embedding matrix before it is packed, in the same Python worker.
    """

    dimension: int
    name: str = "ready-made"
    adjust: Callable[[np.ndarray], np.ndarray] | None = None

    def embed(self, df: DataFrame, input_col: str = "embedding") -> DataFrame:
        dimension, adjust = self.dimension, self.adjust

        @F.arrow_udf("binary")
        def pack(embeddings: pa.Array) -> pa.Array:
            matrix = np.zeros((len(embeddings), dimension), dtype=np.float32)
            matrix[np.asarray(embeddings.is_valid())] = to_matrix(
                embeddings.drop_null(), dimension
            )
            return pack_vectors(adjust(matrix) if adjust else matrix)

        embedding = F.col(input_col).cast("array<float>")
        valid_embedding = F.when(
            get_embedding_error(embedding, dimension).isNull(), embedding
        )
        vector = pack.asNondeterministic()(valid_embedding)
        return repartition_if_small(df).withColumn("vector", vector)


DEFAULT_EMBEDDER = TrigramEmbedder()
