"""Exact BM25 search using an inverted index per document shard and corpus-wide statistics.

Postings are never shuffled. Each task indexes the documents it reads, so frequent terms and
duplicates cannot skew shard sizes. Only shard vocabularies are merged, to compute the statistics.
Text is split on ASCII whitespace and punctuation, A-Z is lowercased, and words are hashed to 64 bits.
"""

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesake.llm.block_max import BlockMaxIndex
from namesake.llm.corpus import select_id_and_text, ensure_parallelism
from namesake.llm.parcels import BUCKET_RECORDS, concat_parts
from namesake.llm.ragged import (
    as_binary,
    as_lists,
    lengths_to_offsets,
    search_sorted,
    from_binary,
    concat_ranges,
    find_runs,
)
from namesake.llm.shared import resolve_filesystem
from namesake.llm.words import (
    PUNCTUATION_TRANSLATION,
    TermCounts,
    count_terms,
    split_batches,
    split_words,
)
from namesake.operators.skew import skew_join, top_per_group
from namesake.runtime import pin

_SHARD_SCHEMA = (
    "doc_ids array<bigint>, n_words array<bigint>, terms array<bigint>, lengths array<bigint>, "
    "documents binary, counts binary"
)
_HIT_SCHEMA = "query bigint, doc_id bigint, score double"
# Each search wave multiplies the total number of partitions searched by this factor.
_WAVE_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class Bm25Index:
    """BM25 index with one row per shard in `shards` and document frequencies in `frequencies`."""

    shards: DataFrame
    frequencies: DataFrame

    @classmethod
    def build(cls, documents: DataFrame) -> "Bm25Index":
        """Index all documents. Those without words count toward the statistics but never match."""
        max_postings = 3 * BUCKET_RECORDS.of(documents.sparkSession)
        build_fn = functools.partial(_build_shards, max_postings=max_postings)
        indexed = ensure_parallelism(select_id_and_text(documents)).mapInArrow(
            build_fn, _SHARD_SCHEMA
        )
        shards = pin(indexed.withColumn("part", F.spark_partition_id()))
        shard_terms = shards.select(F.inline(F.arrays_zip("terms", "lengths"))).toDF(
            "term", "length"
        )
        return cls(
            shards,
            pin(shard_terms.groupBy("term").agg(F.sum("length").alias("n_holding"))),
        )

    def search(
        self, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75
    ) -> DataFrame:
        """Return the top `k` hits per (`query_id`, `text`): 1-based `rank`, `doc_id` and `score`.

        The score is the sum, over the query's distinct terms, of `ln(1 + (N - n + 0.5) / (n + 0.5))`
        times `tf (k1 + 1) / (tf + k1 (1 - b + b length / mean length))`, rounded to six decimals.
        Ties are broken by lowest `doc_id`, nulls last. A document must share a term with the query,
        so null or empty queries return no rows. Queries with null or duplicate ids are still run.

        Shards are searched in waves, using each query's current k-th best score to prune the next
        wave. Tasks stream queries from shared storage in batches, so there is no limit on their
        number.
        """
        if k < 1 or k1 < 0 or not 0 <= b <= 1:
            raise ValueError("BM25 needs k >= 1, k1 >= 0 and b between 0 and 1.")
        doc_lengths = self.shards.select("part", F.explode("n_words").alias("n"))
        corpus_stats = doc_lengths.agg(F.count("*"), F.avg("n"), F.max("part"))
        n_documents, mean_words, max_partition_id = corpus_stats.first()
        query_terms = pin(
            select_id_and_text(queries, "query_id")
            .mapInArrow(_extract_query_terms, "query_id bigint, terms array<bigint>")
            .withColumn("query", F.monotonically_increasing_id())
        )
        weighted_queries = pin(self._weighted(query_terms, n_documents))
        search_fn = functools.partial(
            _search_shards, k=k, k1=k1, b=b, mean_words=mean_words or 1
        )

        top_hits, wave_queries = None, weighted_queries
        start = 0
        end = queries.sparkSession.sparkContext.defaultParallelism
        while start <= (max_partition_id or 0):
            if top_hits is not None:
                thresholds = top_hits.filter(F.col("rank") == k).select(
                    "query", F.col("score").alias("floor")
                )
                wave_queries = pin(
                    weighted_queries.drop("floor").join(thresholds, "query", "left")
                )
            wave_shards = self.shards.filter(
                (F.col("part") >= start) & (F.col("part") < end)
            )
            hits = wave_shards.mapInArrow(
                functools.partial(search_fn, files=wave_queries.inputFiles()),
                _HIT_SCHEMA,
            )
            hits = hits if top_hits is None else hits.union(top_hits.drop("rank"))
            order = [F.desc("score"), F.asc_nulls_last("doc_id")]
            top_hits = pin(top_per_group(hits, ["query"], order, k, "rank"))
            start, end = end, end * _WAVE_GROWTH_FACTOR
        return top_hits.join(query_terms, "query").select(
            "query_id", "rank", "doc_id", "score"
        )

    def _weighted(self, query_terms: DataFrame, n_documents: int) -> DataFrame:
        """Return each query's in-vocabulary terms in ascending order, with their IDF weights."""
        terms = query_terms.select("query", F.explode("terms").alias("term"))
        doc_freq = F.col("n_holding")
        idf = F.log1p((n_documents - doc_freq + 0.5) / (doc_freq + 0.5)).alias("weight")
        return (
            skew_join(terms, self.frequencies, ["term"])
            .groupBy("query")
            .agg(F.sort_array(F.collect_list(F.struct("term", idf))).alias("own"))
            .select("query", "own.term", "own.weight", F.lit(0.0).alias("floor"))
        )


def _to_bags_of_words(texts: pa.Array) -> TermCounts:
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    return count_terms(words.hashes().view(np.int64), words.counts)


def _extract_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        bags = _to_bags_of_words(batch["text"])
        yield batch.select(["query_id"]).append_column(
            "terms", as_lists(bags.terms, bags.sizes)
        )


def _build_shards(
    batches: Iterator[pa.RecordBatch], max_postings: int
) -> Iterator[pa.RecordBatch]:
    batch_iter = split_batches(batches)
    for first_batch in batch_iter:
        doc_ids, bags, shard_size = [], [], 0
        for batch in itertools.chain([first_batch], batch_iter):
            doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
            bags.append(_to_bags_of_words(batch["text"]))
            if (
                shard_size := shard_size + len(bags[-1].terms) + len(batch)
            ) >= max_postings:
                break
        bags = TermCounts(*concat_parts(bags))
        yield _build_inverted_index(pa.concat_arrays(doc_ids), bags)


def _build_inverted_index(doc_ids: pa.Array, bags: TermCounts) -> pa.RecordBatch:
    """Build one shard's index, numbering documents in id order so that ties are broken by id."""
    id_order = pc.array_sort_indices(doc_ids).to_numpy()
    offsets = lengths_to_offsets(bags.sizes)
    n_words = np.diff(lengths_to_offsets(bags.counts)[offsets])[id_order]
    postings = concat_ranges(offsets[id_order], bags.sizes[id_order]).astype(np.uint32)
    postings = postings[np.argsort(bags.terms[postings], kind="stable")]
    starts, lengths = find_runs(bags.terms[postings])
    documents = np.repeat(np.argsort(id_order).astype(np.uint32), bags.sizes)[postings]
    list_values = [
        doc_ids.take(id_order),
        n_words,
        bags.terms[postings[starts]],
        lengths,
    ]
    columns = [as_lists(values, [len(values)]) for values in list_values]
    columns += [
        as_binary(values, [len(values)])
        for values in (documents, bags.counts[postings])
    ]
    names = ["doc_ids", "n_words", "terms", "lengths", "documents", "counts"]
    return pa.record_batch(columns, names)


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    files: list[str],
    k: int,
    k1: float,
    b: float,
    mean_words: float,
) -> Iterator[pa.RecordBatch]:
    for shard in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        n_words, vocabulary, lengths = (
            shard[name].flatten().to_numpy() for name in ("n_words", "terms", "lengths")
        )
        documents, _ = from_binary(shard["documents"], np.uint32)
        term_freqs, _ = from_binary(shard["counts"], np.uint32)
        impacts = (k1 * (1 - b + b * n_words / mean_words))[documents] + term_freqs
        np.divide(term_freqs, impacts, out=impacts)
        impacts *= k1 + 1
        index = BlockMaxIndex(len(n_words), lengths, documents, impacts)
        for query_batch in _read_query_batches(files):
            query_keys, doc_indices, scores = concat_parts(
                _run_queries(query_batch, vocabulary, index, k)
            )
            doc_ids = shard["doc_ids"].flatten().take(doc_indices)
            yield pa.record_batch(
                {"query": query_keys, "doc_id": doc_ids, "score": scores}
            )


def _read_query_batches(files: list[str]) -> Iterator[pa.RecordBatch]:
    for uri in files:
        filesystem, path = resolve_filesystem(unquote(uri))
        with pq.ParquetFile(path, filesystem=filesystem) as file:
            yield from filter(len, file.iter_batches(batch_size=256, use_threads=False))


def _run_queries(
    queries: pa.RecordBatch, vocabulary: np.ndarray, index: BlockMaxIndex, k: int
) -> Iterator[list[np.ndarray]]:
    min_scores = queries["floor"].fill_null(0.0).to_pylist()
    query_rows = zip(queries["query"], queries["term"], queries["weight"], min_scores)
    for query_key, terms, weights, min_score in query_rows:
        in_vocab, list_ids = search_sorted(vocabulary, terms.values.to_numpy())
        doc_indices, scores = index.top(
            list_ids[in_vocab], weights.values.to_numpy()[in_vocab], k, min_score
        )
        yield [np.full(len(doc_indices), query_key.as_py()), doc_indices, scores]
