"""A class-based bigram language model (Brown et al., 1992) for scoring texts.

    P(word | previous word) = P(class | previous class) * P(word | class)

Words that reach a minimum count are clustered individually. Rare and unseen words are pooled by
suffix and take the class of their pool. Each word keeps its own count, so the vocabulary table can
be arbitrarily large. Its head (the most frequent words) is broadcast, and its tail is joined.

Texts are tokenized on ASCII whitespace, with A-Z lower-cased and one end token appended.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesake.llm.corpus import BROADCAST_ROWS, select_id_and_text, ensure_parallelism
from namesake.llm.parcels import BUCKET_RECORDS, sum_by_key
from namesake.llm.ragged import as_lists, lengths_to_offsets, search_sorted
from namesake.llm.shared import SharedBroadcast
from namesake.llm.word_classes import BOUNDARY, Clustering, cluster, count_neighbours
from namesake.llm.words import leading_bytes, mix64, split_batches, split_words
from namesake.operators.skew import skew_join
from namesake.runtime import pin

# A token is a 64-bit word hash whose lowest bits come from the hash of the word's suffix.
_END_TOKEN = 0
_N_POOLS = 2048
_SUFFIX_BYTES = 3
_SUMS_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_classes double, "
    "tail array<bigint>"
)


@dataclass(frozen=True)
class ClassBigramModel:
    """A fitted class-based bigram model.

    `vocabulary` has each `token` with its `count`. `words` holds the individually clustered tokens.
    """

    vocabulary: DataFrame
    words: np.ndarray
    clustering: Clustering
    # Number of distinct tokens seen per clustering unit.
    n_types: np.ndarray
    smoothing: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        n_classes: int = 64,
        n_words: int | None = None,
        max_rounds: int = 8,
        smoothing: float = 0.1,
        min_count: int = 20,
    ) -> "ClassBigramModel":
        """Count all tokens and bigrams in `documents`, then cluster the words and suffix pools.

        Words seen fewer than `min_count` times have too little context to cluster and are pooled.
        If `n_words` is set, all but that many most frequent words are pooled, for a smaller model.
        `smoothing` is added to the count of each class pair, each word and each pool's unseen word.
        """
        if n_classes < 2 or smoothing <= 0 or (n_words or 0) < 0:
            raise ValueError(
                "Needs two classes, smoothing, and no negative number of words."
            )
        texts = ensure_parallelism(select_id_and_text(documents).select("text"))
        count_tokens = functools.partial(
            _count_tokens, max_keys=BUCKET_RECORDS.of(texts.sparkSession)
        )
        partial_counts = texts.mapInArrow(count_tokens, "token bigint, count bigint")
        vocabulary = pin(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )

        word_counts = vocabulary.filter(F.col("token") != _END_TOKEN)
        frequent_words = word_counts.filter(F.col("count") >= min_count)
        if n_words is not None:
            frequent_words = frequent_words.orderBy(F.desc("count"), "token").limit(
                n_words
            )
        words = np.sort(frequent_words.select("token").toArrow()["token"].to_numpy())
        pool_id = F.col("token").bitwiseAND(_N_POOLS - 1)
        pool_stats = word_counts.groupBy(pool_id).agg(F.count("*"), F.sum("count"))
        pool_ids, type_counts, token_counts = pool_stats.toArrow().columns
        n_pooled_types = np.bincount(
            pool_ids.to_numpy(), type_counts.to_numpy(), _N_POOLS
        )
        n_pooled_types -= np.bincount(words % _N_POOLS, minlength=_N_POOLS)
        n_types = np.concatenate([np.ones(1 + len(words)), n_pooled_types])

        extract_bigrams = functools.partial(_unit_bigrams, words=words)
        neighbours = count_neighbours(
            texts, extract_bigrams, len(n_types), int(token_counts.to_numpy().sum())
        )
        clustering = cluster(neighbours, len(n_types), n_classes, max_rounds)
        return cls(vocabulary, words, clustering, n_types, smoothing)

    def classes_of(self, text: str) -> list[int]:
        """Return the class of each word in `text`."""
        tokens, _ = _tokenize(pa.array([text]))
        return self.clustering.classes[
            _tokens_to_units(tokens[:-1], self.words)
        ].tolist()

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens` and three metrics per document.

        `score` is the model's log10 probability of the text, and `perplexity` is derived from it.
        `base_score` is the log10 probability under a unigram model with the same smoothing. A null
        or empty text consists of just the end token. A model fitted on no documents treats every
        token as unseen and still returns finite scores.
        """
        head, is_whole = self._head()
        tables = SharedBroadcast(
            documents.sparkSession,
            _ModelTables(*head, *self._class_scores(), self.words),
        )
        compute_sums = functools.partial(
            _compute_document_sums,
            tables=tables,
            smoothing=self.smoothing,
            is_whole=is_whole,
        )
        sums = ensure_parallelism(select_id_and_text(documents)).mapInArrow(
            compute_sums, _SUMS_SCHEMA
        )
        if not is_whole:
            sums = self._with_tail(sums)

        n_train_tokens = int(self.clustering.transitions.sum())
        n_distinct = self.n_types.sum() if n_train_tokens else 0
        log_total = float(np.log10(n_train_tokens + self.smoothing * (n_distinct + 1)))
        score = F.col("log_counts") + F.col("log_classes")
        return sums.select(
            "doc_id",
            "n_tokens",
            "n_known",
            F.lit(n_train_tokens).cast("long").alias("train_tokens"),
            (F.col("log_counts") - F.col("n_tokens") * log_total).alias("base_score"),
            score.alias("score"),
            F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"),
        )

    def _head(self) -> tuple[list[np.ndarray], bool]:
        """Collect the most frequent tokens and their counts, up to the broadcast limit.

        Also return whether they cover the whole vocabulary.
        """
        frequency_bin = F.floor(8 * F.log2("count"))
        bins = self.vocabulary.groupBy(frequency_bin).agg(F.count("*")).collect()
        bins, bin_sizes = np.array(sorted(bins, reverse=True)).reshape(-1, 2).T
        tail_bins = bins[
            np.cumsum(bin_sizes) > BROADCAST_ROWS.of(self.vocabulary.sparkSession)
        ]
        frequent_tokens = self.vocabulary.filter(
            frequency_bin > int(tail_bins.max(initial=-1))
        )
        head = frequent_tokens.toArrow().sort_by("token")
        return [head["token"].to_numpy(), head["count"].to_numpy()], not len(tail_bins)

    def _class_scores(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit's class, and log10(P(class | previous) / smoothed class size)."""
        classes, transitions = self.clustering
        n_outcomes = self.n_types + (np.arange(len(classes)) > len(self.words))
        class_sizes = transitions.sum(axis=0)
        class_sizes += self.smoothing * np.bincount(
            classes, n_outcomes, len(transitions)
        )
        # Empty classes have no transitions and receive no probability mass.
        used_classes = np.unique(classes)
        smoothed = transitions[np.ix_(used_classes, used_classes)] + self.smoothing
        scores = np.log10(
            smoothed / smoothed.sum(axis=1, keepdims=True) / class_sizes[used_classes]
        )
        return np.searchsorted(used_classes, classes), scores

    def _with_tail(self, sums: DataFrame) -> DataFrame:
        """Correct the sums for in-vocabulary tokens that were not in the broadcast head."""
        sums = pin(sums.withColumn("row", F.monotonically_increasing_id()))
        tail_tokens = sums.select("row", F.explode("tail").alias("token"))
        gain = F.sum(F.log10(1 + F.col("count") / self.smoothing)).alias("gain")
        tail_counts = skew_join(tail_tokens, self.vocabulary, ["token"])
        corrections = tail_counts.groupBy("row").agg(F.count("*").alias("n"), gain)
        return (
            sums.drop("tail")
            .join(corrections, "row", "left")
            .withColumns(
                {
                    "n_known": F.col("n_known") + F.zeroifnull("n"),
                    "log_counts": F.col("log_counts") + F.zeroifnull("gain"),
                }
            )
        )


class _ModelTables(NamedTuple):
    head_tokens: np.ndarray
    head_counts: np.ndarray
    classes: np.ndarray
    class_scores: np.ndarray
    words: np.ndarray


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts, and the token count of each text."""
    words = split_words(texts)
    suffix_lengths = np.minimum(words.lengths, _SUFFIX_BYTES)
    suffix_hashes = mix64(
        leading_bytes(
            words.folded, words.starts + words.lengths - suffix_lengths, suffix_lengths
        )
    )
    tokens = (
        words.hashes().view(np.int64) & -_N_POOLS
        | suffix_hashes.view(np.int64) & _N_POOLS - 1
    )
    return np.insert(tokens, np.cumsum(words.counts), _END_TOKEN), words.counts + 1


def _tokens_to_units(tokens: np.ndarray, words: np.ndarray) -> np.ndarray:
    is_word, word_indices = search_sorted(words, tokens)
    units = 1 + np.where(is_word, word_indices, len(words) + (tokens & _N_POOLS - 1))
    return np.where(tokens == _END_TOKEN, BOUNDARY, units)


def _count_tokens(
    batches: Iterator[pa.RecordBatch], max_keys: int
) -> Iterator[pa.RecordBatch]:
    batch_counts = (
        np.unique_counts(_tokenize(batch["text"])[0])
        for batch in split_batches(batches)
    )
    for tokens, counts in sum_by_key(batch_counts, max_keys):
        yield pa.record_batch({"token": tokens, "count": counts})


def _unit_bigrams(
    batches: Iterator[pa.RecordBatch], words: np.ndarray
) -> Iterator[tuple]:
    for batch in split_batches(batches):
        units = _tokens_to_units(_tokenize(batch["text"])[0], words)
        # Each text ends with the boundary unit, which also serves as the start of the next text.
        yield np.roll(units, 1), units


def _compute_document_sums(
    batches: Iterator[pa.RecordBatch],
    tables: SharedBroadcast[_ModelTables],
    smoothing: float,
    is_whole: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield per-document sums. Tokens outside the head count as unseen and are listed in `tail`."""
    model = tables.value
    for batch in split_batches(batches):
        tokens, n_tokens = _tokenize(batch["text"])
        unique_tokens, inverse = np.unique(tokens, return_inverse=True)
        in_head, head_indices = search_sorted(model.head_tokens, unique_tokens)
        counts = np.zeros(len(unique_tokens))
        counts[in_head] = model.head_counts[head_indices[in_head]]
        classes = model.classes[_tokens_to_units(unique_tokens, model.words)][inverse]
        sum_per_text = functools.partial(
            np.add.reduceat, indices=lengths_to_offsets(n_tokens)[:-1]
        )
        in_tail = ~in_head[inverse] & (not is_whole)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": n_tokens,
                "n_known": sum_per_text(in_head[inverse], dtype=np.int64),
                "log_counts": sum_per_text(np.log10(counts + smoothing)[inverse]),
                "log_classes": sum_per_text(
                    model.class_scores[np.roll(classes, 1), classes]
                ),
                "tail": as_lists(
                    tokens[in_tail], sum_per_text(in_tail, dtype=np.int64)
                ),
            }
        )
