"""Exchange clustering: find word classes that maximize the likelihood of a class bigram model.

Each unit (a word, or a group of rare words) is reassigned in turn to the class with the largest
likelihood gain (Kneser and Ney, 1993). Following Uszkoreit and Brants (2008), tasks run in
parallel, each reassigning a subset of its units, and class counts are synchronized between rounds.
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from namesake.llm.parcels import (
    RECORD_BLOCK_SCHEMA,
    Columns,
    RecordBlocks,
    bucket_count,
    sum_by_key,
)
from namesake.llm.ragged import as_binary, from_binary, find_runs
from namesake.llm.words import mix64
from namesake.runtime import pin

# Unit 0 marks the start and end of a text, and is always the only member of class 0.
BOUNDARY = 0
# Two unit ids and a direction bit must fit in one signed 64-bit key.
MAX_UNITS = 1 << 31
# Convergence threshold: stop when two rounds gain less than this many nats per token.
_TOLERANCE = 1e-3


class Clustering(NamedTuple):
    """The class assignment of each unit and the matrix of class-to-class transition counts."""

    classes: np.ndarray
    transitions: np.ndarray

    def mutual_information(self) -> float:
        """Return adjacent-class MI in nats per token, which is the log-likelihood up to a constant."""
        joint_probs = self.transitions / max(self.transitions.sum(), 1)
        return _x_log_x(joint_probs).sum() - 2 * _x_log_x(joint_probs.sum(axis=1)).sum()


def count_neighbours(
    texts: DataFrame, get_bigrams, n_units: int, n_tokens: int
) -> DataFrame:
    """Materialize one row per `unit` with its `neighbours` and their `counts`.

    Neighbour u is encoded as 2u if it follows the unit and 2u+1 if it precedes it. `get_bigrams`
    maps batches of `texts` to (first units, second units). Bigrams are pre-aggregated before the
    shuffle, so a frequent word produces at most one record per neighbour and task.
    """
    if n_units > MAX_UNITS:
        raise ValueError(f"Cannot cluster more than {MAX_UNITS} units.")
    spark = texts.sparkSession
    # Memory is bounded by the number of distinct pairs, but aggregation work grows with the corpus.
    n_buckets = bucket_count(spark, max(2 * min(n_tokens, n_units**2), n_tokens // 16))
    blocks = RecordBlocks(spark, min(n_buckets, n_units), "i8", "i8")

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = (
            np.unique_counts(first << 32 | second)
            for first, second in get_bigrams(batches)
        )
        for keys, counts in sum_by_key(pairs, blocks.chunk_records):
            first, second = keys >> 32, keys & 0xFFFFFFFF
            for unit, neighbour in ((first, 2 * second), (second, 2 * first + 1)):
                yield blocks.pack(
                    unit % blocks.n_buckets, unit << 32 | neighbour, counts
                )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        [(keys, counts)] = sum_by_key(blocks.unpack(batches))
        starts, lengths = find_runs(keys >> 32)
        packed = [
            as_binary(values, lengths) for values in (keys.astype(np.uint32), counts)
        ]
        return pa.record_batch(
            [keys[starts] >> 32, *packed], ["unit", "neighbours", "counts"]
        )

    partial_counts = texts.mapInArrow(emit_partial_counts, RECORD_BLOCK_SCHEMA)
    return pin(
        blocks.per_bucket(
            partial_counts,
            merge_counts,
            "unit bigint, neighbours binary, counts binary",
        )
    )


def cluster(
    neighbours: DataFrame, n_units: int, n_classes: int, max_rounds: int
) -> Clustering:
    """Return the best clustering within `max_rounds`. Each round may reassign half the units."""
    classes = 1 + np.arange(n_units) % (n_classes - 1)
    classes[BOUNDARY] = BOUNDARY
    history = [_count_transitions(neighbours, classes, n_classes)]
    for round_index in range(max_rounds):
        reassign = functools.partial(_exchange, before=history[-1], turn=round_index)
        updates = neighbours.mapInArrow(reassign, "unit bigint, class bigint").toArrow()
        classes = classes.copy()
        classes[updates["unit"].to_numpy()] = updates["class"].to_numpy()
        history.append(_count_transitions(neighbours, classes, n_classes))
        if (
            round_index
            and history[-1].mutual_information() - history[-3].mutual_information()
            < _TOLERANCE
        ):
            break
    return max(history, key=Clustering.mutual_information)


def _iter_units(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for unit, neighbours, counts in zip(
            batch["unit"].to_pylist(), *batch.columns[1:]
        ):
            neighbour_keys = np.frombuffer(neighbours.as_buffer(), np.uint32)
            yield unit, neighbour_keys, np.frombuffer(counts.as_buffer(), np.int64)


def _count_by_class(
    neighbour_keys: np.ndarray, counts: np.ndarray, classes: np.ndarray, n_classes: int
) -> Columns:
    """Return a unit's successor counts and predecessor counts, aggregated by class."""
    bins = 2 * classes[neighbour_keys >> 1] + (neighbour_keys & 1)
    return list(np.bincount(bins, counts, 2 * n_classes).reshape(n_classes, 2).T)


def _count_transitions(
    neighbours: DataFrame, classes: np.ndarray, n_classes: int
) -> Clustering:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transitions = np.zeros((n_classes, n_classes))
        for unit, neighbour_keys, counts in _iter_units(batches):
            transitions[classes[unit]] += _count_by_class(
                neighbour_keys, counts, classes, n_classes
            )[0]
        yield pa.record_batch(
            {"counts": as_binary(transitions.ravel(), [transitions.size])}
        )

    partial_counts, _ = from_binary(
        neighbours.mapInArrow(count_partition, "counts binary").toArrow()["counts"],
        float,
    )
    return Clustering(
        classes, partial_counts.reshape(-1, n_classes, n_classes).sum(axis=0)
    )


def _exchange(
    batches: Iterator[pa.RecordBatch], before: Clustering, turn: int
) -> Iterator[pa.RecordBatch]:
    classes = before.classes.copy()
    transitions = before.transitions.copy()
    is_eligible = mix64(np.arange(len(classes))) % 2 == turn % 2
    for unit, neighbour_keys, counts in _iter_units(batches):
        if unit == BOUNDARY or not is_eligible[unit]:
            continue
        outgoing, incoming = _count_by_class(
            neighbour_keys, counts, classes, len(transitions)
        )
        current = classes[unit]
        self_loops = counts[neighbour_keys == 2 * unit].sum()
        outgoing[current] -= self_loops
        incoming[current] -= self_loops
        _shift(transitions, current, -outgoing, -incoming, -self_loops)
        gains = _log_likelihood_gains(transitions, outgoing, incoming, self_loops)
        gains[BOUNDARY] = -np.inf
        classes[unit] = (
            current if gains[current] >= gains.max() - 1e-6 else gains.argmax()
        )
        _shift(transitions, classes[unit], outgoing, incoming, self_loops)
    reassigned = np.flatnonzero(classes != before.classes)
    yield pa.record_batch({"unit": reassigned, "class": classes[reassigned]})


def _shift(
    transitions: np.ndarray,
    target: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> None:
    transitions[target] += outgoing
    transitions[:, target] += incoming
    transitions[target, target] += self_loops


def _log_likelihood_gains(
    transitions: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the change in log-likelihood from adding an unassigned unit to each class."""

    def x_log_x_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
        return _x_log_x(counts + increment) - _x_log_x(counts)

    diagonal = transitions.diagonal()
    return (
        x_log_x_delta(transitions[:, outgoing > 0], outgoing[outgoing > 0]).sum(axis=1)
        + x_log_x_delta(transitions[incoming > 0].T, incoming[incoming > 0]).sum(axis=1)
        # The diagonal entry receives the outgoing, incoming and self-loop counts at once.
        + x_log_x_delta(diagonal, outgoing + incoming + self_loops)
        - x_log_x_delta(diagonal, outgoing)
        - x_log_x_delta(diagonal, incoming)
        - 2
        * x_log_x_delta(transitions.sum(axis=1) + incoming, outgoing.sum() + self_loops)
    )


def _x_log_x(values: np.ndarray) -> np.ndarray:
    return values * np.log(np.maximum(values, 1e-300))
