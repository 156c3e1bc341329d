"""Levenshtein distances of long texts.

Spark's `levenshtein` fills the dynamic programming (DP) matrix one cell at a time, so two texts of
a few thousand characters cost as much as ten thousand typical pairs. Those rare pairs use the
bit-parallel algorithm of Myers (1999) instead, which returns the same distance.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def bit_parallel_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance in code points, storing a DP column as two bit vectors."""
    shorter, longer = sorted((left, right), key=len)
    char_masks = defaultdict(int)
    for position, character in enumerate(longer):
        char_masks[character] |= 1 << position
    mask = (1 << len(longer)) - 1
    # Vertical deltas: bit i marks a change of +1 (v_pos) or -1 (v_neg) between rows i and i + 1.
    v_pos, v_neg = mask, 0
    for character in shorter:
        matches = char_masks[character]
        diag_zero = ((matches & v_pos) + v_pos) ^ v_pos | matches | v_neg
        h_pos = (v_neg | mask ^ (diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | mask ^ (diag_zero | h_pos)) & mask
        v_neg = h_pos & diag_zero & mask
    return len(shorter) + v_pos.bit_count() - v_neg.bit_count()


def levenshtein_distances(pairs: Column) -> Column:
    """Compute the distance for each text pair in an array, or null where either text is null."""

    @F.arrow_udf("array<int>")
    def long_text_distances(batch: pa.Array) -> pa.Array:
        text_pairs = batch.values.to_pylist()
        distances = [
            None if None in pair else bit_parallel_distance(*pair)
            for pair in text_pairs
        ]
        return pa.ListArray.from_arrays(batch.offsets, pa.array(distances, pa.int32()))

    return long_text_distances.asNondeterministic()(pairs)
