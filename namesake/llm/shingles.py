"""Build word shingle sets and partition them into segments for the pigeonhole filter."""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from namesake.llm.parcels import concat_parts
from namesake.llm.ragged import lengths_to_offsets, parent_indices, concat_ranges
from namesake.llm.words import count_terms, mix64, split_words, text_slices

# Each band has more segments than the filter needs, so probes can skip frequent and empty ones.
_SEGMENT_FACTOR, _EXTRA_SEGMENTS = 1.3, 16


class ShingleSets(NamedTuple):
    """Distinct 64-bit shingle hashes for a batch of texts, sorted ascending within each text."""

    values: np.ndarray
    sizes: np.ndarray

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two independent 64-bit digests of each set."""
        offsets = lengths_to_offsets(self.sizes)
        hash_arrays = (self.values, mix64(self.values))
        return tuple(
            np.diff(lengths_to_offsets(hashes.view(np.int64))[offsets])
            for hashes in hash_arrays
        )


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the set of hashed `width`-word shingles for each text.

    A text shorter than `width` words produces one shingle, and a text without words produces none.
    """
    return ShingleSets(
        *concat_parts(_hash_shingles(texts[rows], width) for rows in text_slices(texts))
    )


def _hash_shingles(texts: pa.Array, width: int) -> ShingleSets:
    words = split_words(texts)
    # Pad with zeros between texts so that shingles never cross a text boundary.
    offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1] + width, dtype=np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    rolling_hashes = np.zeros(offsets[-1], dtype=np.uint64)
    for shift in range(width):
        rolling_hashes *= np.uint64(0x9FB21C651E98DF25)
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    n_shingles = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    term_counts = count_terms(
        mix64(rolling_hashes[concat_ranges(offsets[:-1], n_shingles)]), n_shingles
    )
    return ShingleSets(term_counts.terms, term_counts.sizes)


class Segments(NamedTuple):
    """Sets partitioned into segments. An entry is a (set, band) pair with contiguous segments."""

    set_of_entry: np.ndarray
    band: np.ndarray
    needed: np.ndarray
    n_segments: np.ndarray
    # Per segment: the shingle count, and the sum of shingle hashes salted by band and position.
    fill: np.ndarray
    sums: np.ndarray
    # Concatenated shingle hashes of all segments.
    values: np.ndarray

    def subsets(self) -> np.ndarray:
        """Return each segment's signature, which matches across sets with the same shingles in it."""
        return mix64(self.sums)

    def deletions(self) -> np.ndarray:
        """Return, for each shingle, the signature of its segment with that shingle removed."""
        return mix64(np.repeat(self.sums, self.fill) - self.values)

    def total(self, segment_values: np.ndarray) -> np.ndarray:
        return np.diff(
            lengths_to_offsets(segment_values)[lengths_to_offsets(self.n_segments)]
        )


@dataclass(frozen=True)
class Similarity:
    """Match criterion: the Jaccard similarity of `width`-word shingles is at least `threshold`."""

    threshold: float = 0.75
    width: int = 5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and a shingle needs a word."
            )

    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def links(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        p, q = self._ratio()
        return q * intersection_size >= p * union_size

    def segments(self, sets: ShingleSets) -> Segments:
        """Partition each set into segments for every size band in which it could have a match.

        A pair belongs to band b if its larger set has more than 2^(b-1) and at most 2^b shingles.
        At threshold t, the symmetric difference of matching sets is at most (1-t)/(1+t) of their
        combined size, so a set that differs from an entry by at least `needed` shingles cannot
        match it in that band.
        """
        p, q = self._ratio()
        max_match_size = sets.sizes * q // p
        min_band = _size_band(sets.sizes)
        max_band = _size_band(max_match_size)
        n_bands = np.where(sets.sizes > 0, max_band - min_band + 1, 0)
        set_indices = parent_indices(n_bands)
        band = concat_ranges(min_band, n_bands)
        set_sizes = sets.sizes[set_indices]
        band_max_size = 1 << band
        required_probes = (q - p) * (
            set_sizes + np.minimum(max_match_size[set_indices], band_max_size)
        ) // (q + p) + 1
        segments_per_1024 = math.ceil(1024 * _SEGMENT_FACTOR * 2 * (q - p) / (q + p))
        n_segments = band_max_size * segments_per_1024 // 1024 + _EXTRA_SEGMENTS

        values = sets.values[
            concat_ranges(lengths_to_offsets(sets.sizes)[set_indices], set_sizes)
        ]
        segment_offsets = lengths_to_offsets(n_segments)
        segment_indices = (values >> 32).view(np.int64) * np.repeat(
            n_segments, set_sizes
        ) >> 32
        segment_indices += np.repeat(segment_offsets[:-1], set_sizes)
        segment_sizes = np.bincount(segment_indices, minlength=segment_offsets[-1])
        sums = np.diff(
            lengths_to_offsets(values.view(np.int64))[lengths_to_offsets(segment_sizes)]
        ).view(np.uint64)
        sums += mix64(concat_ranges(band << 32, n_segments))
        return Segments(
            set_indices, band, required_probes, n_segments, segment_sizes, sums, values
        )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)
