"""Vectorized word splitting and hashing for text batches, without a Python object per word."""

import itertools
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from namesake.llm.ragged import (
    lengths_to_offsets,
    from_binary,
    parent_indices,
    concat_ranges,
    find_runs,
    slices_by_weight,
)

# Process texts in slices of this size so that intermediate arrays fit in the CPU cache.
_SLICE_BYTES = 1 << 20
_SPACE = ord(" ")
# Mask n keeps the first n bytes of a little-endian 64-bit integer.
_LEADING_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def _build_translation_table(separators: str) -> bytes:
    source = string.ascii_uppercase + separators
    return bytes.maketrans(
        source.encode(), string.ascii_lowercase.ljust(len(source)).encode()
    )


# Byte translation tables that lowercase A-Z and map word separators to spaces.
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = _build_translation_table(
    string.whitespace + string.punctuation
)


class WordSpans(NamedTuple):
    """The words in a batch of texts, as UTF-8 byte spans. `counts` is the word count per text."""

    written: np.ndarray
    folded: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full lowercased word."""
        hashes = mix64(leading_bytes(self.folded, self.starts, self.lengths))
        long_words = np.flatnonzero(self.lengths > 8)
        n_chunks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_chunks)
        offsets = 8 * concat_ranges(1, n_chunks)
        starts = self.starts[word_idx] + offsets
        remaining = self.lengths[word_idx] - offsets
        chunks = leading_bytes(self.folded, starts, remaining)
        hashes[long_words] += np.add.reduceat(
            mix64(chunks ^ mix64(offsets)), lengths_to_offsets(n_chunks)[:-1]
        )
        return hashes + self.lengths.view(np.uint64)


def split_words(
    texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION
) -> WordSpans:
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    data, sizes = from_binary(terminated, np.uint8)
    raw_bytes = b"".join([b" ", data, b" " * 8])
    normalized = np.frombuffer(raw_bytes.translate(translation), np.uint8)
    in_word = normalized != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    counts = np.diff(np.searchsorted(starts, lengths_to_offsets(sizes) + 1))
    return WordSpans(
        np.frombuffer(raw_bytes, np.uint8), normalized, starts, lengths, counts
    )


class TermCounts(NamedTuple):
    """Each text's distinct `terms` (ascending), their `counts`, and its distinct term count."""

    terms: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray


def count_terms(terms: np.ndarray, n_terms: np.ndarray) -> TermCounts:
    """Count term frequencies per text from the flattened `terms`, sorting each text's in place."""
    offsets = lengths_to_offsets(n_terms)
    for start, end in itertools.pairwise(offsets.tolist()):
        terms[start:end].sort()
    run_starts, counts = find_runs(terms, parent_indices(n_terms))
    return TermCounts(
        terms[run_starts],
        counts.astype(np.uint32),
        np.diff(np.searchsorted(run_starts, offsets)),
    )


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes of each span as a uint64. `data` must end with eight padding bytes."""
    sliding_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return sliding_windows[starts] & _LEADING_BYTE_MASKS.take(lengths, mode="clip")


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def text_slices(texts: pa.Array, target_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about `target_bytes` bytes, counting each text as at least 256 bytes."""
    return slices_by_weight(
        np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 256), target_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `target_bytes` bytes of `text`."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], target_bytes):
            yield batch[row_slice]
