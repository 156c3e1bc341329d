"""Exact top-k by sparse dot product over one inverted index, with block-max WAND pruning.

Following Ding and Suel (2011), a document is fully scored only if its upper bound reaches the
current k-th best score. The bound uses the maximum of the document's block in each unread posting
list. The check is vectorized over all documents instead of advancing cursors one at a time.
"""

import numpy as np

from namesake.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)

_BLOCK_SIZE = 64
# Round scores so that identical documents tie regardless of floating-point summation order.
_DECIMALS = 6
_ROUNDING_TOLERANCE = 10.0**-_DECIMALS
# Seeking to one document in a posting list costs about as much as scanning this many postings.
_SEEK_COST = 2


class BlockMaxIndex:
    """Concatenated posting lists of (document, positive impact), each sorted by document.

    A list is considered long if it averages at least one posting per block. For each block, long
    lists store the maximum impact, the offset of the first posting and a document bitmap, which
    allows constant-time seeks.
    """

    def __init__(
        self,
        n_documents: int,
        lengths: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
    ):
        self.n_blocks = max(-(-n_documents // _BLOCK_SIZE), 1)
        self.lengths = lengths
        self.starts = lengths_to_offsets(lengths)
        self.documents, self.impacts = documents, impacts

        long_list_ids = np.flatnonzero(lengths >= self.n_blocks)
        self.row_of_list = np.full(len(lengths), -1, dtype=np.int32)
        self.row_of_list[long_list_ids] = np.arange(len(long_list_ids))
        shape = (len(long_list_ids), self.n_blocks)
        self.block_max = np.zeros(shape)
        self.block_start = np.zeros(shape, dtype=np.int64)
        self.block_bits = np.zeros(shape, dtype=np.uint64)
        for chunk in np.array_split(long_list_ids, 1 + len(documents) // 200_000):
            self._describe_blocks(chunk)

    def _describe_blocks(self, list_ids: np.ndarray) -> None:
        postings = concat_ranges(self.starts[list_ids], self.lengths[list_ids])
        rows = self.row_of_list[list_ids][parent_indices(self.lengths[list_ids])]
        blocks, bits = np.divmod(self.documents[postings], _BLOCK_SIZE)
        run_starts, _ = find_runs(rows, blocks)
        cells = rows[run_starts], blocks[run_starts]
        self.block_max[cells] = np.maximum.reduceat(self.impacts[postings], run_starts)
        self.block_start[cells] = postings[run_starts]
        self.block_bits[cells] = np.add.reduceat(
            np.uint64(1) << bits.astype(np.uint64), run_starts
        )

    def top(
        self, list_ids: np.ndarray, weights: np.ndarray, k: int, min_score: float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` documents scoring above 0 and at least `min_score`, and their scores.

        The query consists of distinct posting lists, each with a positive weight. Ties are broken
        by lowest document index.
        """
        is_long = self.row_of_list[list_ids] >= 0
        scores = self._read(list_ids[~is_long], weights[~is_long])
        length_order = np.flatnonzero(is_long)[
            np.argsort(self.lengths[list_ids[is_long]])
        ]
        list_ids = list_ids[length_order]
        weights = weights[length_order]
        threshold = max(
            min_score or self._first_threshold(scores, list_ids, weights, k),
            _ROUNDING_TOLERANCE,
        )

        # Scan more lists only while that is cheaper than seeking candidates in every unread list.
        while True:
            unread_bounds = weights @ self.block_max[self.row_of_list[list_ids]]
            block_thresholds = threshold - 0.75 * _ROUNDING_TOLERANCE - unread_bounds
            candidates = np.flatnonzero(
                scores.reshape(-1, _BLOCK_SIZE) >= block_thresholds[:, None]
            )
            step = max(len(list_ids) // 2, 4)
            if (
                _SEEK_COST * len(candidates) * len(list_ids)
                <= self.lengths[list_ids[:step]].sum()
            ):
                break
            scores += self._read(list_ids[:step], weights[:step])
            list_ids = list_ids[step:]
            weights = weights[step:]

        exact_scores = (
            scores[candidates] + self._seek(candidates, list_ids, weights)
        ).round(_DECIMALS)
        top_indices = np.flatnonzero(exact_scores >= threshold)
        top_indices = top_indices[
            np.argsort(-exact_scores[top_indices], kind="stable")[:k]
        ]
        return candidates[top_indices], exact_scores[top_indices]

    def _first_threshold(
        self, scores: np.ndarray, list_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> float:
        """Return a lower bound on the k-th best score, using the top documents from short lists."""
        if len(scores) < 4 * k:
            return 0.0
        top_docs = np.argpartition(-scores, 4 * k - 1)[: 4 * k]
        return (
            np.sort(scores[top_docs] + self._seek(top_docs, list_ids, weights))[-k]
            - _ROUNDING_TOLERANCE
        )

    def _read(self, list_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scan the given posting lists and return their contribution to every document's score."""
        lengths = self.lengths[list_ids]
        postings = concat_ranges(self.starts[list_ids], lengths)
        contributions = self.impacts.take(postings) * np.repeat(weights, lengths)
        scores = np.bincount(
            self.documents.take(postings), contributions, self.n_blocks * _BLOCK_SIZE
        )
        return scores.astype(np.float64, copy=False)

    def _seek(
        self, documents: np.ndarray, list_ids: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the score contribution of long posting lists for a small set of documents."""
        blocks, bits = np.divmod(documents, _BLOCK_SIZE)
        cells = (
            self.row_of_list[list_ids, None].astype(np.int64) * self.n_blocks + blocks
        )
        # Shift the document's bit into the sign bit, leaving only earlier documents' bits below it.
        shifted_bits = self.block_bits.take(cells) << (_BLOCK_SIZE - 1 - bits).astype(
            np.uint64
        )
        postings = self.block_start.take(cells) + np.bitwise_count(shifted_bits) - 1
        return weights @ np.where(
            shifted_bits.view(np.int64) < 0, self.impacts.take(postings), 0
        )
