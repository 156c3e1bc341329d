"""Bin packing for a bounded group of items: best-fit decreasing, then swap-based local search."""

import bisect
from typing import NamedTuple

import numpy as np

from namesake.llm.ragged import concat_ranges, find_runs

NO_ITEM = -1


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin, assigning items longest first to the fullest bin that has room."""
    bins = np.empty(len(lengths), dtype=np.int64)
    open_bins: list[tuple[int, int]] = []
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if (best_fit_idx := bisect.bisect_left(open_bins, (length, 0))) < len(
            open_bins
        ):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item] = bin_id
        if free_space > length:
            bisect.insort(open_bins, (free_space - length, bin_id))
    return bins


def improve_by_swaps(
    lengths: np.ndarray, bins: np.ndarray, capacity: int
) -> np.ndarray:
    """Swap items between underfull bins until no swap increases the sum of squared bin loads.

    Each side of a swap has up to two items, which covers moves, one-for-one and two-for-one swaps.
    Every swap shifts load toward a fuller bin, so lightly loaded bins tend to become empty.
    """
    bins = bins.copy()
    while _run_swap_pass(
        _build_swap_candidates(lengths, bins, capacity), bins, capacity
    ):
        pass
    return bins


class _SwapCandidates(NamedTuple):
    """Sets of 0-2 items to swap out of underfull bins. `rest` is the bin's load without them."""

    bin: np.ndarray
    items: np.ndarray
    size: np.ndarray
    rest: np.ndarray


def _build_swap_candidates(
    lengths: np.ndarray, bins: np.ndarray, capacity: int
) -> _SwapCandidates:
    loads = np.bincount(bins, lengths).astype(np.int64)
    items = np.lexsort((lengths, bins))
    items = items[loads[bins[items]] < capacity]
    # Keep at most two items per bin and length; more would only produce duplicate candidates.
    items = items[concat_ranges(0, find_runs(bins[items], lengths[items])[1]) < 2]
    starts, counts = find_runs(bins[items])
    n_pairs = np.repeat(starts + counts - 1, counts) - np.arange(len(items))
    left = np.repeat(items, n_pairs)
    right = items[concat_ranges(np.arange(len(items)) + 1, n_pairs)]

    source_bins = bins[np.concatenate([items[starts], items, left])]
    swap_items = np.full((len(source_bins), 2), NO_ITEM)
    swap_items[len(starts) :, 0] = np.concatenate([items, left])
    swap_items[len(starts) + len(items) :, 1] = right
    sizes = np.where(swap_items == NO_ITEM, 0, lengths[swap_items]).sum(axis=1)
    return _SwapCandidates(source_bins, swap_items, sizes, loads[source_bins] - sizes)


def _run_swap_pass(
    candidates: _SwapCandidates, bins: np.ndarray, capacity: int
) -> bool:
    """Greedily apply up to one swap per bin, fullest first. Return whether `bins` was modified."""
    pool = _SwapCandidatePool(candidates, capacity)
    for receiver in np.argsort(
        -(candidates.rest + candidates.size), kind="stable"
    ).tolist():
        if (donor := pool.best_for(receiver)) is not None:
            for source, target in ((receiver, donor), (donor, receiver)):
                items = candidates.items[source]
                bins[items[items != NO_ITEM]] = candidates.bin[target]
                pool.changed.add(candidates.bin[target].item())
    return bool(pool.changed)


class _SwapCandidatePool:
    """Swap candidates from bins not yet modified in the current pass, queued by size.

    Swapping a candidate for a larger one increases the sum of squared loads if and only if the
    receiver's `rest` exceeds the donor's, so only the lowest-`rest` donor of each size is checked.
    """

    def __init__(self, candidates: _SwapCandidates, capacity: int):
        self.bin = candidates.bin.tolist()
        self.size = candidates.size.tolist()
        self.rest = candidates.rest.tolist()
        self.capacity = capacity
        self.changed: set[int] = set()
        self.hopeless: set[tuple[int, int]] = set()
        self.queues: dict[int, list[int]] = {}
        for candidate in np.argsort(-candidates.rest, kind="stable").tolist():
            self.queues.setdefault(self.size[candidate], []).append(candidate)
        self.least_rest = np.full(capacity + 1, capacity)
        np.minimum.at(self.least_rest, candidates.size, candidates.rest)

    def best_for(self, receiver: int) -> int | None:
        """Return the largest candidate in another bin that gives a feasible, improving swap."""
        size = self.size[receiver]
        rest = self.rest[receiver]
        if self.bin[receiver] in self.changed or (size, rest) in self.hopeless:
            return None
        gains = 1 + np.flatnonzero(
            self.least_rest[size + 1 : self.capacity - rest + 1] < rest
        )
        if not len(gains):
            self.hopeless.add((size, rest))
        for gain in gains[::-1].tolist():
            donor = self._first_in_queue(size + gain, self.bin[receiver])
            if donor is not None and self.rest[donor] < rest:
                return donor
        return None

    def _first_in_queue(self, size: int, excluded_bin: int) -> int | None:
        queue = self.queues[size]
        while queue and self.bin[queue[-1]] in self.changed:
            queue.pop()
        self.least_rest[size] = self.rest[queue[-1]] if queue else self.capacity
        available = (
            donor for donor in reversed(queue) if self.bin[donor] not in self.changed
        )
        return next(
            (donor for donor in available if self.bin[donor] != excluded_bin), None
        )
