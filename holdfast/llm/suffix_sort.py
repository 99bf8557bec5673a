"""Suffix sorting with O(log n) comparisons, using polynomial prefix hashes and binary search."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.llm.batches import offsets_to_parent_indices

HASH_BASE = 0x9E3779B97F4A7C15

# Takes two arrays of positions and a limit per pair, and returns each pair's longest common extension length.
Extension = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class SuffixArray(NamedTuple):
    """The sorted suffix order, and each suffix's longest common prefix (LCP) length with its in-group predecessor."""

    order: np.ndarray
    common: np.ndarray


class PrefixHashes:
    """Polynomial hashes of every prefix of a byte array, with an odd base and modulo 2^64.

    Any substring's hash can be computed in constant time and is independent of its position.
    """

    def __init__(self, data: np.ndarray, base: int = HASH_BASE):
        powers = np.cumprod(np.full(len(data) + 1, base, np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(powers[:0:-1] * data, out=self._sums[1:])
        self._powers = powers * np.uint64(pow(base, -len(data) - 3, 1 << 64))

    def of(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the hashes of the given substrings."""
        return (self._sums[starts + lengths] - self._sums[starts]) * self._powers[
            starts
        ]

    def of_all(self, length: int) -> np.ndarray:
        """Return the hashes of all substrings of the given length."""
        return (self._sums[length:] - self._sums[:-length]) * self._powers[:-length]

    def extension(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Estimate the LCP length for each pair of positions. A hash collision can only cause an overestimate."""
        lcp = np.zeros(len(limits), np.int64)
        for bit in reversed(range(int(limits.max(initial=0)).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), limits)
            lcp = np.where(
                self.of(left, candidate_lcp) == self.of(right, candidate_lcp),
                candidate_lcp,
                lcp,
            )
        return lcp


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_offsets: np.ndarray,
    base: int = HASH_BASE,
) -> SuffixArray:
    """Sort the suffixes given by ``starts`` and ``lengths`` within each group delimited by ``group_offsets``.

    The hash-based order is verified by comparing adjacent suffixes bytewise. If a hash collision caused an incorrect
    order, the sort falls back to bytewise comparison, so the result is always exact.
    """
    width = int(lengths.max(initial=0)) + 1
    windows = sliding_window_view(np.pad(data, (0, width)), width)

    def exact_extension(
        left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        is_mismatch = windows[left] != windows[right]
        is_mismatch[:, -1] = True
        return np.minimum(is_mismatch.argmax(axis=1), limits)

    def compare(
        extension: Extension, first: np.ndarray, second: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lcp = extension(
            starts[first], starts[second], np.minimum(lengths[first], lengths[second])
        )
        is_less = windows[starts[first], lcp] < windows[starts[second], lcp]
        return (lcp == lengths[first]) | (lcp < lengths[second]) & is_less, lcp

    successors = np.setdiff1d(np.arange(len(starts)), group_offsets, assume_unique=True)
    lcp = np.zeros(len(starts), np.int64)
    for extension in (PrefixHashes(data, base).extension, exact_extension):
        order = _merge_sort(
            group_offsets, lambda first, second: compare(extension, first, second)[0]
        )
        in_order, lcp[successors] = compare(
            exact_extension, order[successors - 1], order[successors]
        )
        if in_order.all():
            break
    return SuffixArray(order, lcp)


def _merge_sort(
    group_offsets: np.ndarray, in_order: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Run a stable bottom-up merge sort on all groups at once, placing right-run elements by binary search."""
    order = np.arange(group_offsets[-1])
    index_in_group = order - group_offsets[offsets_to_parent_indices(group_offsets)]
    run_length = 1
    while len(right := np.flatnonzero(index_in_group & run_length)):
        left_start = right - index_in_group[right] % (2 * run_length)
        left_rank = np.zeros(len(right), np.int64)
        for bit in reversed(range(run_length.bit_length())):
            active = np.flatnonzero(left_rank + (1 << bit) <= run_length)
            can_advance = in_order(
                order[left_start[active] + left_rank[active] + (1 << bit) - 1],
                order[right[active]],
            )
            left_rank[active[can_advance]] += 1 << bit
        # The running maximum is a no-op unless a hash collision has made comparisons inconsistent.
        targets = (
            right
            - run_length
            - left_start
            + np.maximum.accumulate(left_start + left_rank)
        )
        merged = np.empty_like(order)
        is_free = np.ones(len(order), dtype=bool)
        merged[targets], is_free[targets] = order[right], False
        merged[is_free] = order[index_in_group & run_length == 0]
        order, run_length = merged, 2 * run_length
    return order
