"""Sparse suffix sorting of a byte buffer using polynomial hashes.

Prefix hashes test two substrings for equality in constant time, and a binary search over the length finds the
longest common prefix (LCP) of two suffixes; the next byte determines their order. A mergesort uses this
comparison, vectorised over all merges of one level. The result is then verified against the bytes, and the
sort is retried with another base if a hash collision made it incorrect.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from reviewmill.llm.words import positions_within_groups

# A prime small enough for the product of two hashes to fit in 64 bits.
MODULUS = 2**31 - 1
FIRST_BASE = 911_382_323


class SuffixArray(NamedTuple):
    """Sorted suffix indices (``order``) and each one's LCP length with its predecessor in its group (``shared``)."""

    order: np.ndarray
    shared: np.ndarray

    def longest_matches(self) -> np.ndarray:
        """Return each suffix's maximum LCP length with any other suffix in its group."""
        return self._by_suffix(np.maximum(self.shared, np.append(self.shared[1:], 0)))

    def classes(self, length: int) -> np.ndarray:
        """Return an equivalence class id per suffix, equal within a group if the first ``length`` bytes match."""
        return self._by_suffix(np.cumsum(self.shared < length))

    def _by_suffix(self, by_rank: np.ndarray) -> np.ndarray:
        values = np.empty_like(by_rank)
        values[self.order] = by_rank
        return values


class _Suffixes:
    """Suffixes truncated to ``lengths`` bytes, compared pairwise by index."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ):
        self.data = data
        self.starts = starts
        self.lengths = lengths
        powers = np.ones(1, np.int64)
        while len(powers) <= len(data):
            remaining = len(data) + 1 - len(powers)
            powers = np.append(
                powers, powers[:remaining] * pow(base, len(powers), MODULUS) % MODULUS
            )
        self.prefixes = np.append(0, np.cumsum(data * powers[:-1] % MODULUS))
        self.scales = powers[starts]

    def common_extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        low = np.zeros(len(left), np.int64)
        high = np.minimum(self.lengths[left], self.lengths[right])
        while (low < high).any():
            middle = (low + high + 1) // 2
            hashes_match = self._hashes(
                left, middle, self.scales[right]
            ) == self._hashes(right, middle, self.scales[left])
            low = np.where(hashes_match, middle, low)
            high = np.where(hashes_match, high, middle - 1)
        return low

    def in_order(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Return whether, after the common prefix, the left suffix ends or has a smaller byte than the right."""
        return (lcp == self.lengths[left]) | (
            self._bytes_at(left, lcp) < self._bytes_at(right, lcp)
        )

    def really_share(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> bool:
        offsets = positions_within_groups(lcp)
        left_bytes, right_bytes = (
            self.data[np.repeat(self.starts[side], lcp) + offsets]
            for side in (left, right)
        )
        return np.array_equal(left_bytes, right_bytes)

    def _hashes(
        self, suffixes: np.ndarray, lengths: np.ndarray, scales: np.ndarray
    ) -> np.ndarray:
        starts = self.starts[suffixes]
        return (
            (self.prefixes[starts + lengths] - self.prefixes[starts])
            % MODULUS
            * scales
            % MODULUS
        )

    def _bytes_at(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        byte_values = self.data.take(
            self.starts[suffixes] + offsets, mode="clip"
        ).astype(np.int64)
        return np.where(offsets < self.lengths[suffixes], byte_values, -1)


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_sizes: np.ndarray,
    first_base: int = FIRST_BASE,
) -> SuffixArray:
    """Sort the suffixes ``data[start : start + length]`` within each contiguous group."""
    non_first_ranks = np.flatnonzero(positions_within_groups(group_sizes))
    for base in count(first_base):
        suffixes = _Suffixes(data, starts, lengths, base)
        order = _mergesort(suffixes, group_sizes)
        left = order[non_first_ranks - 1]
        right = order[non_first_ranks]
        lcp = suffixes.common_extensions(left, right)
        if (
            suffixes.really_share(left, right, lcp)
            and suffixes.in_order(left, right, lcp).all()
        ):
            lcp_array = np.zeros(len(starts), np.int64)
            lcp_array[non_first_ranks] = lcp
            return SuffixArray(order, lcp_array)


def _mergesort(suffixes: _Suffixes, group_sizes: np.ndarray) -> np.ndarray:
    """Run a bottom-up mergesort, shifting each left-run suffix past the right-run suffixes that sort before it."""
    position = positions_within_groups(group_sizes)
    group_end = np.repeat(np.cumsum(group_sizes), group_sizes)
    indices = np.arange(len(position))
    order, width = indices, 1
    while width < group_sizes.max(initial=0):
        next_run = indices - position % width + width
        left_indices = np.flatnonzero(
            (position // width % 2 == 0) & (next_run < group_end)
        )
        low = next_run[left_indices]
        high = np.minimum(next_run + width, group_end)[left_indices]
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            left = order[left_indices[active]]
            right = order[middle]
            is_ordered = suffixes.in_order(
                left, right, suffixes.common_extensions(left, right)
            )
            high[active[is_ordered]], low[active[~is_ordered]] = (
                middle[is_ordered],
                middle[~is_ordered] + 1,
            )

        merged = np.full(len(order), -1)
        # A hash collision can make comparisons inconsistent; the running maximum keeps the target indices distinct.
        merged[left_indices + np.maximum.accumulate(low) - next_run[left_indices]] = (
            order[left_indices]
        )
        merged[merged < 0] = np.delete(order, left_indices)
        order, width = merged, 2 * width
    return order
