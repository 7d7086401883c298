"""Suffix array and longest previous factors (LPF) for a single block of bytes (Crochemore and Ilie, 2008)."""

import numpy as np


class SuffixRanks:
    """Ranks of all suffixes by their first ``depth`` bytes, computed by prefix doubling.

    Each step sorts by a key that packs as many ranks from the previous step as fit in 63 bits. All steps are retained,
    because equal ranks at a step imply a common prefix of that step's length.
    """

    def __init__(self, data: np.ndarray, depth: int):
        self.depth, size = depth, len(data)
        self._steps = [
            (1, np.append(data.astype(np.int32) + 1, np.zeros(2 * depth, np.int32)))
        ]
        while (prev_length := self._steps[-1][0]) < depth:
            ranks = self._steps[-1][1]
            bits = max(int(ranks.max()).bit_length(), 1)
            length = min(prev_length * (63 // bits), depth)
            keys = np.zeros(size, np.int64)
            for offset in [
                *range(0, length - prev_length, prev_length),
                length - prev_length,
            ]:
                keys = keys << bits | ranks[offset : offset + size]
            order = np.argsort(keys)
            next_ranks = np.zeros_like(ranks)
            next_ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
            self._steps.append((length, next_ranks))

    def suffix_array(self, starts: np.ndarray) -> np.ndarray:
        """Return ``starts`` sorted by suffix rank."""
        return starts[np.argsort(self._steps[-1][1][starts])]

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair of distinct suffixes, capped at ``depth``."""
        final_ranks = self._steps[-1][1]
        lengths = np.where(final_ranks[left] == final_ranks[right], self.depth, 0)
        unresolved = np.flatnonzero(lengths == 0)
        for step, ranks in reversed(self._steps[:-1]):
            active = unresolved
            while len(active):
                active = active[
                    ranks[left[active] + lengths[active]]
                    == ranks[right[active] + lengths[active]]
                ]
                lengths[active] += step
        return lengths


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the longest match, capped at ``depth``, between each of ``starts`` and an earlier start.

    Returns match lengths and source positions, indexed by position. Unmatched positions have length 0 and source -1.
    The best earlier suffix is the nearest one on either side in suffix order, i.e. the previous or next smaller value
    in the suffix array.
    """
    ranks = SuffixRanks(data, depth)
    suffixes = ranks.suffix_array(starts.astype(np.int32))
    lengths = np.zeros(len(data), np.int32)
    sources = np.full(len(data), -1, np.int32)
    for ordered in (suffixes, suffixes[::-1]):
        nearest = previous_smaller_indices(ordered)
        later = ordered[nearest >= 0]
        earlier = ordered[nearest[nearest >= 0]]
        lcp = ranks.common_prefix(later, earlier)
        is_longer = lcp > lengths[later]
        lengths[later[is_longer]], sources[later[is_longer]] = (
            lcp[is_longer],
            earlier[is_longer],
        )
    return lengths, sources


def previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest smaller value to the left of each element, or -1 if there is none.

    Values must be distinct. Uses binary lifting over a sparse table of range minima.
    """
    sparse_table = [values]
    while (width := 1 << (len(sparse_table) - 1)) * 2 < len(values):
        sparse_table.append(
            np.minimum(sparse_table[-1][:-width], sparse_table[-1][width:])
        )
    left = np.arange(len(values))
    for level in reversed(range(len(sparse_table))):
        next_left = left - (1 << level)
        left = np.where(
            (next_left >= 0)
            & (sparse_table[level].take(next_left, mode="clip") > values),
            next_left,
            left,
        )
    return left - 1
