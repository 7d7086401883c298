"""A hierarchical index for Hamming distance search over fingerprints in Gray code order (Tang et al., 2015).

Adjacent fingerprints in Gray code order differ in few bits. Each node stores the bits shared by all fingerprints in its
subtree, so comparing two nodes gives a lower bound on the distance of every pair across their subtrees.
"""

from collections.abc import Iterator

import numpy as np

FAN_OUT = 4
# Number of node pairs expanded at a time. Batches are traversed depth-first to bound memory usage.
PAIR_BATCH_SIZE = 1 << 14
ALL_BITS = np.uint64(2**64 - 1)


class GrayTree:
    """A fingerprint tree stored by level, root first. ``masks`` marks shared bits and ``patterns`` holds their values."""

    def __init__(self, fingerprints: np.ndarray, height: int):
        self.patterns = [fingerprints]
        self.masks = [np.full(len(fingerprints), ALL_BITS)]
        ones, zeros = fingerprints, ~fingerprints
        for _ in range(height):
            group_starts = np.arange(0, len(ones), FAN_OUT)
            ones = np.bitwise_and.reduceat(ones, group_starts)
            zeros = np.bitwise_and.reduceat(zeros, group_starts)
            self.patterns.insert(0, ones)
            self.masks.insert(0, ones | zeros)


def find_hamming_pairs(
    left: np.ndarray, right: np.ndarray | None, max_distance: int, equal_bits: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all index pairs that are within ``max_distance`` and match on the bitmask ``equal_bits``.

    Both arrays must be non-empty and sorted in Gray code order. If ``right`` is None, ``left`` is self-joined: each
    pair is yielded once, and each fingerprint is also paired with itself.
    """
    height = 1
    while FAN_OUT**height < max(len(left), 0 if right is None else len(right)):
        height += 1
    left_tree = GrayTree(left, height)
    right_tree = left_tree if right is None else GrayTree(right, height)
    left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)

    stack = [(1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        a = (a[:, None] * FAN_OUT + left_offsets).ravel()
        b = (b[:, None] * FAN_OUT + right_offsets).ravel()
        is_valid = (
            (a < len(left_tree.masks[level]))
            & (b < len(right_tree.masks[level]))
            & ((a <= b) | (right is not None))
        )
        a, b = a[is_valid], b[is_valid]
        # A node's mask includes its ancestors' masks, so this covers all differences accumulated from the root.
        common_mask = left_tree.masks[level][a] & right_tree.masks[level][b]
        diff_bits = (
            left_tree.patterns[level][a] ^ right_tree.patterns[level][b]
        ) & common_mask
        is_candidate = (np.bitwise_count(diff_bits) <= max_distance) & (
            diff_bits & np.uint64(equal_bits) == 0
        )
        a, b = a[is_candidate], b[is_candidate]
        if level == height:
            yield a, b
        else:
            for start in range(0, len(a), PAIR_BATCH_SIZE):
                stack.append(
                    (
                        level + 1,
                        a[start : start + PAIR_BATCH_SIZE],
                        b[start : start + PAIR_BATCH_SIZE],
                    )
                )
