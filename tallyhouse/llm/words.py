"""Vectorized hashing of words and other text spans over a batch of texts."""

import re

import numpy as np

# Matches the same tokens as ``TokenizedTexts``: runs of Unicode letters and digits.
WORD_PATTERN = re.compile(r"[^\W_]+")

# Odd 64-bit constants from SplitMix64.
HASH_BASE = 0x9E3779B97F4A7C15
MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * MIX_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def decode_lowercase(text: bytes) -> str:
    return text.decode(errors="replace").lower()


class RollingHash:
    """Polynomial rolling hash that uses prefix sums to hash any span in constant time, independent of position."""

    def __init__(self, symbols: np.ndarray):
        powers = np.full(len(symbols) + 1, HASH_BASE, np.uint64).cumprod()
        self._sums = np.zeros(len(powers), np.uint64)
        np.cumsum(symbols * powers[:-1], out=self._sums[1:])
        self._inverse_powers = powers[::-1] * np.uint64(
            pow(HASH_BASE, -len(powers), 2**64)
        )

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def sliding(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of ``width`` symbols, ordered by start offset."""
        return self.of(slice(0, max(len(self._sums) - width, 0)), slice(width, None))


class TokenizedTexts:
    """Lowercased word tokens for a batch of texts, in order. ``owners`` holds the text index of each token."""

    def __init__(self, texts: list[bytes]):
        decoded_texts = [decode_lowercase(text) for text in texts]
        code_points = np.frombuffer(
            " ".join(["", *decoded_texts, ""]).encode("utf-32-le"), np.uint32
        )
        is_alnum = np.strings.isalnum(
            np.arange(code_points.max() + 1, dtype=np.uint32).view("U1")
        )
        boundaries = np.flatnonzero(np.diff(is_alnum.take(code_points))) + 1
        self._starts = boundaries[::2].copy()
        self._ends = boundaries[1::2].copy()
        self._spans = RollingHash(code_points)
        self.counts = np.diff(
            np.searchsorted(
                self._starts, np.cumsum([0, *(len(text) + 1 for text in decoded_texts)])
            )
        )
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        return self._spans.of(self._starts, self._ends)

    def prefixes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and ``length``-character prefix hash of every token longer than ``length``."""
        token_indices = np.flatnonzero(self._ends - self._starts > length)
        starts = self._starts[token_indices]
        return self.owners[token_indices], self._spans.of(starts, starts + length)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every ``width``-word shingle that lies within a single text."""
        hashes = RollingHash(self.hashes()).sliding(width)
        text_indices = self.owners[: len(hashes)]
        is_same_text = text_indices == self.owners[width - 1 :]
        return text_indices[is_same_text], hashes[is_same_text]


class HashSet:
    """Sorted, deduplicated hashes with a Bloom-style prefilter, optimized for lookups that mostly miss."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes.astype(np.uint64))
        self._mask = np.uint64(
            (1 << min(max(len(self.hashes).bit_length() + 6, 16), 25)) - 1
        )
        self._maybe = np.zeros(int(self._mask) + 1, bool)
        self._maybe[self._slots(self.hashes)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``hashes`` that are in the set, and their positions in ``self.hashes``."""
        candidates = np.flatnonzero(self._maybe.take(self._slots(hashes)))
        positions = np.minimum(
            np.searchsorted(self.hashes, hashes[candidates]), len(self.hashes) - 1
        )
        is_match = self.hashes[positions] == hashes[candidates]
        return candidates[is_match], positions[is_match]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & self._mask).view(np.int64)
