"""Segmentation lattices over a fixed subword vocabulary, with forward-backward sums over all segmentations."""

import base64
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import spread

# Longer words are split into chunks. With BYTE_SCALE applied per byte, this prevents float64 underflow and overflow.
MAX_WORD_BYTES = 63
BYTE_SCALE = 1e4


class PieceTrie:
    """A trie over a byte-level vocabulary. A piece's ID is its node ID, and every single byte is a piece.

    Node IDs are assigned in breadth-first order, so a child's ID is the rank of its edge in a bitmap of all edges.
    """

    def __init__(self, pieces: Iterable[bytes]):
        vocab = {*pieces, *(bytes([byte]) for byte in range(256))}
        nodes = sorted(
            {piece[:end] for piece in vocab for end in range(len(piece) + 1)},
            key=lambda n: (len(n), n),
        )
        node_ids = {node: node_id for node_id, node in enumerate(nodes)}
        edges = np.array([node_ids[node[:-1]] << 8 | node[-1] for node in nodes[1:]])
        self.is_piece = np.array([node in vocab for node in nodes])
        self.lengths = np.array([len(node) for node in nodes], np.int16)
        self._edges = np.zeros(4 * len(nodes), np.uint64)
        np.bitwise_or.at(
            self._edges, edges >> 6, np.uint64(1) << (edges & 63).astype(np.uint64)
        )
        self._before = np.append(
            0, np.cumsum(np.bitwise_count(self._edges), dtype=np.int32)
        ).astype(np.int32)

    @classmethod
    def from_ranks_file(cls, path: str) -> "PieceTrie":
        """Load a tiktoken ranks file, which has one base64-encoded piece and its rank per line."""
        return cls(
            base64.b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
            if line
        )

    def step(
        self, nodes: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``nodes`` that have a child for their symbol, and the IDs of those children."""
        bitmap_indices = nodes.astype(np.int64) << 2 | symbols >> 6
        prefix_bits = self._edges.take(bitmap_indices) << (63 - (symbols & 63))
        matched = np.flatnonzero(prefix_bits.view(np.int64) < 0)
        return matched, self._before.take(bitmap_indices[matched]) + np.bitwise_count(
            prefix_bits[matched]
        )


class Lattice:
    """The segmentation lattice for a batch of words, each prefixed with a space.

    Methods take ``weights[piece, model]``: the piece's probability times ``BYTE_SCALE`` to the power of its length.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        offsets = np.frombuffer(words.buffers()[1], np.int32)[
            words.offset : words.offset + len(words) + 1
        ]
        data = np.frombuffer(words.buffers()[2], np.uint8)
        word_ids, chunk_indices = spread(-(-np.diff(offsets) // MAX_WORD_BYTES))
        starts = offsets[word_ids] + chunk_indices * MAX_WORD_BYTES
        lengths = np.minimum(offsets[word_ids + 1] - starts, MAX_WORD_BYTES) + 1
        # Sort by descending length so the words long enough to reach ``pos`` are always the first ``_reaching[pos]``.
        order = np.argsort(-lengths.astype(np.int8), kind="stable")
        self._words, self._count, self._lengths, starts = (
            word_ids[order],
            len(words),
            lengths[order],
            starts[order],
        )
        self._reaching = np.append(np.cumsum(np.bincount(lengths)[::-1])[::-1], 0)
        symbols = [
            data[starts[:count] + pos] for pos, count in enumerate(self._reaching[2:-1])
        ]
        self._arcs = list(
            _arcs(trie, [np.full(len(starts), ord(" "), np.uint8), *symbols])
        )

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return log-likelihoods marginalised over all segmentations, indexed by ``[word, model]``."""
        log_probs = np.log(self._totals(self._forward(weights))) - self._lengths[
            :, None
        ] * np.log(BYTE_SCALE)
        return np.stack(
            [np.bincount(self._words, column, self._count) for column in log_probs.T],
            axis=1,
        )

    def expected_counts(
        self, weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts for one model using forward-backward, weighted by ``word_counts``."""
        forward = self._forward(weights)
        scale = word_counts[self._words] / self._totals(forward)
        backward = [
            np.where(self._lengths[:count] == pos, scale[:count], 0)
            for pos, count in enumerate(self._reaching)
        ]
        counts = np.zeros(len(weights))
        for start, end, words, pieces in reversed(self._arcs):
            suffix_weights = weights[pieces] * backward[end][words]
            backward[start][words] += suffix_weights
            np.add.at(counts, pieces, forward[start][words] * suffix_weights)
        return counts

    def _forward(self, weights: np.ndarray) -> list[np.ndarray]:
        """Run the forward pass, returning the total weight of all paths to each position, by position and word."""
        forward = [
            np.zeros((count, *weights.shape[1:])) for count in self._reaching[:-1]
        ]
        forward[0] += 1
        for start, end, words, pieces in self._arcs:
            if len(words) == self._reaching[end]:
                forward[end] += forward[start][: len(words)] * weights.take(
                    pieces, axis=0
                )
            else:
                prefix_weights = forward[start].take(words, axis=0) * weights.take(
                    pieces, axis=0
                )
                forward[end][words] = forward[end].take(words, axis=0) + prefix_weights
        return forward

    def _totals(self, forward: list[np.ndarray]) -> np.ndarray:
        return np.concatenate(
            [
                forward[pos][self._reaching[pos + 1] :]
                for pos in reversed(range(len(forward)))
            ]
        )


def _arcs(
    trie: PieceTrie, symbols: list[np.ndarray]
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(start, end, word indices, piece IDs)`` for the words that match a vocabulary piece on each span."""
    for start in range(len(symbols)):
        words = np.arange(len(symbols[start]))
        nodes = np.zeros(len(words), np.int32)
        for pos in range(start, len(symbols)):
            num_active = np.searchsorted(words, len(symbols[pos]))
            matched, nodes = trie.step(
                nodes[:num_active], symbols[pos].take(words[:num_active])
            )
            if not len(matched):
                break
            words = words[matched]
            terminal_indices = np.flatnonzero(trie.is_piece.take(nodes))
            yield start, pos + 1, words[terminal_indices], nodes[terminal_indices]
