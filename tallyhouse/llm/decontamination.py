"""Detect short benchmark items in long documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is a poor proxy for containment when set sizes differ (Zhu et al., 2016).
Items are therefore partitioned by size, and each partition is searched with overlapping windows twice its maximum item
size. This converts the containment threshold into a minimum Jaccard similarity, which determines how many hashes the
partition needs. Candidates are prefiltered on shingle hashes and then verified against the actual words. The search
only scans the corpus and writes out nothing but matches.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    map_text_slices,
    find_run_starts,
    spread,
    to_utf8_bytes,
)
from tallyhouse.llm.frames import saved, checkpoint_with_metrics, unique_column_name
from tallyhouse.llm.words import (
    HASH_BASE,
    WORD_PATTERN,
    HashSet,
    TokenizedTexts,
    decode_lowercase,
    mix64,
)

MATCHES_SCHEMA = "array<struct<item_id: long, containment: double>>"
MATCHES_ARROW_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])
)
# False negative probability for an item whose containment in a window is exactly at the threshold.
MISS_RATE = 1e-6
# Estimated index size per item: its text, shingle hashes and MinHash signature.
ITEM_BYTES_EXPR = "3 * length(text) + 2000"


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = 64 << 20,
) -> DataFrame:
    """Add ``benchmark_matches`` (item_id and containment, sorted by item) and ``contaminated`` (true if any match).

    Containment is the fraction of an item's distinct shingles that occur anywhere in the document; an item matches if
    it is at least ``threshold``. Words are lowercased runs of letters and digits, so matching ignores punctuation and
    whitespace. The benchmark is indexed in blocks of about ``block_bytes``. Each additional block costs another scan of
    the documents, and the matches from those scans are joined back once, with a digest of the text as the join key.

    Documents and items that are null or shorter than one shingle never match. Duplicate items are reported once, while
    identical item texts with different ids (including null) are reported once per id. All document rows are returned,
    including duplicates, and input columns with the same name as an output column are overwritten. If the benchmark is
    empty, no document is flagged.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    items = benchmark.select(
        F.col(item_id_col).cast("long").alias("id"),
        to_utf8_bytes(item_text_col).alias("text"),
    ).distinct()
    items, metrics = checkpoint_with_metrics(
        items, "benchmark-items", bytes=f"sum({ITEM_BYTES_EXPR})"
    )
    num_blocks = math.ceil((metrics["bytes"] or 1) / block_bytes)

    def match_block(block: int) -> Column:
        rows = items.filter(
            F.pmod(F.xxhash64("id", "text"), num_blocks) == block
        ).collect()
        index = ContainmentIndex(
            [row.id for row in rows],
            [bytes(row.text) for row in rows],
            shingle_words,
            threshold,
        )
        return map_text_slices(index.matches, MATCHES_SCHEMA, text_col)

    matches = match_block(0)
    digest_col = unique_column_name(docs, "digest")
    extra_col = unique_column_name(docs, "further")
    if num_blocks > 1:
        docs = docs.withColumn(
            digest_col, F.unhex(F.sha2(to_utf8_bytes(text_col), 256))
        )
        scans = (
            docs.select(digest_col, F.explode(match_block(block)).alias(extra_col))
            for block in range(1, num_blocks)
        )
        hits = reduce(
            DataFrame.union,
            (saved(scan.distinct(), "benchmark-hits") for scan in scans),
        )
        hits_by_digest = saved(
            hits.groupBy(digest_col).agg(F.collect_list(extra_col).alias(extra_col)),
            "benchmark-matches",
        )
        docs, matches = docs.join(hits_by_digest, digest_col, "left"), F.concat(
            matches, F.coalesce(extra_col, F.array())
        )
    docs = docs.withColumn("benchmark_matches", F.sort_array(matches)).drop(
        digest_col, extra_col
    )
    return docs.withColumn("contaminated", F.size("benchmark_matches") > 0)


@dataclass(frozen=True)
class SizePartition:
    """An inverted index from MinHash values to items with at most ``stride`` shingles.

    It is searched in windows of two strides using the first ``hashes`` permutations. ``items[bounds[i] : bounds[i + 1]]``
    holds the items whose signature contains the i-th value in ``minima``.
    """

    stride: int
    hashes: int
    minima: HashSet
    bounds: np.ndarray
    items: np.ndarray

    def items_with(self, positions: np.ndarray) -> np.ndarray:
        """Return the distinct items whose signature contains any value at the given positions in ``minima``."""
        hit_idx, offsets = spread(self.bounds[positions + 1] - self.bounds[positions])
        return np.unique(self.items[self.bounds[positions[hit_idx]] + offsets])


class ContainmentIndex:
    """A MinHash index over one block of benchmark items, partitioned by shingle count in powers of two."""

    def __init__(
        self,
        ids: Sequence[int | None],
        texts: Sequence[bytes],
        width: int,
        threshold: float,
    ):
        self._ids = ids
        self._texts = texts
        self._width = width
        self._threshold = threshold
        shingles = [
            np.unique(TokenizedTexts([text]).shingles(width)[1]) for text in texts
        ]
        sizes = np.array([len(item_shingles) for item_shingles in shingles], np.int64)
        strides = np.array(
            [1 << int(size - 1).bit_length() if size else 0 for size in sizes], np.int64
        )
        self._shingles = np.concatenate([np.zeros(0, np.uint64), *shingles])
        self._sizes = sizes
        self._starts = np.cumsum(sizes) - sizes
        self._partitions = []
        for stride in np.unique(strides[strides > 0]).tolist():
            members = np.flatnonzero(strides == stride)
            min_size = sizes[members].min()
            min_jaccard = (
                threshold * min_size / (2 * stride + (1 - threshold) * min_size)
            )
            num_hashes = math.ceil(math.log(MISS_RATE) / math.log(1 - min_jaccard))
            multipliers = _permutation_multipliers(num_hashes)[:, None]
            minhashes = np.concatenate(
                [(multipliers * shingles[item]).min(axis=1) for item in members]
            )
            minhash_set = HashSet(minhashes)
            order = np.argsort(minhashes)
            bounds = np.append(
                np.searchsorted(minhashes[order], minhash_set.hashes), len(order)
            )
            self._partitions.append(
                SizePartition(
                    stride,
                    num_hashes,
                    minhash_set,
                    bounds,
                    members[order // num_hashes],
                )
            )

    def matches(self, texts: list[bytes]) -> pa.Array:
        """Return, for each text, the candidate items whose exact containment meets the threshold."""
        row_indices, shingles = TokenizedTexts(texts).shingles(self._width)
        bounds = np.searchsorted(row_indices, np.arange(len(texts) + 1))
        candidates_by_row: dict[int, list[int]] = {}
        for row, items in self._candidates(row_indices, shingles):
            for item in self._screened(
                items, shingles[bounds[row] : bounds[row + 1]]
            ).tolist():
                candidates_by_row.setdefault(row, []).append(item)
        results: list[list[tuple]] = [[] for _ in texts]
        for row, items in candidates_by_row.items():
            doc_shingles = self._exact_shingles(texts[row])
            for item in items:
                item_shingles = self._exact_shingles(self._texts[item])
                if (
                    containment := len(item_shingles & doc_shingles)
                    / len(item_shingles)
                ) >= self._threshold:
                    results[row].append((self._ids[item], containment))
        return pa.array(results, MATCHES_ARROW_TYPE)

    def _candidates(
        self, row_indices: np.ndarray, shingles: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each partition, yield ``(row, items)`` for texts and items that share a MinHash value.

        Windows may span text boundaries. MinHash values are deduplicated per text before the item lookup, so for a
        phrase shared by thousands of items and windows the cost is O(items + windows) rather than O(items * windows).
        """
        if not (len(shingles) and self._partitions):
            return
        stride, max_stride = self._partitions[0].stride, self._partitions[-1].stride
        padded = np.pad(
            shingles, (0, -len(shingles) % max_stride + max_stride), mode="edge"
        )
        shingles_by_cell = np.ascontiguousarray(padded.reshape(-1, stride).T)
        multipliers = _permutation_multipliers(
            max(partition.hashes for partition in self._partitions)
        )
        cell_minhashes = np.stack(
            [(shingles_by_cell * multiplier).min(axis=0) for multiplier in multipliers]
        )
        for partition in self._partitions:
            while stride < partition.stride:
                cell_minhashes, stride = (
                    np.minimum(cell_minhashes[:, ::2], cell_minhashes[:, 1::2]),
                    2 * stride,
                )
            signatures = cell_minhashes[: partition.hashes]
            collisions, positions = partition.minima.find(
                np.minimum(signatures[:, :-1], signatures[:, 1:]).ravel()
            )
            windows, num_minhashes = collisions % (signatures.shape[1] - 1), len(
                partition.minima.hashes
            )
            first_row, last_row = (
                row_indices.take(idx, mode="clip")
                for idx in (windows * stride, (windows + 2) * stride - 1)
            )
            hit_idx, offsets = spread(last_row - first_row + 1)
            rows, positions = np.divmod(
                np.unique(
                    (first_row[hit_idx] + offsets) * num_minhashes + positions[hit_idx]
                ),
                num_minhashes,
            )
            starts = find_run_starts(rows)
            yield from zip(
                rows[starts].tolist(),
                map(partition.items_with, np.split(positions, starts)[1:]),
                strict=True,
            )

    def _screened(self, items: np.ndarray, doc_hashes: np.ndarray) -> np.ndarray:
        """Return the items whose containment in ``doc_hashes``, computed on shingle hashes, meets the threshold."""
        item_idx, offsets = spread(self._sizes[items])
        is_present = np.isin(
            self._shingles[self._starts[items[item_idx]] + offsets], doc_hashes
        )
        return items[
            np.bincount(item_idx, is_present, len(items)) / self._sizes[items]
            >= self._threshold
        ]

    def _exact_shingles(self, text: bytes) -> set[tuple[str, ...]]:
        words = WORD_PATTERN.findall(decode_lowercase(text))
        return set(
            zip(*(words[offset:] for offset in range(self._width)), strict=False)
        )


def _permutation_multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each of which defines a permutation of the 64-bit hash space."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * np.uint64(HASH_BASE)
    ) | np.uint64(1)
