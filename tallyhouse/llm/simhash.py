"""Near-duplicate detection by SimHash, using a Gray-order hierarchical index for exact Hamming distance search.

Fingerprints within ``d`` bits agree on ``k`` of ``d + k`` bit blocks (Manku et al., 2007). Distinct fingerprints are
therefore indexed in one layout (block permutation) per choice of ``k`` prefix blocks, sorted by Gray rank and split
into bounded-size segments. Segments are the index's upper nodes: Spark pairs those that share a prefix and whose common
bits are within the distance, and tasks search each pair. ``k`` grows with the corpus to limit random prefix collisions.
A large cluster of similar fingerprints increases the number of segments, never their maximum size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.batches import map_text_slices, find_run_starts
from tallyhouse.llm.components import connected_components, union_find
from tallyhouse.llm.frames import (
    id_nulls_last,
    deduplicate_by_keys,
    saved,
    checkpoint_with_metrics,
    unique_column_name,
)
from tallyhouse.llm.gray_index import find_hamming_pairs

SEED = 42
SEGMENT_SCHEMA = "layout int, first long, last long, pattern long, mask long, codes array<long>, nodes array<long>"
BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
# Cost model: searching this many fingerprints with the same prefix is assumed to cost as much as one extra sort.
CANDIDATES_PER_SORT = 256


@dataclass(frozen=True)
class Layouts:
    """Permutations that use ``leading`` of ``max_distance + leading`` equal-size blocks as the prefix.

    Remainder bits stay at the end.
    """

    max_distance: int
    leading: int

    @classmethod
    def cheapest(cls, max_distance: int, num_fingerprints: int) -> "Layouts":
        """Return the layouts with the lowest estimated cost.

        More prefix blocks mean more layouts to sort but fewer random collisions in each. Recall is unaffected.
        """
        candidates = (cls(max_distance, leading) for leading in range(1, 7))
        return min(
            candidates,
            key=lambda c: c.count
            * (CANDIDATES_PER_SORT + (num_fingerprints >> c.leading_bits)),
        )

    @property
    def count(self) -> int:
        return math.comb(self.max_distance + self.leading, self.leading)

    @property
    def block_bits(self) -> int:
        return 64 // max(self.max_distance + self.leading, 2)

    @property
    def leading_bits(self) -> int:
        return self.leading * self.block_bits

    def arrange(self, fingerprints: DataFrame) -> DataFrame:
        """Return ``layout``, ``node`` and the permuted ``code`` for every fingerprint in every layout."""
        blocks = range(self.max_distance + self.leading)
        bits = self.block_bits
        orders = (
            [*prefix, *(b for b in blocks if b not in prefix)]
            for prefix in combinations(blocks, self.leading)
        )
        exploded = fingerprints.select(
            "*", F.posexplode(F.array(*map(F.lit, orders))).alias("layout", "blocks")
        )
        extracted = (
            f"shiftrightunsigned(code, {64 - bits} - blocks[{i}] * {bits}) & {2**bits - 1}L"
            for i in blocks
        )
        shifted = (
            f"shiftleft({block}, {64 - bits - i * bits})"
            for i, block in enumerate(extracted)
        )
        remainder = f"(code & {2 ** (64 - len(blocks) * bits) - 1}L)"
        return exploded.selectExpr(
            "layout", "node", f"{' | '.join(shifted)} | {remainder} AS code"
        )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    Text is split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in more than half of the XXH64
    hashes of the space-joined shingles, including duplicates. A text shorter than a shingle is treated as one shingle.
    A null text or one without words has fingerprint 0.
    """
    return map_text_slices(partial(_compute_fingerprints, shingle_words), "long", text)


def cluster_by_simhash(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    segment_size: int = 4096,
    leading_blocks: int | None = None,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (16 hex digits), ``component_id`` and ``text_hash`` (Spark's xxhash64).

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest id in the
    connected component. Null and empty texts have fingerprint 0 and are linked like any other. Duplicate rows get the
    same result. A null id is treated as the largest long, and components with the same smallest id are merged. Empty
    input returns an empty DataFrame.

    ``leading_blocks`` only affects performance; by default it is derived from the number of distinct fingerprints.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    if leading_blocks is not None and not 1 <= leading_blocks <= 32:
        raise ValueError("leading_blocks must be from 1 to 32")
    fingerprints = docs.select(
        F.col(id_col).alias("id"),
        simhash(text_col, shingle_words).alias("code"),
        F.xxhash64(text_col).alias("text_hash"),
    )
    fingerprints = saved(fingerprints, "simhash-fingerprints")
    distinct, metrics = checkpoint_with_metrics(
        fingerprints.groupBy("code").agg(F.min(id_nulls_last("id")).alias("node")),
        "simhash-distinct",
    )
    layouts = (
        Layouts(max_distance, leading_blocks)
        if leading_blocks
        else Layouts.cheapest(max_distance, metrics["rows"])
    )
    segments = saved(
        _build_segments(layouts.arrange(distinct), segment_size), "simhash-index"
    )
    links = _build_segment_pairs(segments, layouts).mapInArrow(
        partial(_find_spanning_links, layouts), "node long, parent long"
    )
    components = connected_components(saved(links, "simhash-links"))
    labels = distinct.join(components, "node", "left").selectExpr(
        "code", "coalesce(component, node) AS component_id"
    )
    return fingerprints.join(labels, "code").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        "component_id",
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **settings
) -> DataFrame:
    """Keep one row per :func:`cluster_by_simhash` cluster: the one with the smallest id, with all its columns."""
    clusters = cluster_by_simhash(docs, id_col=id_col, text_col=text_col, **settings)
    key_col = unique_column_name(docs, "keeper")
    hash_col = unique_column_name(docs, "digest")
    canonical = clusters.filter(id_nulls_last(id_col) == F.col("component_id"))
    canonical = canonical.select(
        F.col("component_id").alias(key_col), F.col("text_hash").alias(hash_col)
    )
    keyed_docs = docs.withColumns(
        {key_col: id_nulls_last(id_col), hash_col: F.xxhash64(text_col)}
    )
    return deduplicate_by_keys(
        keyed_docs.join(canonical, [key_col, hash_col], "left_semi"), key_col, hash_col
    ).drop(key_col, hash_col)


def _compute_fingerprints(width: int, texts: list[bytes]) -> pa.Array:
    codes = np.zeros((len(texts), 8), np.uint8)
    bin_offsets = np.arange(8) * 256
    for row, text in enumerate(texts):
        if words := text.lower().split():
            shingles = zip(
                *(words[offset:] for offset in range(min(width, len(words)))),
                strict=False,
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
            )
            byte_counts = np.bincount(
                (hashes.view(np.uint8).reshape(-1, 8) + bin_offsets).ravel(),
                minlength=8 * 256,
            )
            codes[row] = np.packbits(
                byte_counts.reshape(8, 256) @ BYTE_TO_BITS > len(hashes) / 2,
                bitorder="little",
            )
    return pa.array(codes.view("<i8").ravel())


def _build_segments(permuted: DataFrame, size: int) -> DataFrame:
    ranked = permuted.withColumn("gray_rank", F.col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "gray_rank", F.expr(f"gray_rank ^ shiftrightunsigned(gray_rank, {shift})")
        )
    ordered = ranked.repartitionByRange("layout", "gray_rank").sortWithinPartitions(
        "layout", "gray_rank"
    )
    return ordered.mapInArrow(partial(_split_into_segments, size), SEGMENT_SCHEMA)


def _split_into_segments(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        layouts = batch["layout"].to_numpy()
        codes = batch["code"].to_numpy()
        starts = np.union1d(find_run_starts(layouts), np.arange(0, len(codes), size))
        offsets = np.append(starts, len(codes)).astype(np.int32)
        common_ones = np.bitwise_and.reduceat(codes, starts)
        common_zeros = np.bitwise_and.reduceat(~codes, starts)
        yield pa.record_batch(
            {
                "layout": layouts[starts],
                "first": codes[starts],
                "last": codes[offsets[1:] - 1],
                "pattern": common_ones,
                "mask": common_ones | common_zeros,
                "codes": pa.ListArray.from_arrays(offsets, codes),
                "nodes": pa.ListArray.from_arrays(offsets, batch["node"]),
            }
        )


def _build_segment_pairs(segments: DataFrame, layouts: Layouts) -> DataFrame:
    """Return each segment on its own, plus every pair of segments that may contain a match.

    Equal prefixes are contiguous in Gray order, so only a segment's first and last prefix can occur in another segment.
    """
    boundary_prefixes = (
        F.shiftrightunsigned(bound, 64 - layouts.leading_bits)
        for bound in ("first", "last")
    )
    prefix = F.explode(F.array_distinct(F.array(*boundary_prefixes))).alias("front")
    left = segments.select("layout", prefix, "first", "pattern", "mask")
    right = left.toDF("layout", "front", "other", "other_pattern", "other_mask")
    is_candidate = f"first < other AND bit_count((pattern ^ other_pattern) & mask & other_mask) <= {layouts.max_distance}"
    pairs = (
        left.join(right, ["layout", "front"])
        .filter(is_candidate)
        .select("layout", "first", "other")
    )
    members = segments.select("layout", "first", "codes", "nodes")
    other_members = members.toDF("layout", "other", "other_codes", "other_nodes")
    paired = pairs.join(members, ["layout", "first"]).join(
        other_members, ["layout", "other"]
    )
    return paired.unionByName(members, allowMissingColumns=True)


def _find_spanning_links(
    layouts: Layouts, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each segment pair for matches and yield a spanning forest of them.

    Each node emits at most one link per pair, to the smallest node in its component, however many matches it has.
    """
    prefix_mask = 2**64 - 2 ** (64 - layouts.leading_bits)
    for batch in batches:
        for row in range(len(batch)):
            codes, nodes = (
                batch[name][row].values.to_numpy() for name in ("codes", "nodes")
            )
            other_codes, other_nodes = None, nodes
            if batch["other"][row].is_valid:
                other_codes = (
                    batch["other_codes"][row].values.to_numpy().view(np.uint64)
                )
                other_nodes = batch["other_nodes"][row].values.to_numpy()
            ids, inverse = np.unique(
                np.concatenate([nodes, other_nodes]), return_inverse=True
            )
            roots = indices = np.arange(len(ids))
            for left, right in find_hamming_pairs(
                codes.view(np.uint64), other_codes, layouts.max_distance, prefix_mask
            ):
                roots = union_find(roots, inverse[left], inverse[len(nodes) + right])
            yield pa.record_batch(
                {"node": ids[roots != indices], "parent": ids[roots[roots != indices]]}
            )
