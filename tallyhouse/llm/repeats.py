"""Exact substring deduplication using longest previous factor (LPF) arrays.

A *window* is a substring of ``length`` bytes. Its *anchor* is its minimizer, the smallest hash among its shorter
substrings, so equal windows have equal anchors. A *chunk* is a run of consecutive windows with the same anchor. The
suffix array is partitioned by anchor: the bytes of chunks whose anchor occurs only once are never shuffled, and the
other chunks are colocated in a task that sorts their suffixes. Hashes are used only for partitioning; window equality
is always checked on the bytes.

A passage shared by much of the corpus produces a skewed anchor with too many chunks (flagged ``crowded``). These chunks
are deduplicated and then split again using anchors over longer substrings, which extend past the shared passage and
spread the chunks across partitions.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    find_run_starts,
    iter_text_slices,
    spread,
    to_utf8_bytes,
    rebatch_by_key,
)
from tallyhouse.llm.frames import id_nulls_last, saved, checkpoint_with_metrics
from tallyhouse.llm.suffix_order import longest_previous_factors
from tallyhouse.llm.words import RollingHash
from tallyhouse.operators.joins import lookup_join

# Documents are keyed by ID and text digest, which distinguishes different texts that share an ID.
DOCUMENT_KEY = ["doc", "digest"]
POSITION_KEY = [*DOCUMENT_KEY, "start"]
# ``recurs`` is false only if the anchor occurs once in the chunk, which rules out duplicate windows within it.
CHUNK_SCHEMA = "doc long, digest long, start int, size int, anchor long, recurs boolean"
# Byte range of a run of duplicate windows. ``later`` is true if they have an earlier copy, false if only later ones.
SPAN_SCHEMA = "doc long, digest long, start int, end int, later boolean"
HASH_SLICE_BYTES = 1 << 16
SORT_BATCH_BYTES = 1 << 16
CHUNKS_PER_BLOCK = 10_000
# Each time skewed chunks are split again, the number of candidate anchor positions per window shrinks by this factor.
NARROWING_FACTOR = 20


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 400,
    keep_first: bool = True,
    group_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``length`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ID, then by start offset within the text. With ``keep_first=False`` the first occurrence
    is also removed. Substrings may overlap, never cross document boundaries and are matched against the original input.
    ``group_bytes`` is an approximate limit on how much a task sorts at once.

    Returns one row per input row with its ID, ``n_bytes``, ``removed`` (maximal spans as start and exclusive end),
    ``kept`` (the remaining bytes) and ``text`` (``kept`` as a string, with U+FFFD where a removal split a character).
    Null text is treated as empty, and null IDs sort last. Rows with the same ID and text count as one document rather
    than as duplicates of each other, and get the same result. Empty input yields empty output.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    texts = docs.select(
        F.col(id_col).alias("id"),
        id_nulls_last(id_col).alias("doc"),
        to_utf8_bytes(text_col).alias("bytes"),
    )
    texts = texts.withColumn("digest", F.xxhash64("bytes"))
    spans = _find_repeated_spans(texts.drop("id"), length, group_bytes)
    removed = saved(
        _merge_spans(spans.filter("later") if keep_first else spans), "repeats-removed"
    )
    joined = texts.join(removed, DOCUMENT_KEY, "left").withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    return joined.withColumn("kept", _remove_spans("bytes", "removed")).select(
        F.col("id").alias(id_col),
        F.length("bytes").cast("long").alias("n_bytes"),
        "removed",
        "kept",
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def _find_repeated_spans(texts: DataFrame, length: int, group_bytes: int) -> DataFrame:
    anchor_range = length - length // 8
    chunks = _find_candidate_chunks(texts, length, anchor_range, group_bytes)
    span_dfs = []
    sortable_dfs = []
    while True:
        chunks, metrics = checkpoint_with_metrics(
            chunks, "repeats-pieces", crowded="count_if(crowded)"
        )
        sortable_dfs.append(chunks.filter("NOT crowded"))
        if not metrics["crowded"]:
            break
        distinct_chunks, duplicate_spans = _deduplicate_chunks(chunks.filter("crowded"))
        span_dfs.append(duplicate_spans)
        if anchor_range == 1:
            sortable_dfs.append(distinct_chunks)
            break
        anchor_range = math.ceil(anchor_range / NARROWING_FACTOR)
        subchunks = distinct_chunks.mapInArrow(
            partial(_split_into_chunks, length, anchor_range, True),
            f"{CHUNK_SCHEMA}, bytes binary",
        )
        chunks = _filter_shared_anchors(saved(subchunks, "repeats-recut"), group_bytes)
    all_chunks = reduce(
        DataFrame.union,
        [df.select(*POSITION_KEY, "anchor", "recurs", "bytes") for df in sortable_dfs],
    )
    shards = all_chunks.repartition("anchor").sortWithinPartitions(
        "anchor", *POSITION_KEY
    )
    return reduce(
        DataFrame.unionByName,
        span_dfs,
        shards.mapInArrow(partial(_find_shard_spans, length), SPAN_SCHEMA),
    )


def _find_candidate_chunks(
    texts: DataFrame, length: int, anchor_range: int, group_bytes: int
) -> DataFrame:
    """Return the chunks that may contain a repeated window. Their bytes are joined in only after anchors are counted."""
    long_texts = texts.filter(F.length("bytes") >= length).withColumn("start", F.lit(0))
    chunks = saved(
        long_texts.mapInArrow(
            partial(_split_into_chunks, length, anchor_range, False), CHUNK_SCHEMA
        ),
        "repeats-anchors",
    )
    chunk_array = F.sort_array(
        F.collect_list(F.struct("start", "size", "anchor", "recurs", "crowded"))
    )
    by_document = (
        _filter_shared_anchors(chunks, group_bytes)
        .groupBy(*DOCUMENT_KEY)
        .agg(chunk_array.alias("pieces"))
    )
    with_bytes = F.transform(
        "pieces",
        lambda c: c.withField("bytes", F.substring("bytes", c["start"] + 1, c["size"])),
    )
    return texts.join(by_document, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, F.inline(with_bytes)
    )


def _filter_shared_anchors(chunks: DataFrame, group_bytes: int) -> DataFrame:
    """Keep chunks whose anchor occurs more than once, flagging groups larger than ``group_bytes`` as ``crowded``."""
    anchor_stats = chunks.groupBy("anchor").agg(
        F.sum(1 + F.col("recurs").cast("int")).alias("occurrences"),
        F.sum("size").alias("total"),
    )
    shared_anchors = anchor_stats.filter("occurrences > 1").selectExpr(
        "anchor", f"total > {group_bytes} AS crowded"
    )
    return lookup_join(chunks, shared_anchors, ["anchor"], "inner")


def _deduplicate_chunks(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct chunk, and the spans of all chunks that have a duplicate."""
    position = F.struct(*POSITION_KEY)
    groups = chunks.groupBy("anchor", "bytes").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    groups = saved(groups, "repeats-twins")
    duplicates = chunks.join(groups.filter("first != last"), ["anchor", "bytes"])
    end = F.col("start") + F.col("size")
    is_later = position != F.col("first")
    spans = duplicates.select(*POSITION_KEY, end.alias("end"), is_later.alias("later"))
    return (
        groups.select("first.*", "anchor", F.lit(True).alias("recurs"), "bytes"),
        spans,
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans per document.

    Starts and ends are sorted independently, so there is a gap wherever a start is greater than the previous end.
    """
    bounds = spans.groupBy(*DOCUMENT_KEY).agg(
        *(F.sort_array(F.collect_list(c)).alias(f"{c}s") for c in ("start", "end"))
    )
    starts_sql = "filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1))"
    ends_sql = (
        "filter(ends, (end, i) -> i = size(ends) - 1 OR end < get(starts, i + 1))"
    )
    return bounds.selectExpr(
        *DOCUMENT_KEY,
        f"zip_with({starts_sql}, {ends_sql}, (start, end) -> struct(start, end)) AS removed",
    )


def _remove_spans(bytes_col: str, spans_col: str) -> Column:
    """Return the bytes outside the spans. The string cast preserves them and lets ``array_join`` copy each only once."""
    gap_starts = f"array_prepend({spans_col}.end, 0)"
    gap_ends = f"array_append({spans_col}.start, length({bytes_col}))"
    gaps = f"zip_with({gap_starts}, {gap_ends}, (a, b) -> string(substring({bytes_col}, a + 1, b - a)))"
    return F.expr(
        f"IF(size({spans_col}) = 0, {bytes_col}, binary(array_join({gaps}, '')))"
    )


def _split_into_chunks(
    length: int, anchor_range: int, with_bytes: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts of at least ``length`` bytes into chunks, with ``anchor_range`` candidate anchor positions per window."""
    for batch in batches:
        parts, chunk_bytes = [], []
        for first_row, texts in iter_text_slices(batch["bytes"], HASH_SLICE_BYTES):
            rows, offsets, sizes, anchors, recurs = _compute_chunks(
                texts, length, anchor_range
            )
            parts.append((first_row + rows, offsets, sizes, anchors, recurs))
            if with_bytes:
                chunk_bytes += [
                    texts[row][start : start + size]
                    for row, start, size in zip(rows, offsets, sizes, strict=True)
                ]
            if len(chunk_bytes) >= CHUNKS_PER_BLOCK or first_row + len(texts) == len(
                batch
            ):
                rows, offsets, sizes, anchors, recurs = map(
                    np.concatenate, zip(*parts, strict=True)
                )
                columns = {name: batch[name].take(rows) for name in DOCUMENT_KEY}
                columns |= {
                    "start": batch["start"].to_numpy()[rows] + offsets,
                    "size": sizes,
                }
                columns |= {"anchor": anchors, "recurs": recurs}
                yield pa.record_batch(
                    columns
                    | (
                        {"bytes": pa.array(chunk_bytes, pa.binary())}
                        if with_bytes
                        else {}
                    )
                )
                parts, chunk_bytes = [], []


def _compute_chunks(
    texts: list[bytes], length: int, anchor_range: int
) -> tuple[np.ndarray, ...]:
    """Return each chunk's text index, offset, size, anchor and ``recurs`` flag.

    Chunk size is capped, so periodic text is split even though it has a single anchor.
    """
    hashes = (
        RollingHash(np.frombuffer(b"".join(texts), np.uint8))
        .sliding(length - anchor_range + 1)
        .view(np.int64)
    )
    min_hashes, width = hashes, 1
    while width < anchor_range:
        step = min(width, anchor_range - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    text_bounds = np.cumsum([0, *map(len, texts)])
    last_windows = text_bounds[1:] - length
    run_bounds = np.unique(
        np.concatenate(
            [find_run_starts(min_hashes), text_bounds[:-1], last_windows + 1]
        )
    )
    rows = np.searchsorted(text_bounds, run_bounds[:-1], side="right") - 1
    max_windows = 2 * anchor_range
    run_ids, index_in_run = spread(
        np.where(
            run_bounds[:-1] <= last_windows[rows],
            -(-np.diff(run_bounds) // max_windows),
            0,
        )
    )
    rows = rows[run_ids]
    starts = run_bounds[run_ids] + index_in_run * max_windows
    sizes = np.minimum(run_bounds[run_ids + 1] - starts, max_windows) + length - 1

    anchors = min_hashes[starts]
    sorted_hashes = np.sort(hashes[hashes <= anchors.max()])
    recurs = (
        np.searchsorted(sorted_hashes, anchors, side="right")
        - np.searchsorted(sorted_hashes, anchors)
        > 1
    )
    return (
        rows,
        (starts - text_bounds[rows]).astype(np.int32),
        sizes.astype(np.int32),
        anchors,
        recurs,
    )


def _find_shard_spans(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans from chunks sorted by anchor and position. Identical chunks enter the suffix array once."""
    for block in rebatch_by_key(batches, "anchor", CHUNKS_PER_BLOCK):
        block = block.take(
            reduce(
                np.union1d,
                (find_run_starts(block[name].to_numpy()) for name in POSITION_KEY),
            )
        )
        encoded = block["bytes"].combine_chunks().dictionary_encode()
        codes = encoded.indices.to_numpy()
        sizes = pc.binary_length(block["bytes"]).to_numpy()
        _, first_rows, counts = np.unique(codes, return_index=True, return_counts=True)
        dup_rows = np.flatnonzero(counts[codes] > 1)
        span_parts = [
            (
                dup_rows,
                np.zeros(len(dup_rows), int),
                sizes[dup_rows],
                dup_rows != first_rows[codes[dup_rows]],
            )
        ]

        for rows in _batch_candidate_chunks(
            first_rows, block["anchor"].to_numpy(), block["recurs"].to_numpy(), sizes
        ):
            for chunk_ids, starts, ends, is_later in _find_repeated_runs(
                encoded.dictionary.take(codes[rows]).to_pylist(), length
            ):
                span_parts.append(
                    (rows[chunk_ids], starts, ends, np.full(len(chunk_ids), is_later))
                )
        rows, starts, ends, is_later = map(
            np.concatenate, zip(*span_parts, strict=True)
        )
        offsets = block["start"].to_numpy()[rows]
        spans = {
            "start": (offsets + starts).astype(np.int32),
            "end": (offsets + ends).astype(np.int32),
            "later": is_later,
        }
        yield pa.record_batch(
            {name: block[name].to_numpy()[rows] for name in DOCUMENT_KEY} | spans
        )


def _batch_candidate_chunks(
    rows: np.ndarray, anchors: np.ndarray, recurs: np.ndarray, sizes: np.ndarray
) -> list[np.ndarray]:
    """Group the distinct chunks that may still have a match into cache-sized batches, keeping each anchor together."""
    group_sizes = np.diff(find_run_starts(anchors[rows]), append=len(rows))
    rows = rows[(np.repeat(group_sizes, group_sizes) > 1) | recurs[rows]]
    group_starts = find_run_starts(anchors[rows])
    batch_starts = group_starts[
        find_run_starts(np.cumsum(sizes[rows])[group_starts] // SORT_BATCH_BYTES)
    ]
    return np.split(rows, batch_starts)[1:]


def _find_repeated_runs(
    chunks: list[bytes], length: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bool]]:
    """Yield (chunk indices, starts, ends, is_later) for runs of windows with an earlier copy, then for their sources."""
    data = np.frombuffer(b"".join(chunks), np.uint8)
    chunk_bounds = np.cumsum([0, *map(len, chunks)])
    chunk_ids, offsets = spread(np.diff(chunk_bounds) - length + 1)
    windows = chunk_bounds[chunk_ids] + offsets
    factors, sources = longest_previous_factors(data, windows, length)
    is_source = np.zeros(len(data), bool)
    is_source[sources[factors == length]] = True
    for is_later, mask in (
        (True, factors[windows] == length),
        (False, is_source[windows]),
    ):
        starts = find_run_starts(2 * chunk_ids + mask)
        last_indices = (np.append(starts[1:], len(mask)) - 1)[mask[starts]]
        yield chunk_ids[last_indices], offsets[starts[mask[starts]]], offsets[
            last_indices
        ] + length, is_later
