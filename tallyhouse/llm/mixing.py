"""Mix data sources according to target weights using a low-discrepancy schedule.

Each source is treated as a stream of words: its documents are shuffled once per epoch, concatenated and split into
fixed-size blocks. Slots are assigned to sources by mapping the van der Corput sequence through the cumulative weights,
so any contiguous range of the mix approximates the weights. A source's n-th slot receives its n-th block.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import deduplicate_by_keys, saved, unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Limited because source weights are computed on the driver and the resulting plan is broadcast.
MAX_SOURCES = 200_000

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixPlan:
    """The plan for a data mix. ``row`` is a unique input row ID and ``content`` is a hash of id, source and text.

    ``documents``: one row per input row, with columns row, id, content, source, size, source_size and target.
    ``pieces``: one row per document segment in a block, with columns position (0-based block index in the mix), offset
    (within the block), row, id, content, epoch (0-based), first_word (0-based) and words.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled from each document across all epochs."""
        taken_df = self.pieces.groupBy("row").agg(F.sum("words").alias("taken"))
        return self.documents.join(taken_df, "row", "left").fillna(0, "taken")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    volume: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``volume`` times the corpus word count across sources and schedule it in blocks of ``block_words``.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a function that receives all
    sources in code point order, null last. Each source is capped at ``max_epochs`` epochs, and any shortfall is
    redistributed to the other sources by weight. Each source contributes its target rounded to the nearest word, so
    only its last block can be partial and only its last document can be truncated.

    Null is treated as a source of its own. Null and empty texts have size 0 and are never sampled; long texts span
    multiple blocks. Duplicate rows and rows with a null id are treated as ordinary documents. The order depends only on
    ``seed`` and the row contents. Empty input produces an empty mix. Raises ``ValueError`` if there are more than
    ``MAX_SOURCES`` sources.
    """
    sizes_df = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        _content_digest(id_col, source_col, text_col).alias("content"),
        F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size"),
    )
    sizes_df = saved(sizes_df, "mix-sizes")
    source_plan = _plan_sources(sizes_df, weights, volume, max_epochs)
    sources_df = F.broadcast(docs.sparkSession.createDataFrame(source_plan))
    documents_df = sizes_df.join(sources_df, F.col("source").eqNullSafe(F.col("name")))
    slots_df = build_source_schedule(
        docs.sparkSession, -(-source_plan["quota"].to_numpy() // block_words)
    )
    pieces_df = _split_into_blocks(
        _assign_stream_offsets(documents_df, seed), block_words
    ).join(slots_df, ["stream", "rank"])
    return MixPlan(
        documents_df.select(
            "row", "id", "content", "source", "size", "source_size", "target"
        ),
        pieces_df.select(
            "position", "offset", "row", "id", "content", "epoch", "first_word", "words"
        ),
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    **settings,
) -> DataFrame:
    """Apply :func:`plan_mix` and return one row per sampled document and epoch, truncating text at the source's quota.

    Adds or replaces ``position``, ``offset``, ``epoch``, ``taken`` (words sampled in that epoch), ``size``,
    ``source_size`` and ``target``. Sort by ``position`` and ``offset`` to get the mix order. Documents that are not
    sampled are dropped.
    """
    plan = plan_mix(
        docs,
        weights,
        id_col=id_col,
        text_col=text_col,
        source_col=source_col,
        **settings,
    )
    samples_df = plan.pieces.groupBy("row", "epoch").agg(
        F.min("position").alias("position"),
        F.min_by("offset", "position").alias("offset"),
        F.sum("words").alias("taken"),
    )
    added_cols = [
        "position",
        "offset",
        "epoch",
        "taken",
        "size",
        "source_size",
        "target",
    ]
    join_key = unique_column_name(docs, "content")
    samples_df = samples_df.join(plan.documents, "row").select(
        F.col("content").alias(join_key), *added_cols
    )
    deduped_df = deduplicate_by_keys(
        docs.withColumn(join_key, _content_digest(id_col, source_col, text_col)).drop(
            *added_cols
        ),
        join_key,
    )
    words_with_whitespace = F.regexp_extract_all(
        text_col, F.lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    truncated_text = F.array_join(
        F.slice(words_with_whitespace, 1, F.col("taken").cast("int")), ""
    )
    text = F.when(F.col("taken") < F.col("size"), truncated_text).otherwise(
        F.col(text_col)
    )
    return (
        deduped_df.join(samples_df, join_key).drop(join_key).withColumn(text_col, text)
    )


def allocate_with_caps(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over a cap to entries below theirs."""
    allocations = np.zeros(len(weights))
    active = weights > 0
    while active.any():
        allocations[active] = (
            (total - allocations[~active].sum())
            * weights[active]
            / weights[active].sum()
        )
        over_cap = active & (allocations > caps)
        if not over_cap.any():
            break
        allocations[over_cap], active = caps[over_cap], active & ~over_cap
    return allocations


def build_source_schedule(spark: SparkSession, block_counts: np.ndarray) -> DataFrame:
    """Build ``block_counts[stream]`` slots per stream, with ``position`` in the mix, ``stream`` and ``rank`` within it.

    The first ``2**bits`` van der Corput points are exactly the multiples of ``2**-bits``. Aligning the cumulative
    weights to that grid and skipping out-of-range points gives each stream exactly the requested number of slots.
    """
    bounds = np.concatenate([[0], np.cumsum(block_counts)]).astype(np.int64)
    bits = int(bounds[-1]).bit_length()
    return spark.range(1 << bits).mapInArrow(
        partial(_slots, bounds, bits), "position long, stream long, rank long"
    )


def _slots(
    bounds: np.ndarray, bits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indices = batch["id"].to_numpy()
        points = sum(
            ((indices >> bit & 1) << (bits - 1 - bit) for bit in range(bits)),
            np.zeros_like(indices),
        )
        points = points[points < bounds[-1]]
        streams = np.searchsorted(bounds, points, side="right") - 1
        ranks = _count_earlier_below(
            points, bounds[streams + 1], bits
        ) - _count_earlier_below(points, bounds[streams], bits)
        yield pa.record_batch(
            {
                "position": _count_earlier_below(points, bounds[-1], bits),
                "stream": streams,
                "rank": ranks,
            }
        )


def _count_earlier_below(
    points: np.ndarray, limit: np.ndarray, bits: int
) -> np.ndarray:
    """Count the earlier sequence points below ``limit`` for each point, so slots can be ranked without a sort.

    Each set bit of a point corresponds to an evenly spaced set of earlier points: those with the same lower bits and
    that bit cleared.
    """
    count = np.zeros_like(points)
    for bit in range(bits):
        low_bits = points & ((1 << bit) - 1)
        stride = 2 << bit
        count += (points >> bit & 1) * ((limit - low_bits + stride - 1) // stride)
    return count


def _content_digest(id_col: str, source_col: str, text_col: str) -> Column:
    text_hash = F.xxhash64(text_col).alias("text")
    key_struct = F.struct(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), text_hash
    )
    return F.unhex(F.md5(F.to_json(key_struct)))


def _plan_sources(
    sizes_df: DataFrame, weights: Weights, volume: float, max_epochs: int
) -> pa.Table:
    totals_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("size"), F.count("*").alias("docs")
    )
    source_rows = (
        totals_df.orderBy(F.col("source").asc_nulls_last())
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(source_rows) > MAX_SOURCES:
        raise ValueError(
            f"More than {MAX_SOURCES} sources; group them into the classes that you want to weigh"
        )
    names = [row.source for row in source_rows]
    source_weights = np.array(
        (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        ),
        float,
    )
    if (
        len(source_weights) != len(names)
        or not (np.isfinite(source_weights) & (source_weights >= 0)).all()
    ):
        raise ValueError("Every source needs a finite weight of at least 0")
    sizes = np.array([row.size for row in source_rows], np.int64)
    targets = allocate_with_caps(
        volume * sizes.sum(), source_weights, max_epochs * sizes
    )
    return pa.table(
        {
            "stream": np.arange(len(names)),
            "name": pa.array(names, pa.string()),
            "source_size": sizes,
            "target": targets,
            "quota": np.rint(targets).astype(np.int64),
            "piles": np.array([math.isqrt(row.docs) for row in source_rows], np.int64),
        }
    )


def _assign_stream_offsets(documents_df: DataFrame, seed: int) -> DataFrame:
    """Compute the start offset of each document in its source's stream, for each epoch in which it is sampled.

    The n documents of an epoch are hashed into sqrt(n) buckets (the ``pile`` column). One cumulative sum runs within
    each bucket and another over the bucket totals, so window partitions stay at about sqrt(n) rows for any source size.
    """
    epochs = F.sequence(F.lit(0), F.expr("int((quota - 1) div source_size)"))
    samples_df = documents_df.filter("size > 0 AND quota > 0").withColumn(
        "epoch", F.explode(epochs)
    )
    shuffle_key = F.xxhash64("content", "epoch", F.lit(seed))
    samples_df = samples_df.withColumns(
        {"draw": shuffle_key, "pile": F.pmod(shuffle_key, "piles")}
    )
    bucket_keys = ["stream", "epoch", "pile"]
    stream_window = Window.partitionBy("stream").orderBy("epoch", "pile")
    totals_df = samples_df.groupBy(*bucket_keys).agg(F.sum("size").alias("total"))
    bucket_starts_df = totals_df.select(
        *bucket_keys,
        (F.sum("total").over(stream_window) - F.col("total")).alias("pile_start"),
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("draw", "content", "row")
    start = F.col("pile_start") + F.sum("size").over(bucket_window) - F.col("size")
    return (
        samples_df.join(bucket_starts_df, bucket_keys)
        .withColumn("start", start)
        .filter("start < quota")
    )


def _split_into_blocks(samples_df: DataFrame, block_words: int) -> DataFrame:
    """Split documents at block boundaries and truncate at the source's quota. ``rank`` is the block index in a stream."""
    spans_df = samples_df.withColumn("stop", F.expr("least(start + size, quota)"))
    pieces_df = spans_df.withColumn(
        "rank",
        F.expr(
            f"explode(sequence(start div {block_words}, (stop - 1) div {block_words}))"
        ),
    )
    block_start = F.col("rank") * block_words
    start = F.greatest("start", block_start)
    stop = F.least("stop", block_start + block_words)
    return pieces_df.withColumns(
        {
            "offset": start - block_start,
            "first_word": start - F.col("start"),
            "words": stop - start,
        }
    )
