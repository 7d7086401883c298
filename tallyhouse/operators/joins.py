"""Skew-tolerant many-to-one and point-in-time joins."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import with_columns, alias_expressions, summarize
from tallyhouse.session import shuffle_partitions_for_size
from tallyhouse.sources.scratch import materialize

# Maximum number of ids to broadcast: about 100 MB as a hash table.
MAX_BROADCAST_IDS = 4_000_000

# A key with more spans than this is a hot key: its time range is bucketed into slots that are joined independently.
HOT_KEY_SPAN_THRESHOLD = 256
SPANS_PER_SLOT = 32
MAX_SLOTS = 16384

# An id whose rows fill several salt buckets (shares) is hot. Only the hottest are salted; AQE handles the rest.
ROWS_PER_SHARE = 50_000
SAMPLES_PER_SALT = 20
MAX_HOT_IDS = 64
# An id that needs more salt buckets than this is too large for a task that AQE cannot split.
SHARES_PER_TASK = 10


def find_hot_ids(rows: DataFrame, table: DataFrame, column: str) -> dict[int, int]:
    """Return the ids that would skew a shuffle join with ``table``, mapped to the number of salt buckets each needs.

    Counts are estimated from a sample, which triggers a Spark job. The estimate affects partitioning, not results.
    """
    if is_broadcast(table) or is_broadcast(rows):
        return {}
    hot_ids = _estimate_salt_counts(rows, column).filter(
        f"{column} IS NOT NULL AND shares > 1"
    )
    return dict(hot_ids.orderBy(F.desc("shares"), column).take(MAX_HOT_IDS))


def estimate_shuffle_partitions(
    images: DataFrame, column: str, spread: Collection[int] = ()
) -> int | None:
    """Estimate the partition count for shuffling an extract by ``column``, for use with :func:`repartition_by_key`.

    Return None to defer to adaptive query execution (AQE) if one task per core is enough, or if an id outside the
    already salted ``spread`` would skew a task. Skew is sampled as in :func:`find_hot_ids`, which triggers a Spark job.
    """
    num_partitions = shuffle_partitions_for_size(estimate_size_in_bytes(images))
    if num_partitions <= images.sparkSession.sparkContext.defaultParallelism:
        return None
    skewed_ids = (
        _estimate_salt_counts(images, column)
        .filter(f"shares > {SHARES_PER_TASK}")
        .take(len(spread) + 1)
    )
    return num_partitions if all(value in spread for value, _ in skewed_ids) else None


def repartition_by_key(
    rows: DataFrame, key: Sequence[str], tasks: int | None
) -> DataFrame:
    """Repartition by ``key`` for a subsequent join or window, into ``tasks`` partitions (if set) that AQE won't coalesce.

    AQE coalesces by compressed size, up to the session's limit. At 64 MB, a task that sorts and groups order lines
    uses more than ten times that in memory.
    """
    return rows.repartition(tasks, *key) if tasks else rows


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "left",
    where: str = "true",
    hot: Mapping[int, int] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table that has few rows per key. The first join key column must be an integer.

    Spark broadcasts the table if its estimated size is small. Otherwise AQE splits skewed partitions, but only if both
    inputs are shuffled specifically for this join and no downstream step relies on its output partitioning. A table
    just deduplicated by the key, or a subsequent distinct count, would prevent that. ``key | 0`` preserves the values
    while hiding their partitioning from the optimizer.

    AQE only splits a partition once it reaches hundreds of compressed megabytes, which means gigabytes to sort. The ids
    in ``hot`` (see :func:`find_hot_ids`) are therefore salted by ``order_id``, with lookup rows replicated per salt.
    Given ``tasks`` from :func:`estimate_shuffle_partitions`, the join uses at least that many partitions, which are
    neither coalesced nor split.
    """
    first_key, *other_keys = key
    if hot:
        salt_count = f"CASE {first_key} {' '.join(f'WHEN {value} THEN {count}' for value, count in hot.items())} ELSE 1 END"
        salted_rows = with_columns(
            rows, share=f"int(pmod(xxhash64(order_id), {salt_count}))"
        )
        replicated_table = table.selectExpr(
            "*", f"explode(sequence(0, {salt_count} - 1)) AS share"
        )
        return lookup_join(
            salted_rows, replicated_table, [*key, "share"], how, where, tasks=tasks
        ).drop("share")
    key_aliases = {f"_{first_key}": f"{first_key} | 0"} | {
        f"_{column}": column for column in other_keys
    }
    table = table.selectExpr(
        *alias_expressions(key_aliases),
        *(column for column in table.columns if column not in key),
    )
    condition = " AND ".join(
        [*(f"{column} = _{column}" for column in key), f"({where})"]
    )
    joined = (
        repartition_by_key(rows, key, tasks)
        .join(table, F.expr(condition), how)
        .drop(*key_aliases)
    )
    return with_columns(joined, **{first_key: f"{first_key} | 0"})


def is_broadcastable(count: int) -> bool:
    """Return whether ``count`` ids are within the broadcast limit."""
    return count <= MAX_BROADCAST_IDS


def broadcast_if_small(ids: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if the row count is within the limit; larger inputs fall back to a shuffle join."""
    return F.broadcast(ids) if is_broadcastable(count) else ids


def estimate_size_in_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate for a table, which for a plain scan is its total file size."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table is within Spark's auto-broadcast join threshold."""
    return (
        estimate_size_in_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


@dataclass(frozen=True)
class Timeline:
    """Validity intervals (spans) ``[valid_from, valid_to)`` per key, prepared for point-in-time joins.

    Joining on the key alone compares each row with every span of its key, which is quadratic for a member with both
    many versions and many sales. For these hot keys, ``grid`` holds quantile boundaries that split time into buckets
    with equal numbers of changes, however clustered those are. Each span is replicated to every bucket (``slot``) it
    overlaps, and the slot is added to the join key.
    """

    spans: DataFrame
    key: tuple[str, ...]
    grid: DataFrame | None = None
    hot: Mapping[int, int] | None = None
    tasks: int | None = None

    @classmethod
    def of(cls, spans: DataFrame, key: Sequence[str]) -> "Timeline":
        """Build a timeline, bucketing hot keys into time slots. Counting the spans per key triggers a Spark job."""
        hot_keys = summarize(spans, key, spans="count(1)").filter(
            f"spans > {HOT_KEY_SPAN_THRESHOLD}"
        )
        hottest_key = hot_keys.orderBy(F.desc("spans")).first()
        if hottest_key is None:
            return cls(spans, tuple(key))
        num_slots = min(hottest_key.spans // SPANS_PER_SLOT, MAX_SLOTS)
        hot_spans = lookup_join(spans, hot_keys, key, "inner")
        endpoints = hot_spans.selectExpr(
            *key, "spans", "explode(array(valid_from, valid_to)) AS end"
        ).distinct()
        fractions = ", ".join(f"{step / num_slots}d" for step in range(1, num_slots))
        quantiles = summarize(
            endpoints,
            [*key, "spans"],
            cuts=f"percentile_approx(end, array({fractions}), {64 * num_slots})",
        )
        stride = f"greatest({num_slots} DIV (spans DIV {SPANS_PER_SLOT}), 1)"
        grid = quantiles.selectExpr(
            *key, f"array_distinct(filter(cuts, (cut, i) -> i % {stride} = 0)) AS _cuts"
        )
        grid = materialize(grid, "busy-keys")
        slotted_spans = _with_slots(
            spans, grid, key, first_slot="valid_from", last_slot="valid_to"
        )
        return cls(
            slotted_spans.selectExpr(
                "*", "explode(sequence(first_slot, last_slot)) AS slot"
            ),
            tuple(key),
            grid,
        )

    def materialized(self) -> "Timeline":
        """Return a copy with its spans materialized for reuse across joins."""
        return replace(self, spans=materialize(self.spans, "timeline"))

    def spread(self, rows: DataFrame) -> "Timeline":
        """Return a copy that salts the hot ids in ``rows``, except for keys already bucketed into time slots."""
        column = self.key[0]
        hot_ids = find_hot_ids(rows, self.spans, column)
        if hot_ids and self.grid is not None:
            for (slotted_id,) in (
                self.grid.select(column)
                .filter(F.col(column).isin(*hot_ids))
                .distinct()
                .collect()
            ):
                del hot_ids[slotted_id]
        return replace(self, hot=hot_ids)

    def sized_for(self, images: DataFrame) -> "Timeline":
        """Return a timeline with salting (see :meth:`spread`) and a partition count tuned to the given extract."""
        if is_broadcast(self.spans):
            return self
        salted = self.spread(images)
        return replace(
            salted, tasks=estimate_shuffle_partitions(images, self.key[0], salted.hot)
        )

    def attach(self, rows: DataFrame, at: str, /, **columns: str) -> DataFrame:
        """Add ``columns`` from the span valid at each row's timestamp ``at``, or nulls if no span matches."""
        key = self.key
        if self.grid is not None:
            rows = _with_slots(rows, self.grid, key, slot=at)
            key = (*key, "slot")
        spans = self.spans.selectExpr(
            *key, "valid_from AS _from", "valid_to AS _to", *alias_expressions(columns)
        )
        in_range = f"_from <= {at} AND {at} < _to"
        return lookup_join(
            rows, spans, key, where=in_range, hot=self.hot, tasks=self.tasks
        ).drop("_from", "_to", "slot")

    def whole_spans(self) -> DataFrame:
        """Return the original spans without their per-slot duplicates."""
        return (
            self.spans if self.grid is None else self.spans.filter("slot = first_slot")
        )


def _estimate_salt_counts(rows: DataFrame, column: str) -> DataFrame:
    sampled = rows.select(column).sample(SAMPLES_PER_SALT / ROWS_PER_SHARE, seed=0)
    return summarize(sampled, [column], shares=f"count(1) DIV {SAMPLES_PER_SALT}")


def _with_slots(
    rows: DataFrame, grid: DataFrame, key: Sequence[str], /, **timestamps: str
) -> DataFrame:
    """Add each timestamp's slot index (boundaries at or before it). The binary search is unrolled to keep codegen."""
    rows = with_columns(lookup_join(rows, grid, key), **dict.fromkeys(timestamps, "0"))
    for step in (MAX_SLOTS >> level for level in range(1, MAX_SLOTS.bit_length())):
        slot_updates = {
            slot: f"{slot} + IF(get(_cuts, {slot} + {step - 1}) <= {ts}, {step}, 0)"
            for slot, ts in timestamps.items()
        }
        rows = with_columns(rows, **slot_updates)
    return rows.drop("_cuts")
