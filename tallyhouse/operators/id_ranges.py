"""Filter rows by a set of IDs, using partition pruning and predicate pushdown to skip irrelevant files."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import with_columns, summarize
from tallyhouse.operators.joins import is_broadcastable, broadcast_if_small, lookup_join
from tallyhouse.sources.scratch import materialize_measured

# A range covers at least 2^20 consecutive IDs. Larger IDs are grouped by their leading bits, which bounds the number
# of ranges even when IDs are spread across the full 64-bit space.
MIN_RANGE_BITS = 20
LEADING_BITS = 10
# Maximum number of intervals pushed down to Parquet, which checks them against each row group's statistics.
MAX_INTERVALS = 32


def range_column_name(column: str) -> str:
    return f"{column}_range"


def range_start_sql(column: str) -> str:
    """Return a SQL expression for the lower bound of the range that contains an ID."""
    shift_bits = f"greatest(length(bin({column})) - {LEADING_BITS}, {MIN_RANGE_BITS})"
    return f"shiftleft(shiftright(bigint({column}), {shift_bits}), {shift_bits})"


def _range_end(start: int) -> int:
    return (
        start
        + (1 << max((start % 2**64).bit_length() - LEADING_BITS, MIN_RANGE_BITS))
        - 1
    )


def build_id_bitmaps(rows: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Encode IDs as bitmaps: one row per ``block`` of 64 consecutive values, with one bit set in ``bits`` per ID.

    The result never has more rows than there are IDs, and has up to 64 times fewer when IDs are dense.
    """
    return summarize(
        with_columns(rows, block=_block_index_sql(column)),
        ["block", *by],
        bits=f"bit_or({_bit_mask_sql(column)})",
    )


def filter_by_id_bitmaps(
    rows: DataFrame, bitmaps: DataFrame, column: str, how: str, condition: str = "true"
) -> DataFrame:
    """Return rows whose ID is (``left_semi``) or is not (``left_anti``) in ``bitmaps``.

    ``bitmaps`` is the output of :func:`build_id_bitmaps`. Null IDs never match.
    """
    join_condition = f"(bits & {_bit_mask_sql(column)}) != 0 AND {condition}"
    return lookup_join(
        with_columns(rows, block=_block_index_sql(column)),
        bitmaps,
        ["block"],
        how,
        join_condition,
    ).drop("block")


def _block_index_sql(column: str) -> str:
    return f"shiftright(bigint({column}), 6)"


def _bit_mask_sql(column: str) -> str:
    return f"shiftleft(1L, int({column} & 63))"


@dataclass(frozen=True)
class IdFilter:
    """A callable row filter over distinct IDs, materialized as bitmaps along with their counts and range starts."""

    column: str
    blocks: DataFrame
    block_count: int
    count: int
    ranges: list[int]

    @classmethod
    def of(cls, ids: DataFrame) -> "IdFilter":
        """Build a filter from the single-column DataFrame ``ids``, which is evaluated eagerly and only once."""
        (column,) = ids.columns
        metric_exprs = {
            "ids": "sum(bit_count(bits))",
            "ranges": f"collect_set({range_start_sql('shiftleft(block, 6)')})",
        }
        bitmaps, metrics = materialize_measured(
            build_id_bitmaps(ids, column), "ids", **metric_exprs
        )
        return cls(
            column,
            bitmaps,
            metrics["rows"],
            metrics["ids"] or 0,
            sorted(metrics["ranges"]),
        )

    @property
    def is_broadcast(self) -> bool:
        """Whether the bitmaps are small enough to broadcast, so that filtering needs no shuffle."""
        return is_broadcastable(self.block_count)

    def __call__(self, rows: DataFrame) -> DataFrame:
        bitmaps = broadcast_if_small(self.blocks, self.block_count)
        return filter_by_id_bitmaps(
            self.nearby(rows), bitmaps, self.column, "left_semi"
        )

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not match the filter."""
        return filter_by_id_bitmaps(
            rows,
            broadcast_if_small(self.blocks, self.block_count),
            self.column,
            "left_anti",
        )

    def nearby(self, rows: DataFrame) -> DataFrame:
        """Return a superset of the matching rows, pruning partitions if possible and row groups otherwise."""
        if not self.ranges:
            return rows.limit(0)
        if (partition_col := range_column_name(self.column)) in rows.columns:
            return rows.filter(
                f"{partition_col} IS NULL OR {partition_col} IN ({', '.join(map(str, self.ranges))})"
            )
        gaps = [
            (_range_end(start), next_start)
            for start, next_start in pairwise(self.ranges)
        ]
        largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[
            : MAX_INTERVALS - 1
        ]
        bounds = sorted(
            [
                self.ranges[0],
                *(bound for gap in largest_gaps for bound in gap),
                _range_end(self.ranges[-1]),
            ]
        )
        intervals = zip(bounds[::2], bounds[1::2], strict=True)
        return rows.filter(
            " OR ".join(
                f"{self.column} >= {low} AND {self.column} <= {high}"
                for low, high in intervals
            )
        )
