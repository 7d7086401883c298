"""Point-in-time lookup of product standard costs."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import with_columns, with_columns_once, summarize
from tallyhouse.functions.dates import MIN_TIMESTAMP, FAR_FUTURE_TIMESTAMP, cast_to_date
from tallyhouse.operators.joins import Timeline


def build_cost_timeline(
    costs: DataFrame, key: Sequence[str] = ("product_id",)
) -> Timeline:
    """Split possibly overlapping cost intervals into non-overlapping spans.

    An interval runs from ``start_date`` through the end of the day on ``end_date``. Each span has the ``unit_cost`` of
    the covering interval with the latest start, and the number of covering intervals as ``cost_matches``. Resolving
    overlaps here ensures that a line joins at most one span and needs no aggregation after the join.

    Intervals are collected per product, or per time bucket for products with many intervals. In that case, intervals
    that cover an entire bucket are pre-aggregated into one.
    """
    intervals = costs.selectExpr(
        *key,
        "start_date AS valid_from",
        f"coalesce(CAST(date_add({cast_to_date('end_date')}, 1) AS timestamp_ntz), {FAR_FUTURE_TIMESTAMP}) AS valid_to",
        "struct(start_date, standard_cost) AS newest",
        "1L AS matches",
    )
    timeline = Timeline.of(intervals.filter("valid_from < valid_to"), key)
    intervals, group_cols = timeline.spans, list(key)
    if timeline.grid is not None:
        group_cols.append("slot")
        clipped = with_columns(
            intervals,
            valid_from=f"IF(slot = first_slot, valid_from, {MIN_TIMESTAMP})",
            valid_to=f"IF(slot = last_slot, valid_to, {FAR_FUTURE_TIMESTAMP})",
        )
        intervals = summarize(
            clipped,
            [*group_cols, "valid_from", "valid_to"],
            newest="max(newest)",
            matches="count(1)",
        )

    grouped = summarize(
        intervals,
        group_cols,
        intervals="collect_list(struct(valid_from, valid_to, newest, matches))",
    )
    boundaries = with_columns_once(
        grouped,
        edges="sort_array(array_union(intervals.valid_from, intervals.valid_to))",
    )
    segments = boundaries.selectExpr(
        "*", "posexplode(slice(edges, 1, size(edges) - 1)) AS (piece, edge)"
    )
    coverage = with_columns_once(
        segments,
        covering="filter(intervals, i -> i.valid_from <= edge AND edge < i.valid_to)",
    )
    spans = coverage.filter("size(covering) > 0").selectExpr(
        *group_cols,
        "edge AS valid_from",
        "edges[piece + 1] AS valid_to",
        "array_max(covering.newest).standard_cost AS unit_cost",
        "aggregate(covering.matches, 0L, (total, matches) -> total + matches) AS cost_matches",
    )
    return replace(timeline, spans=spans)


def with_costs(lines: DataFrame, costs: Timeline) -> DataFrame:
    """Add ``unit_cost``, ``cost_basis`` and ``cost_matches`` as of each line's order date, keeping unmatched lines."""
    joined = costs.attach(
        lines, "order_date", unit_cost="unit_cost", cost_matches="cost_matches"
    )
    return with_columns(
        joined,
        cost_matches="coalesce(cost_matches, 0)",
        cost_basis="IF(unit_cost IS NULL, 'MISSING', 'HISTORICAL_STANDARD_COST')",
    )
