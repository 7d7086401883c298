"""Join order lines to their headers, validate them and compute their amounts."""

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import with_columns, summarize
from tallyhouse.functions.dates import date_key, cast_to_date
from tallyhouse.functions.hashing import json_payload
from tallyhouse.functions.rules import (
    DETAIL_IS_VALID,
    HEADER_IS_VALID,
    REJECTION_REASON,
)
from tallyhouse.operators.costs import with_costs
from tallyhouse.operators.dimensions import UNKNOWN_ID
from tallyhouse.operators.joins import Timeline, repartition_by_key, lookup_join

PAYLOAD_COLUMNS = (
    "line_id",
    "order_id",
    "order_date",
    "customer_id",
    "salesperson_id",
    "territory_id",
    "product_id",
    "offer_id",
    "status",
    "is_online",
    "order_qty",
    "unit_price",
    "discount",
    "line_total",
    "source_modified",
)


def fill_unknown_members(headers: DataFrame) -> DataFrame:
    """Replace null salesperson and territory ids with the unknown member id."""
    return with_columns(
        headers,
        salesperson_id=f"coalesce(salesperson_id, {UNKNOWN_ID})",
        territory_id=f"coalesce(territory_id, {UNKNOWN_ID})",
    )


def order_lines(
    details: DataFrame, headers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each line to its order header. For multi-snapshot inputs, ``load_time`` is part of the join key."""
    join_key = (
        ["order_id", "load_time"] if "load_time" in headers.columns else ["order_id"]
    )
    orders = (
        fill_unknown_members(headers)
        .drop("seen_at")
        .withColumnRenamed("modified_date", "header_modified")
    )
    lines = lookup_join(details, orders, join_key, how)
    enriched = with_columns(
        lines,
        net_sales="line_total",
        source_modified="greatest(modified_date, header_modified)",
    )
    return enriched.drop("modified_date", "header_modified")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason``: the codes of the failed validation rules, empty for a valid line, null if it has no header.

    Rejected lines also get a JSON ``payload`` with their raw values.
    """
    validated = with_columns(
        lines, reason=f"IF(order_date IS NULL, NULL, {REJECTION_REASON})"
    )
    return with_columns(
        validated, payload=f"IF(reason != '', {json_payload(PAYLOAD_COLUMNS)}, NULL)"
    )


def valid_lines(
    details: DataFrame, headers: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Filter lines and headers to valid rows, then inner join them, using ``tasks`` partitions if given."""
    return order_lines(
        repartition_by_key(details.filter(DETAIL_IS_VALID), ["order_id"], tasks),
        headers.filter(HEADER_IS_VALID),
    )


def valid_orders(details: DataFrame, headers: DataFrame) -> DataFrame:
    """Aggregate valid lines to one row per order, with header columns, ``lines``, ``order_qty`` and ``net_sales``.

    This is the input for reports that need no product columns. Orders of any size are partially aggregated before the
    shuffle, and the totals are co-partitioned with the deduplicated headers.
    """
    totals = summarize(
        details.filter(DETAIL_IS_VALID),
        ["order_id"],
        lines="count(1)",
        order_qty="sum(order_qty)",
        net_sales="sum(line_total)",
    )
    return fill_unknown_members(headers.filter(HEADER_IS_VALID)).join(
        totals, "order_id"
    )


def build_staged_lines(
    details: DataFrame, headers: DataFrame, costs: Timeline
) -> DataFrame:
    """Return every line that has a header, valid or not, with its cost and validation result."""
    return validate_lines(with_costs(order_lines(details, headers), costs))


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add the fact columns to valid lines with costs. Net sales keep the source value and are not recomputed."""
    gross_sales = "CAST(order_qty * unit_price AS decimal(19,6))"
    return with_columns(
        lines,
        date_key=date_key(cast_to_date("order_date")),
        order_year="year(order_date)",
        gross_sales=gross_sales,
        discount_amount=f"CAST({gross_sales} * discount AS decimal(19,6))",
        estimated_cost="CAST(order_qty * unit_cost AS decimal(19,6))",
    )
