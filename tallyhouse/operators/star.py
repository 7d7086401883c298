"""Enrich sales with dimension attributes as of the order date, reading directly from the source extracts."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import with_columns
from tallyhouse.functions.dates import calendar_attributes, cast_to_date
from tallyhouse.functions.rules import IS_SHIPPED
from tallyhouse.operators.costs import build_cost_timeline
from tallyhouse.operators.dimensions import DIMENSIONS, PRODUCT, Dimension
from tallyhouse.operators.history import merged_timeline
from tallyhouse.operators.joins import (
    Timeline,
    estimate_shuffle_partitions,
    is_broadcast,
    lookup_join,
)
from tallyhouse.operators.lines import (
    valid_lines,
    valid_orders,
    with_amounts,
    fill_unknown_members,
)
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.schemas import (
    ORDER_DETAILS,
    ORDER_HEADERS,
    PRODUCT_COSTS,
    SPECIAL_OFFERS,
)

LINE_COLUMNS = {
    "line_id",
    "product_id",
    "offer_id",
    "offer_description",
    "estimated_cost",
}


def get_shipped_sales(source: Source, columns: Collection[str] = ()) -> DataFrame:
    """Return valid, shipped sales with header columns, ``order_qty``, ``net_sales`` and the requested ``columns``.

    ``columns`` may include calendar and dimension attributes, ``offer_description`` and ``estimated_cost``; only the
    tables they need are read. If none varies within an order, the result is at order grain instead of line grain.
    A product history too large to broadcast is merged with the costs, so lines are shuffled by product only once.
    For large extracts, the partition count for deduplicating and joining lines scales with the input size.
    """
    detail_images = source.images(ORDER_DETAILS)
    needs_line_grain = LINE_COLUMNS.intersection(columns) or PRODUCT.provides(columns)
    timelines, costs, num_partitions = run_in_parallel(
        source.spark,
        lambda: build_dimension_timelines(source, columns),
        lambda: (
            build_cost_timeline(source.rows(PRODUCT_COSTS))
            if "estimated_cost" in columns
            else None
        ),
        lambda: (
            estimate_shuffle_partitions(detail_images, "order_id")
            if needs_line_grain and not is_broadcast(source.images(ORDER_HEADERS))
            else None
        ),
    )
    join_headers = (
        partial(valid_lines, tasks=num_partitions) if needs_line_grain else valid_orders
    )
    product_columns = {"unit_cost": "unit_cost"}
    if (
        costs is not None
        and PRODUCT in timelines
        and not is_broadcast(timelines[PRODUCT].spans)
    ):
        costs = merged_timeline(
            (costs, product_columns),
            (timelines.pop(PRODUCT), PRODUCT.provides(columns)),
        )
        product_columns = {
            name: name for name in (*product_columns, *PRODUCT.provides(columns))
        }
    sales = build_enriched_lines(source, join_headers, columns, timelines).filter(
        IS_SHIPPED
    )
    if costs is not None:
        sales = with_amounts(
            costs.sized_for(detail_images).attach(
                sales, "order_date", **product_columns
            )
        )
    return with_calendar(sales, columns)


def build_dimension_timelines(
    source: Source, columns: Collection[str]
) -> dict[Dimension, Timeline]:
    """Backfill the history of each dimension that provides any of the requested columns."""
    required_dimensions = [
        dimension for dimension in DIMENSIONS if dimension.provides(columns)
    ]
    timelines = run_in_parallel(
        source.spark,
        *(partial(dimension.timeline, source) for dimension in required_dimensions)
    )
    return dict(zip(required_dimensions, timelines, strict=True))


def build_enriched_lines(
    source: Source,
    join_headers: Callable[[DataFrame, DataFrame], DataFrame],
    columns: Collection[str],
    timelines: dict[Dimension, Timeline],
) -> DataFrame:
    """Return ``join_headers(details, headers)`` with the requested dimension columns, null where no member matches.

    Customer, salesperson and territory are looked up once per order, before the join fans out to lines.
    """
    headers = fill_unknown_members(source.rows(ORDER_HEADERS))
    for dimension, timeline in timelines.items():
        if dimension is not PRODUCT:
            headers = timeline.attach(
                headers, "order_date", **dimension.provides(columns)
            )
    detail_images = source.images(ORDER_DETAILS)
    lines = join_headers(
        source.rows(
            ORDER_DETAILS, estimate_shuffle_partitions(detail_images, "line_id")
        ),
        headers,
    )
    if PRODUCT in timelines:
        product_timeline = timelines[PRODUCT].sized_for(detail_images)
        lines = product_timeline.attach(
            lines, "order_date", **PRODUCT.provides(columns)
        )
    if "offer_description" in columns:
        offers = source.rows(SPECIAL_OFFERS).selectExpr(
            "offer_id", "description AS offer_description"
        )
        lines = lookup_join(lines, offers, ["offer_id"])
    return lines


def with_calendar(sales: DataFrame, columns: Collection[str]) -> DataFrame:
    """Add ``order_day`` and the requested calendar attributes; computing them is cheaper than joining the calendar."""
    order_day = cast_to_date("order_date")
    attributes = {
        name: sql
        for name, sql in calendar_attributes(order_day).items()
        if name in columns
    }
    return with_columns(sales, order_day=order_day, **attributes)
