"""Pre-load data quality checks and cancellation impact analysis, evaluated for multiple load times at once.

Few lines are affected, so each job first selects candidate lines based on any of their row images, then reconstructs
source snapshots for those lines only.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import with_columns, union_by_name, summarize
from tallyhouse.functions.dates import FAR_FUTURE_TIMESTAMP, local_time
from tallyhouse.functions.measures import money_sum, zero_if_null
from tallyhouse.functions.rules import (
    CANCELLED,
    DETAIL_IS_VALID,
    HEADER_IS_VALID,
    IS_SHIPPED,
)
from tallyhouse.operators.costs import build_cost_timeline
from tallyhouse.operators.dimensions import UNKNOWN_ID
from tallyhouse.operators.id_ranges import IdFilter
from tallyhouse.operators.images import (
    first_visible_load_sql,
    get_snapshots_at,
    drop_deleted,
)
from tallyhouse.operators.joins import Timeline, lookup_join
from tallyhouse.operators.lines import order_lines, valid_lines
from tallyhouse.sources import schemas
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.schemas import (
    ORDER_DETAILS,
    ORDER_HEADERS,
    PRODUCT_COSTS,
    Table,
)
from tallyhouse.sources.scratch import materialize

# Tables that must contain each dimension member referenced by a line or its header.
LINE_MEMBERS = {"product": [schemas.PRODUCTS], "offer": [schemas.SPECIAL_OFFERS]}
HEADER_MEMBERS = {
    "customer": [schemas.CUSTOMER_ACCOUNTS],
    "salesperson": [schemas.SALESPERSONS, schemas.PERSONS],
    "territory": [schemas.TERRITORIES],
}
OPTIONAL_MEMBERS = ("salesperson", "territory")


def find_overlapping_cost_lines(
    source: Source, load_times: Sequence[datetime]
) -> DataFrame:
    """Return, per ``load_time``, lines that have a header and match multiple cost intervals, counted in ``matches``."""
    costs = get_snapshots_at(
        source.images(PRODUCT_COSTS), PRODUCT_COSTS.key, load_times
    )
    timeline = build_cost_timeline(costs, ["product_id", "load_time"])
    overlaps = materialize(timeline.spans.filter("cost_matches > 1"), "cost-overlaps")
    product_ids = overlaps.select("product_id").distinct()
    candidates = lookup_join(
        source.images(ORDER_DETAILS), product_ids, ["product_id"], "left_semi"
    )
    details, headers = _get_candidate_snapshots(
        candidates,
        source.images(ORDER_DETAILS),
        source.images(ORDER_HEADERS),
        load_times,
    )
    lines = order_lines(details, headers)
    matched = Timeline(overlaps, timeline.key, timeline.grid).attach(
        lines, "order_date", matches="cost_matches"
    )
    return matched.filter("matches IS NOT NULL")


def find_unresolved_lines(source: Source, load_times: Sequence[datetime]) -> DataFrame:
    """Return, per ``load_time``, valid lines that reference a member not yet seen, flagged ``missing_<member>``."""
    details = source.images(ORDER_DETAILS)
    headers = source.images(ORDER_HEADERS)

    def find_early_arrivals(
        images: DataFrame, member_tables: dict[str, list[Table]]
    ) -> DataFrame:
        # Members stay resolvable once seen, so each image only needs checking at the first load where it is visible.
        visible = with_columns(
            images, load_time=first_visible_load_sql(load_times)
        ).filter("load_time IS NOT NULL")
        return _find_rows_missing_members(visible, source, member_tables)

    early_order_filter = IdFilter.of(
        find_early_arrivals(headers, HEADER_MEMBERS).select("order_id")
    )
    candidates = union_by_name(
        early_order_filter(details), find_early_arrivals(details, LINE_MEMBERS)
    )
    lines = valid_lines(
        *_get_candidate_snapshots(candidates, details, headers, load_times)
    )
    return _find_rows_missing_members(lines, source, LINE_MEMBERS | HEADER_MEMBERS)


def compute_cancellation_impact(
    source: Source, before: datetime, after: datetime
) -> DataFrame:
    """Return, per order cancelled between two times, its remaining fact count and the sales removed from the KPIs."""
    old_headers = source.at(before).rows(ORDER_HEADERS).filter(f"status != {CANCELLED}")
    new_headers = source.at(after).rows(ORDER_HEADERS).filter(f"status = {CANCELLED}")
    old_headers = old_headers.selectExpr(
        "order_id",
        "status AS old_status",
        f"{HEADER_IS_VALID} AND {IS_SHIPPED} AS was_sale",
    )
    new_headers = new_headers.selectExpr("order_id", f"{HEADER_IS_VALID} AS is_valid")
    cancelled = materialize(
        old_headers.join(new_headers, "order_id"), "cancelled-orders"
    )

    images = source.images(ORDER_DETAILS)
    candidates = lookup_join(
        images, cancelled.select("order_id"), ["order_id"], "left_semi"
    )
    details = get_snapshots_at(
        IdFilter.of(candidates.select("line_id"))(images), ["line_id"], [before, after]
    )
    is_before = f"load_time = {local_time(before)}"
    totals = summarize(
        details.filter(DETAIL_IS_VALID),
        ["order_id"],
        lines_after=f"count_if(load_time = {local_time(after)})",
        lines_before=f"count_if({is_before})",
        net_before=money_sum(f"IF({is_before}, line_total, NULL)"),
    )
    return cancelled.join(totals, "order_id", "left").selectExpr(
        "order_id",
        "old_status",
        f"{zero_if_null('IF(is_valid, lines_after, NULL)')} AS cancelled_lines",
        f"{zero_if_null('IF(was_sale, lines_before, NULL)')} AS kpi_lines_removed",
        f"{zero_if_null('IF(was_sale, net_before, NULL)')} AS kpi_net_removed",
    )


def _get_candidate_snapshots(
    candidates: DataFrame,
    details: DataFrame,
    headers: DataFrame,
    load_times: Sequence[datetime],
) -> tuple[DataFrame, DataFrame]:
    """Return detail and header snapshots at each load time for the line and order IDs in ``candidates``."""
    candidate_ids = materialize(
        candidates.select("line_id", "order_id").distinct(), "suspect-lines"
    )

    def get_snapshots(images: DataFrame, key: str) -> DataFrame:
        return get_snapshots_at(
            lookup_join(
                images, candidate_ids.select(key).distinct(), [key], "left_semi"
            ),
            [key],
            load_times,
        )

    return get_snapshots(details, "line_id"), get_snapshots(headers, "order_id")


def _find_rows_missing_members(
    df: DataFrame, source: Source, member_tables: dict[str, list[Table]]
) -> DataFrame:
    """Return rows that reference a member with no non-deleted image at or before their ``load_time``."""
    missing_flags = {}
    for member, tables in member_tables.items():
        key = f"{member}_id"
        for table in tables:
            member_images = drop_deleted(source.images(table)).withColumnRenamed(
                *table.key, key
            )
            df = lookup_join(
                df,
                summarize(
                    member_images, [key], **{f"{table.name}_since": "min(seen_at)"}
                ),
                [key],
            )
        is_unseen = " OR ".join(
            f"coalesce({table.name}_since, {FAR_FUTURE_TIMESTAMP}) > load_time"
            for table in tables
        )
        is_assigned = (
            f"coalesce({key}, {UNKNOWN_ID}) != {UNKNOWN_ID}"
            if member in OPTIONAL_MEMBERS
            else "true"
        )
        missing_flags[f"missing_{member}"] = f"{is_assigned} AND ({is_unseen})"
    return with_columns(df, **missing_flags).filter(" OR ".join(missing_flags))
