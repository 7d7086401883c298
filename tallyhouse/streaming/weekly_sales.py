"""Weekly sales totals, maintained incrementally by adding new values and retracting the ones they replace.

Deltas propagate from lines to order totals to weekly totals. An order that is cancelled or moved to another week needs
only one retraction, regardless of its line count. An order counts toward its week exactly while it has a valid line, so
there is no need to store a set of order ids per week.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import with_columns, union_by_name, summarize
from tallyhouse.functions.dates import cast_to_date, week_start
from tallyhouse.functions.rules import DETAIL_IS_VALID, HEADER_IS_VALID, IS_SHIPPED
from tallyhouse.operators.reports import build_sum_aggregates
from tallyhouse.sources.schemas import ORDER_DETAILS, ORDER_HEADERS, Table
from tallyhouse.streaming.runner import MicroBatch, StreamJob

AMOUNT_COLUMNS = ("lines", "quantity", "net_sales")
_AMOUNTS_DDL = "lines bigint, quantity bigint, net_sales decimal(38,6)"

LINE_AMOUNTS = Table(
    "line_amounts",
    f"line_id bigint, seen_at timestamp_ntz, order_id bigint, {_AMOUNTS_DDL}, previous struct<order_id bigint, {_AMOUNTS_DDL}>",
    key=("line_id",),
    ranged_by="line_id",
)
# week_start is null unless the order's latest header (as of seen_at) is valid and shipped.
ORDER_AMOUNTS = Table(
    "order_amounts",
    f"""order_id bigint, seen_at timestamp_ntz, week_start date, {_AMOUNTS_DDL},
    previous struct<week_start date, {_AMOUNTS_DDL}>""",
    key=("order_id",),
    ranged_by="order_id",
)
WEEKLY_TOTALS = Table(
    "weekly_totals",
    "week_start date, net_sales decimal(38,6), quantity bigint, orders bigint",
)


def build_weekly_totals_job() -> StreamJob:
    """Build a job that maintains ``WEEKLY_TOTALS`` over all valid, shipped sales received so far."""
    return StreamJob((ORDER_HEADERS, ORDER_DETAILS), _apply)


def _apply(batch: MicroBatch) -> None:
    order_deltas = _compute_signed_deltas(
        _update_orders(batch, _update_lines(batch)), "week_start"
    )
    weekly_deltas = order_deltas.selectExpr(
        "week_start", "net_sales", "quantity", "bigint(sign(lines)) AS orders"
    )
    combined = union_by_name(batch.draft.read(WEEKLY_TOTALS), weekly_deltas)
    totals = summarize(
        combined,
        ["week_start"],
        **build_sum_aggregates(["net_sales", "quantity", "orders"]),
    )
    batch.draft.replace(WEEKLY_TOTALS, totals.filter("orders > 0"))


def _update_lines(batch: MicroBatch) -> DataFrame:
    amounts = with_columns(
        batch.arrived[ORDER_DETAILS],
        lines=f"IF(NOT is_deleted AND {DETAIL_IS_VALID}, 1, 0)",
    ).selectExpr(
        "line_id",
        "seen_at",
        "order_id",
        "lines",
        "order_qty AS quantity",
        "line_total AS net_sales",
    )
    return batch.keep_latest(
        LINE_AMOUNTS, amounts, remember=["order_id", *AMOUNT_COLUMNS]
    )


def _update_orders(batch: MicroBatch, changed_lines: DataFrame) -> DataFrame:
    week_expr = f"IF({HEADER_IS_VALID} AND {IS_SHIPPED}, {week_start(cast_to_date('order_date'))}, NULL) AS week_start"
    headers = batch.arrived[ORDER_HEADERS].selectExpr("order_id", "seen_at", week_expr)
    events = union_by_name(headers, _compute_signed_deltas(changed_lines, "order_id"))
    changes = summarize(
        events,
        ["order_id"],
        seen_at="max(seen_at)",
        week_start="max_by(week_start, seen_at)",
        **build_sum_aggregates(AMOUNT_COLUMNS),
    )
    existing = batch.stored(ORDER_AMOUNTS, events.select("order_id")).selectExpr(
        "order_id",
        "seen_at AS stored_at",
        f"struct(week_start, {', '.join(AMOUNT_COLUMNS)}) AS previous",
    )
    updated = with_columns(
        changes.join(existing, "order_id", "left"),
        seen_at="greatest(seen_at, stored_at)",
        week_start="IF(stored_at IS NULL OR seen_at > stored_at, week_start, previous.week_start)",
        **{
            column: f"coalesce({column}, 0) + coalesce(previous.{column}, 0)"
            for column in AMOUNT_COLUMNS
        },
    )
    batch.draft.add(ORDER_AMOUNTS, updated, is_new="previous IS NULL")
    return batch.draft.added(ORDER_AMOUNTS)


def _compute_signed_deltas(changed_rows: DataFrame, group_key: str) -> DataFrame:
    """Return each changed row's new amounts for its current group and its negated old amounts for its previous group."""
    additions = changed_rows.selectExpr(group_key, *AMOUNT_COLUMNS)
    retractions = changed_rows.selectExpr(
        f"previous.{group_key}", *(f"-previous.{column}" for column in AMOUNT_COLUMNS)
    )
    return additions.union(retractions).filter(
        f"{group_key} IS NOT NULL AND lines != 0"
    )
