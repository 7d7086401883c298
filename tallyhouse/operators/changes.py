"""Change detection for the orders that an incremental load must restage."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import with_columns, summarize
from tallyhouse.functions.dates import local_time
from tallyhouse.operators.joins import broadcast_if_small, lookup_join

# Writers timestamp rows before committing, so each load looks back this many days from the watermark.
LOOKBACK_DAYS = 2


@dataclass(frozen=True)
class ChangeWindow:
    """The inclusive ``modified_date`` range that a load processes."""

    start: datetime
    end: datetime

    @classmethod
    def since(
        cls,
        watermark: datetime,
        load_time: datetime,
        lookback_days: int = LOOKBACK_DAYS,
    ) -> "ChangeWindow":
        return cls(watermark - timedelta(days=lookback_days), load_time)

    @property
    def condition(self) -> str:
        return f"modified_date >= {local_time(self.start)} AND modified_date <= {local_time(self.end)}"


def find_changed_lines(
    details: DataFrame, costs: DataFrame, window: ChangeWindow
) -> DataFrame:
    """Return lines whose own row (``by_detail``) or product cost (``by_cost``) was modified in the window."""
    cost_changes = (
        costs.filter(window.condition)
        .select("product_id")
        .distinct()
        .selectExpr("*", "true AS by_cost")
    )
    cost_changes = broadcast_if_small(cost_changes, cost_changes.count())
    flagged = with_columns(
        lookup_join(
            with_columns(details, by_detail=window.condition),
            cost_changes,
            ["product_id"],
        ),
        by_cost="by_cost IS NOT NULL",
    )
    return flagged.filter("by_detail OR by_cost")


def find_changed_orders(
    headers: DataFrame, details: DataFrame, costs: DataFrame, window: ChangeWindow
) -> DataFrame:
    """Return one row per order changed in the window, with ``by_header``, ``by_detail`` and ``by_cost`` flags.

    Header columns are included and are null for orders that have lines but no header.
    """
    line_changes = summarize(
        find_changed_lines(details, costs, window),
        ["order_id"],
        by_detail="bool_or(by_detail)",
        by_cost="bool_or(by_cost)",
    )
    orders = with_columns(headers, by_header=window.condition).join(
        line_changes, "order_id", "full"
    )
    return orders.fillna(False, ["by_header", "by_detail", "by_cost"]).filter(
        "by_header OR by_detail OR by_cost"
    )
