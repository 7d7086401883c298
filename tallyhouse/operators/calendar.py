"""Date dimension generation and time series gap filling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import alias_expressions, summarize
from tallyhouse.functions.dates import calendar_attributes, cast_to_date

# Extend the calendar this many days past the last order so that it covers forecast weeks.
DAYS_AHEAD = 730


def filter_orders_with_lines(details: DataFrame, headers: DataFrame) -> DataFrame:
    """Return headers with at least one line, valid or not. A load adds these orders' dates to the calendar."""
    return headers.join(details.select("order_id").distinct(), "order_id", "left_semi")


def build_calendar(orders: DataFrame) -> DataFrame:
    """Return one row per day from the earliest ``order_date`` to two years after the latest; empty without orders."""
    bounds = summarize(
        orders,
        first_day=cast_to_date("min(order_date)"),
        last_day=cast_to_date("max(order_date)"),
    )
    epoch_days = bounds.selectExpr(
        f"explode(sequence(unix_date(first_day), unix_date(last_day) + {DAYS_AHEAD})) AS day"
    )
    return epoch_days.selectExpr(
        *alias_expressions(calendar_attributes("date_from_unix_date(day)"))
    )


def find_missing_days(stored_calendar: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the calendar rows that the orders require but that are not stored yet."""
    return build_calendar(orders).join(stored_calendar, "date_key", "left_anti")


def fill_missing_periods(
    df: DataFrame,
    period_col: str,
    unit: str,
    start_expr: str,
    end_expr: str,
    by: Sequence[str] = (),
    **agg_exprs: str,
) -> DataFrame:
    """Return a row per ``by`` group and period from ``start_expr`` to ``end_expr``, with nulls for missing periods.

    ``df`` has one row per group and period, so the data collected per group is bounded by the calendar size. ``unit``
    is day, week, month, quarter or year. ``start_expr``, ``end_expr`` and ``agg_exprs`` are SQL aggregate expressions
    evaluated per group.
    """
    value_cols = [column for column in df.columns if column not in (*by, period_col)]
    grouped = summarize(
        df,
        by,
        _first=start_expr,
        _last=end_expr,
        _totals=f"map_from_entries(collect_list(struct({period_col}, struct({', '.join(value_cols)}))))",
        **agg_exprs,
    )
    diff_expr, add_func, step = _PERIODS[unit]
    offsets_expr = f"explode(sequence(0, greatest({diff_expr}, 0), {step})) AS _offset"
    period_expr = f"{add_func}(_first, _offset)"
    dense = grouped.filter("_first <= _last").selectExpr("*", offsets_expr)
    filled = dense.selectExpr(
        *by,
        f"{period_expr} AS {period_col}",
        f"try_element_at(_totals, {period_expr}) AS _found",
        *agg_exprs,
    )
    return filled.selectExpr(*by, period_col, "_found.*", *agg_exprs)


_DAY_EXPRS = ("datediff(_last, _first)", "date_add")
_MONTH_EXPRS = (
    "(year(_last) - year(_first)) * 12 + month(_last) - month(_first)",
    "add_months",
)
_PERIODS = {
    "day": (*_DAY_EXPRS, 1),
    "week": (*_DAY_EXPRS, 7),
    "month": (*_MONTH_EXPRS, 1),
    "quarter": (*_MONTH_EXPRS, 3),
    "year": (*_MONTH_EXPRS, 12),
}
