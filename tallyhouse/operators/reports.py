"""Compute sales measures with filters, grouping, subtotals and period-over-period comparisons."""

from collections.abc import Collection, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import with_columns, alias_expressions, summarize
from tallyhouse.functions.dates import calendar_attributes
from tallyhouse.functions.measures import (
    build_measure_expressions,
    growth_rate,
    money_sum,
    ratio,
    get_required_totals,
)
from tallyhouse.operators.calendar import fill_missing_periods

# An HLL sketch with 2^14 registers takes 8 KB and has a relative standard error of 0.8%.
SKETCH_PRECISION = 14

# Each sale contributes to three periods: its own, twelve months later (YoY) and one month later (MoM).
_SHIFTS = "explode(array(0, 12, 1)) AS months"
_SHIFTED_TOTALS = {
    "net_sales": money_sum("IF(months = 0, net_sales, NULL)"),
    "sales_previous_year": money_sum("IF(months = 12, net_sales, NULL)"),
    "sales_previous_month": money_sum("IF(months = 1, net_sales, NULL)"),
}


def is_in_null_safe(column: str, values: Collection) -> Column:
    """Return an ``isin`` predicate in which ``None`` matches nulls."""
    condition = F.col(column).isin([value for value in values if value is not None])
    return condition | F.col(column).isNull() if None in values else condition


def apply_slicers(sales: DataFrame, slicers: Mapping[str, Collection]) -> DataFrame:
    """Filter sales to rows that match one of the listed values in every slicer column."""
    for column, values in slicers.items():
        sales = sales.filter(is_in_null_safe(column, values))
    return sales


def compute_measures(
    sales: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the named measures for each ``by`` group that has sales, or as a single row if ``by`` is empty."""
    return summarize(sales, by, **get_required_totals(measures)).selectExpr(
        *by, *build_measure_expressions(measures)
    )


def aggregate_with_subtotals(
    rows: DataFrame, by: Sequence[str], optional: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Aggregate over the grouping sets formed by ``by`` plus every subset of ``optional``.

    ``by_<column>`` flags whether an optional column is in the grouping set, to tell null values from subtotal rows.
    """
    subsets = (
        subset
        for size in range(len(optional) + 1)
        for subset in combinations(optional, size)
    )
    grouping_flags = {f"by_{column}": f"grouping({column}) = 0" for column in optional}
    grouped = rows.groupingSets([[*by, *subset] for subset in subsets], *by, *optional)
    return grouped.agg(*map(F.expr, alias_expressions(grouping_flags | aggregates)))


def build_sum_aggregates(totals: Collection[str]) -> dict[str, str]:
    """Build a sum expression per total. Order counts are additive only across order-level columns."""
    return {total: f"sum({total})" for total in totals}


def by_year_and_overall(
    sales: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute measures per ``period``: each year as a string, plus 'all', rolled up from the yearly totals.

    If ``by`` is empty, the 'all' row is returned even when there are no sales.
    """
    totals = get_required_totals(measures)
    yearly_totals = summarize(sales, ["year", *by], **totals)
    periods = yearly_totals.selectExpr(
        "explode(array(CAST(year AS string), 'all')) AS period", *by, *totals
    )
    if not by:
        periods = periods.unionByName(
            sales.sparkSession.sql("SELECT 'all' AS period"), allowMissingColumns=True
        )
    return summarize(
        periods, ["period", *by], **build_sum_aggregates(totals)
    ).selectExpr("period", *by, *build_measure_expressions(measures))


def sum_by_category_and_overall(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum net sales by ``by`` and category, with a subtotal row per ``by`` group flagged as ``all_categories``."""
    category_totals = compute_measures(sales, [*by, "category"], ["net_sales"])
    with_subtotals = aggregate_with_subtotals(
        category_totals, by, ["category"], **build_sum_aggregates(["net_sales"])
    )
    return with_subtotals.selectExpr(
        *by, "NOT by_category AS all_categories", "category", "net_sales"
    )


def build_slicer_cube(
    sales: DataFrame,
    order_slicers: Sequence[str],
    line_slicers: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Compute measures for every subset of the slicers.

    Distinct order counts need recomputing only for subsets of ``line_slicers``, whose values vary within an order.
    Subsets of ``order_slicers`` are rolled up from that small result, which avoids expanding the sales rows again.
    """
    totals = get_required_totals(measures)
    line_cube = aggregate_with_subtotals(sales, order_slicers, line_slicers, **totals)
    line_columns = [*line_slicers, *(f"by_{slicer}" for slicer in line_slicers)]
    cube = aggregate_with_subtotals(
        line_cube, line_columns, order_slicers, **build_sum_aggregates(totals)
    )
    return cube.selectExpr(
        *(column for column in cube.columns if column not in totals),
        *build_measure_expressions(measures),
    )


def approximate_order_totals(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute line counts, net sales and HLL order counts per month and overall, without shuffling order ids."""
    monthly_totals = summarize(
        sales,
        [*by, "year_month"],
        lines="count(1)",
        net_sales=money_sum("net_sales"),
        orders=f"hll_sketch_agg(order_id, {SKETCH_PRECISION})",
    )
    approx_orders = "greatest(hll_sketch_estimate(hll_union_agg(orders)), 1)"
    return aggregate_with_subtotals(
        monthly_totals,
        by,
        ["year_month"],
        **build_sum_aggregates(["lines", "net_sales"]),
        approx_orders=approx_orders,
    ).selectExpr(
        *by,
        "IF(by_year_month, year_month, 'all') AS period",
        "lines",
        "net_sales",
        "approx_orders",
        f"{ratio('net_sales', 'approx_orders')} AS approx_aov",
    )


def compute_period_growth(
    daily_sales: DataFrame,
    unit: str,
    by: Sequence[str] = (),
    calendar_filters: Mapping[str, Collection] | None = None,
) -> DataFrame:
    """Compute net sales per day, month, quarter or year, with growth over that period shifted back a year and a month.

    ``daily_sales`` holds net sales per ``order_day`` and ``by``. The result has a row for every ``period``, identified
    by its start date, from a group's first sale to its last. Each day is shifted forward into the periods that compare
    against it, which avoids a self-join.

    ``calendar_filters`` restricts the reported days, but not the prior days they are compared with. With filters, the
    result has a row for every selected period that has current or prior-period sales.
    """
    shifted = daily_sales.selectExpr(*by, "order_day", "net_sales", _SHIFTS)
    shifted_day = "add_months(order_day, months)"
    if unit == "day":
        # The last day of a shorter month is also the comparison day for the dates that month lacks.
        candidate_days = (
            f"transform(sequence(0, 3), days -> date_add({shifted_day}, days))"
        )
        shifted_day = f"explode(filter({candidate_days}, later -> add_months(later, -months) = order_day))"
        period = "compared_day"
    elif unit in ("month", "quarter", "year"):
        period = f"trunc(compared_day, '{unit}')"
    else:
        raise ValueError(f"Cannot compare periods of unit {unit!r}")
    attributes = {
        f"compared_{name}": calendar_attributes("compared_day")[name]
        for name in calendar_filters or {}
    }
    with_periods = with_columns(
        shifted.selectExpr("*", f"{shifted_day} AS compared_day"),
        period=period,
        **attributes,
    )
    filtered = apply_slicers(
        with_periods,
        {
            f"compared_{name}": values
            for name, values in (calendar_filters or {}).items()
        },
    )
    totals = summarize(filtered, [*by, "period"], **_SHIFTED_TOTALS)
    if not calendar_filters:
        period_with_sales = "IF(net_sales IS NULL, NULL, period)"
        totals = fill_missing_periods(
            totals,
            "period",
            unit,
            f"min({period_with_sales})",
            f"max({period_with_sales})",
            by,
        )
    return _with_growth(totals, by)


def compute_selection_growth(
    monthly_sales: DataFrame, selections: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute net sales for arbitrary sets of whole months, with year-over-year and month-over-month growth.

    ``monthly_sales`` holds net sales per ``month_start`` and ``by``. Each row of ``selections`` has a ``period`` label,
    the ``by`` columns and a ``month_starts`` array, and produces one output row even if it has no sales.
    """
    required_months = selections.selectExpr(
        "*", "explode_outer(month_starts) AS selected"
    ).selectExpr("*", _SHIFTS)
    required_months = with_columns(
        required_months, month_start="add_months(selected, -months)"
    ).alias("wanted")
    join_condition = " AND ".join(
        f"wanted.{column} <=> sold.{column}" for column in ("month_start", *by)
    )
    joined = required_months.join(
        monthly_sales.alias("sold"), F.expr(join_condition), "left"
    ).select("wanted.*", "net_sales")
    return _with_growth(summarize(joined, [*by, "period"], **_SHIFTED_TOTALS), by)


def _with_growth(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    return totals.selectExpr(
        "period",
        *by,
        "net_sales",
        "sales_previous_year",
        f"{growth_rate('net_sales', 'sales_previous_year')} AS yoy_growth",
        "sales_previous_month",
        f"{growth_rate('net_sales', 'sales_previous_month')} AS mom_growth",
    )
