"""SQL aggregate expressions for the report measures.

Following dashboard conventions, a measure over no rows is null rather than zero, as is a ratio with a null or zero
denominator.
"""

from collections.abc import Iterable


def money_sum(amount: str) -> str:
    """Return an exact decimal sum of a monetary amount."""
    return f"CAST(sum({amount}) AS decimal(38,6))"


def zero_if_null(value: str) -> str:
    return f"coalesce({value}, 0)"


def null_if_zero(count: str) -> str:
    return f"nullif({count}, 0)"


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, because decimal division would keep only six decimal places."""
    return f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"


def growth_rate(current: str, previous: str) -> str:
    """Return the relative change from the previous value, treating a null current value as zero."""
    return ratio(f"{zero_if_null(current)} - {previous}", previous)


def single_value_or_default(column: str, default: str) -> str:
    """Return the column's value if it has exactly one distinct non-null value, otherwise the ``default`` string."""
    return f"IF(min({column}) = max({column}), max({column}), '{default}')"


# Aggregates over shipped facts. Profit covers only the sales whose cost is known.
TOTALS = {
    "net_sales": money_sum("net_sales"),
    "quantity": "sum(order_qty)",
    "total_orders": null_if_zero("count(DISTINCT order_id)"),
    "estimated_gross_profit": money_sum("net_sales - estimated_cost"),
    "cost_covered_sales": money_sum("IF(estimated_cost IS NOT NULL, net_sales, NULL)"),
}

# Maps each ratio to its (numerator, denominator) in TOTALS.
RATIOS = {
    "aov": ("net_sales", "total_orders"),
    "asp": ("net_sales", "quantity"),
    "estimated_margin": ("estimated_gross_profit", "cost_covered_sales"),
    "cost_coverage": ("cost_covered_sales", "net_sales"),
}


def get_required_totals(measures: Iterable[str]) -> dict[str, str]:
    """Return the aggregates needed to compute the given measures."""
    return {
        total: TOTALS[total]
        for measure in measures
        for total in RATIOS.get(measure, (measure,))
    }


def build_measure_expressions(measures: Iterable[str]) -> list[str]:
    """Build the select expressions that compute the given measures from their totals."""
    return [
        f"{ratio(*RATIOS[measure])} AS {measure}" if measure in RATIOS else measure
        for measure in measures
    ]
