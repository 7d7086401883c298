"""Queries for the report pages, computed from the current source."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import with_columns, union_by_name
from tallyhouse.functions.dates import month_name, year_month
from tallyhouse.operators import reports
from tallyhouse.operators.calendar import build_calendar, filter_orders_with_lines
from tallyhouse.operators.dimensions import PRODUCT, TERRITORY
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.star import get_shipped_sales
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.schemas import SPECIAL_OFFERS

VOLUME_MEASURES = ("net_sales", "quantity", "total_orders", "aov", "asp")
PROFIT_MEASURES = (
    "estimated_gross_profit",
    "cost_covered_sales",
    "estimated_margin",
    "cost_coverage",
)


def executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales, order, profit and cost-coverage measures, overall and per year."""
    sales_df = _load_sales(spark, source_dir, "year", "estimated_cost")
    return reports.by_year_and_overall(sales_df, [], VOLUME_MEASURES + PROFIT_MEASURES)


def monthly_sales_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly net sales with year-over-year and month-over-month growth."""
    monthly_df = reports.compute_period_growth(
        _net_sales_by(spark, source_dir, "order_day"), "month"
    )
    return _label_period(monthly_df, "year_month", year_month("period"))


def daily_sales_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare daily net sales with the same day one year and one month earlier."""
    daily_df = reports.compute_period_growth(
        _net_sales_by(spark, source_dir, "order_day"), "day"
    )
    return _label_period(daily_df, "order_day", "period")


def yearly_category_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return growth measures for each year with sales, per category and overall."""
    yearly_df = _compute_category_growth(spark, source_dir, "year").filter(
        "net_sales IS NOT NULL"
    )
    return _label_period(yearly_df, "year", "year(period)")


def monthly_category_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly growth per category and overall, from each group's first sale to its last (-1 if no sales)."""
    return _label_period(
        _compute_category_growth(spark, source_dir, "month"),
        "year_month",
        year_month("period"),
    )


def slicer_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the volume measures for every combination of the year, category and territory slicers."""
    sales_df = _load_sales(spark, source_dir, "year", "category", "territory_name")
    return reports.build_slicer_cube(
        sales_df, ["year", "territory_name"], ["category"], VOLUME_MEASURES
    ).selectExpr(
        "by_year",
        "by_category",
        "by_territory_name AS by_territory",
        "year",
        "category",
        "territory_name",
        *VOLUME_MEASURES,
    )


def approximate_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate distinct order counts and average order value per category, by month and overall."""
    return reports.approximate_order_totals(
        _load_sales(spark, source_dir, "category", "year_month"), ["category"]
    )


def category_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return net sales by product category as of the order date, overall and per year."""
    return reports.by_year_and_overall(
        _load_sales(spark, source_dir, "year", "category"), ["category"], ["net_sales"]
    )


def weekly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return weekly net sales, overall and per category, including the partial first and last weeks."""
    return reports.sum_by_category_and_overall(
        _load_sales(spark, source_dir, "week_start", "category"), ["week_start"]
    )


def seasonality_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return net sales by calendar month and year, overall and per category."""
    totals_df = reports.sum_by_category_and_overall(
        _load_sales(spark, source_dir, "month", "year", "category"), ["month", "year"]
    )
    return totals_df.selectExpr(
        "month", f"{month_name('month')} AS month_name", *totals_df.columns[1:]
    )


def territory_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return net sales by territory name as of the order date."""
    return _net_sales_by(spark, source_dir, "territory_name")


def salesperson_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return net sales by salesperson, grouping online and unassigned orders under one dimension member."""
    return _net_sales_by(spark, source_dir, "salesperson_name")


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return net sales, quantity and estimated margin by category and product name."""
    sales_df = _load_sales(
        spark, source_dir, "category", "product_name", "estimated_cost"
    )
    return reports.compute_measures(
        sales_df,
        ["category", "product_name"],
        ["net_sales", "quantity", "estimated_margin"],
    )


def promotion_customer_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the volume measures by promotion and customer type."""
    source = Source(spark, source_dir)
    group_by = ["offer_id", "customer_type"]
    measures_df = reports.compute_measures(
        get_shipped_sales(source, group_by), group_by, VOLUME_MEASURES
    )
    return lookup_join(measures_df, source.rows(SPECIAL_OFFERS), ["offer_id"]).select(
        *group_by, "description", *VOLUME_MEASURES
    )


def slicer_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ordered year, category and territory slicer values, including former names and those without sales."""
    source = Source(spark, source_dir)
    slicers = {
        "year": (
            build_calendar(filter_orders_with_lines(*source.orders())),
            "format_string('%04d', year)",
        ),
        "category": (PRODUCT.observations(source), "category"),
        "territory": (TERRITORY.observations(source), "territory_name"),
    }
    value_dfs = (
        df.selectExpr(f"'{name}' AS slicer", f"{expr} AS value")
        for name, (df, expr) in slicers.items()
    )
    return with_columns(
        union_by_name(*value_dfs).distinct(),
        position="row_number() OVER (PARTITION BY slicer ORDER BY value)",
    )


def _load_sales(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    return get_shipped_sales(Source(spark, source_dir), columns)


def _net_sales_by(spark: SparkSession, source_dir: str, column: str) -> DataFrame:
    return reports.compute_measures(
        _load_sales(spark, source_dir, column), [column], ["net_sales"]
    )


def _compute_category_growth(
    spark: SparkSession, source_dir: str, unit: str
) -> DataFrame:
    daily_df = reports.sum_by_category_and_overall(
        _load_sales(spark, source_dir, "category"), ["order_day"]
    )
    return reports.compute_period_growth(daily_df, unit, ["all_categories", "category"])


def _label_period(df: DataFrame, column_name: str, label_expr: str) -> DataFrame:
    return with_columns(df, period=label_expr).withColumnRenamed("period", column_name)
