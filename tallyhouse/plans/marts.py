"""Queries for the sales marts, computed from the current source."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.lines import valid_lines, valid_orders
from tallyhouse.operators.marts import (
    ProductWeeks,
    retrain_decisions,
    shipped_facts,
    weekly_sales,
)
from tallyhouse.operators.star import get_shipped_sales
from tallyhouse.plans.defaults import MID_YEAR
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.extracts import Source


def sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return valid, shipped sales lines with their day, week, month and estimated gross profit."""
    columns = (
        "line_id",
        "order_id",
        "product_id",
        "order_day",
        "week_start",
        "year_month",
        "order_qty",
        "net_sales",
        "estimated_cost",
        "estimated_gross_profit",
    )
    return shipped_facts(
        get_shipped_sales(Source(spark, source_dir), ["estimated_cost"])
    ).selectExpr(*columns)


def weekly_sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gap-filled weekly totals of shipped sales, flagging the weeks that the data fully covers."""
    return weekly_sales(valid_orders(*Source(spark, source_dir).orders()))


def sales_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return shipped sales lines with their dimension attributes as of the order date."""
    columns = (
        "line_id",
        "order_id",
        "order_date",
        "year_month",
        "product_name",
        "category",
        "subcategory",
        "customer_type",
        "salesperson_name",
        "territory_name",
        "country_region_code",
        "territory_group",
        "offer_description",
        "order_qty",
        "net_sales",
    )
    return get_shipped_sales(Source(spark, source_dir), columns).selectExpr(*columns)


def product_weekly_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a gap-filled time series of complete weeks for each product with shipped sales."""
    return ProductWeeks.of(valid_lines(*Source(spark, source_dir).orders())).series()


def retrain_check(
    spark: SparkSession, source_dir: str, trained_at: datetime = MID_YEAR
) -> DataFrame:
    """Decide per product whether a model trained at ``trained_at`` can SCORE or must RETRAIN on restated weeks."""
    source = Source(spark, source_dir)
    training_weeks, current_weeks = run_in_parallel(
        spark,
        lambda: ProductWeeks.of(valid_lines(*source.at(trained_at).orders())),
        lambda: ProductWeeks.of(valid_lines(*source.orders())),
    )
    return retrain_decisions(training_weeks, current_weeks)
