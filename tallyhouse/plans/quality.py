"""Data quality checks on the source and on the tables a load would produce, run before anything is stored."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import union_by_name
from tallyhouse.functions.rules import AMOUNTS_IN_RANGE
from tallyhouse.operators import quality
from tallyhouse.operators.dimensions import DIMENSIONS
from tallyhouse.operators.lines import validate_lines, order_lines
from tallyhouse.operators.star import build_enriched_lines, build_dimension_timelines
from tallyhouse.sources.extracts import Source


def source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the source with facts, quarantine and the KPI mart by line counts and exact net sales."""
    return quality.reconciled(
        quality.source_totals(*Source(spark, source_dir).orders())
    )


def source_orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orphaned foreign keys in the source tables."""
    return quality.orphan_counts(Source(spark, source_dir))


def warehouse_constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the key, range and foreign-key constraints on the dimension histories, staged lines and facts."""
    source = Source(spark, source_dir)
    valid_from_columns = {
        dimension.surrogate_key: f"{dimension.name}_valid_from"
        for dimension in DIMENSIONS
    }
    fk_check_columns = valid_from_columns | {"promotion_key": "offer_description"}
    timelines = build_dimension_timelines(source, fk_check_columns.values())
    lines_df = validate_lines(
        build_enriched_lines(source, order_lines, fk_check_columns.values(), timelines)
    )
    rules = {"amounts": AMOUNTS_IN_RANGE} | {
        rule: f"{column} IS NOT NULL" for rule, column in fk_check_columns.items()
    }
    history_violations = (
        quality.version_violations(
            timeline.whole_spans(),
            f"dim_{dimension.name}_history",
            dimension.business_key,
        )
        for dimension, timeline in timelines.items()
    )
    table_filters = {"stage_sales_lines": "true", "fact_sales": "reason = ''"}
    return union_by_name(
        *history_violations,
        quality.row_violations(lines_df, table_filters, ["line_id"], rules),
    )
