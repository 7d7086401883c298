"""Queries that replay the extracts through a streaming job, with restarts, and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.facts import FACT_COLUMNS
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.store import StoreState
from tallyhouse.streaming.customers import CUSTOMER_HISTORY
from tallyhouse.streaming.forecasts import BASELINE_FORECASTS
from tallyhouse.streaming.jobs import STREAM_JOBS
from tallyhouse.streaming.lines import LIVE_QUARANTINE, WEEKLY_LATENESS, current_lines
from tallyhouse.streaming.replay import replay
from tallyhouse.streaming.weekly_sales import WEEKLY_TOTALS
from tallyhouse.warehouse.tables import FACT_LINES


def warehouse_stream_load(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the facts that the streaming load builds from the order header and line streams."""
    return (
        _replay_job(spark, source_dir, "facts", store_dir)
        .read(FACT_LINES)
        .selectExpr(*FACT_COLUMNS)
    )


def stream_line_upsert(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the current order lines, upserted from a stream with duplicates, late arrivals and deletes."""
    return current_lines(_replay_job(spark, source_dir, "lines", store_dir))


def stream_late_change_monitor(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count line changes per week, and how many fall outside the incremental load's lookback window."""
    return _replay_job(spark, source_dir, "late-changes", store_dir).read(
        WEEKLY_LATENESS
    )


def stream_quarantine(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the live quarantine table after validating each line on arrival."""
    return (
        _replay_job(spark, source_dir, "quarantine", store_dir)
        .read(LIVE_QUARANTINE)
        .drop("payload")
    )


def stream_customer_history(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the SCD Type 2 customer dimension, with late-arriving changes merged in chronological order."""
    return _replay_job(spark, source_dir, "customers", store_dir).read(CUSTOMER_HISTORY)


def stream_weekly_sales(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return weekly sales totals from the header and line streams, with cancelled and corrected amounts retracted."""
    return _replay_job(spark, source_dir, "weekly-sales", store_dir).read(WEEKLY_TOTALS)


def stream_forecast_scoring(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the baseline forecasts for each series, refreshed as its weekly data arrives."""
    return _replay_job(spark, source_dir, "baselines", store_dir).read(
        BASELINE_FORECASTS
    )


def _replay_job(
    spark: SparkSession, source_dir: str, job_name: str, store_dir: str | None
) -> StoreState:
    source = Source(spark, source_dir)
    return replay(
        source,
        STREAM_JOBS[job_name](source),
        store_dir or create_scratch_folder(spark, job_name),
    )
