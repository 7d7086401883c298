"""Weekly time series stored as one row each: ``first_week`` and a ``history`` array of the values from that week on.

All other columns form the series key. Models can therefore process each row independently, without a shuffle.
"""

from pyspark.sql import DataFrame

from tallyhouse.forecasting.settings import Settings
from tallyhouse.functions.columns import (
    with_columns,
    with_columns_once,
    reason_codes,
    summarize,
)

# The longest span of whole weeks that fits in a bigint bitmask with one bit per day.
_BLOCK_DAYS = 56
_REFERENCE_MONDAY = "DATE'1970-01-05'"


def nth_week_start(week_number: str) -> str:
    """Return SQL for the start date of a series' n-th week (1-based)."""
    return f"date_add(first_week, 7 * ({week_number} - 1))"


def is_finite(value: str) -> str:
    """Return a SQL predicate that is false for null, NaN (which Spark orders above all other values) and infinities."""
    return f"coalesce(abs({value}) < double('inf'), false)"


def array_sum(values: str) -> str:
    return f"aggregate({values}, 0d, (total, term) -> total + term)"


LAST_WEEK_START = nth_week_start("size(history)")


def collect_series(weekly_df: DataFrame) -> DataFrame:
    """Collect ``week_start`` and ``net_sales`` rows into one row per ``series_id``, with validation errors in ``reason``.

    The data collected per series is bounded by its date range, regardless of duplicates. Invalid series get a null ``history``.
    """
    aggregated_df = summarize(
        _aggregate_week_blocks(weekly_df),
        ["series_id"],
        row_count="sum(row_count)",
        dates="CAST(sum(bit_count(days)) AS int)",
        first_week="min(first_week)",
        last_week="max(last_week)",
        on_mondays="bool_and(on_mondays)",
        finite="bool_and(finite)",
        lowest="min(lowest)",
        blocks="sort_array(collect_list(struct(start, days, sales)))",
    )
    day_offsets = (
        f"filter(sequence(0, {_BLOCK_DAYS - 1}), day -> getbit(block.days, day) = 1)"
    )
    all_dates = f"flatten(transform(blocks, block -> transform({day_offsets}, day -> date_add(block.start, day))))"
    last_contiguous_date = f"aggregate({all_dates}, first_week, (so_far, next) -> IF(datediff(next, so_far) <= 7, next, so_far))"
    error_conditions = {
        "DUPLICATE_WEEK": "row_count > dates",
        "NOT_MONDAY": "NOT on_mondays",
        "GAP": f"IF(on_mondays, {nth_week_start('dates')}, {last_contiguous_date}) < last_week",
        "NOT_FINITE": "NOT finite",
        "NEGATIVE": "lowest < 0",
    }
    history = "IF(reason = '', array_compact(flatten(blocks.sales)), NULL)"
    validated_df = with_columns_once(
        with_columns(aggregated_df, reason=reason_codes(error_conditions)),
        history=history,
    )
    return validated_df.select(
        "series_id", "row_count", "first_week", "last_week", "reason", "history"
    )


def collect_valid_series(weekly_df: DataFrame, min_weeks: int = 1) -> DataFrame:
    """Return the series that pass validation and have at least ``min_weeks`` weeks."""
    valid_df = collect_series(weekly_df).filter(
        f"reason = '' AND row_count >= {min_weeks}"
    )
    return valid_df.select("series_id", "first_week", "history")


def explode_series(series: DataFrame) -> DataFrame:
    """Explode each series into one row per ``week_start`` with its ``net_sales``."""
    weekly_df = series.selectExpr("*", "posexplode(history) AS (position, net_sales)")
    return weekly_df.selectExpr(
        *get_key_columns(series),
        f"{nth_week_start('position + 1')} AS week_start",
        "net_sales",
    )


def get_key_columns(series: DataFrame) -> list[str]:
    """Return the columns that identify a series row."""
    return [
        column for column in series.columns if column not in ("first_week", "history")
    ]


def split_holdout(series: DataFrame, holdout_weeks: str, horizon: int) -> DataFrame:
    """Remove the last ``holdout_weeks`` values from ``history`` and store the first ``horizon`` of them as ``actual``."""
    train_size = f"size(history) - ({holdout_weeks})"
    split_df = with_columns(
        series,
        actual=f"slice(history, {train_size} + 1, {horizon})",
        history=f"slice(history, 1, {train_size})",
    )
    return with_columns(split_df, origin_date=LAST_WEEK_START)


def rolling_splits(series: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per validation ``fold`` plus one for the final holdout, each with the history as of its origin."""
    num_folds = settings.validation_folds + 1
    folds_df = series.filter(f"size(history) >= {settings.weeks_needed}").selectExpr(
        "*", f"explode(sequence(1, {num_folds})) AS fold"
    )
    splits_df = split_holdout(
        folds_df, f"({num_folds + 1} - fold) * {settings.horizon}", settings.horizon
    )
    return with_columns(
        splits_df, evaluation_set=f"IF(fold = {num_folds}, 'holdout', 'validation')"
    )


def _aggregate_week_blocks(weekly_df: DataFrame) -> DataFrame:
    """Aggregate to one fixed-size row per series and eight-week block, with a ``days`` bitmask and Monday ``sales``."""
    monday_sales = (
        f"min(IF(day = {day}, net_sales, NULL))" for day in range(0, _BLOCK_DAYS, 7)
    )
    return summarize(
        with_columns(
            weekly_df,
            day=f"pmod(datediff(week_start, {_REFERENCE_MONDAY}), {_BLOCK_DAYS})",
        ),
        ["series_id", "date_sub(week_start, day) AS start"],
        row_count="count(1)",
        days="bit_or(shiftleft(1L, day))",
        first_week="min(week_start)",
        last_week="max(week_start)",
        on_mondays="bool_and(day % 7 = 0)",
        finite=f"bool_and({is_finite('net_sales')})",
        lowest="min(net_sales)",
        sales=f"array({', '.join(monday_sales)})",
    )
