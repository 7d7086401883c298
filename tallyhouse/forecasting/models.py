"""Common fit/predict interface for the candidate models. Each input row has a ``model_name`` and a ``history``."""

import math

from pyspark.sql import DataFrame

from tallyhouse.forecasting import seasonal_ar, trees
from tallyhouse.forecasting.series import (
    LAST_WEEK_START,
    array_sum,
    get_key_columns,
    is_finite,
)
from tallyhouse.forecasting.settings import (
    BOOSTED_TREES,
    MOVING_AVERAGE,
    SEASONAL_AR,
    SEASONAL_NAIVE,
    Settings,
)
from tallyhouse.functions.columns import with_columns, with_columns_once

MOVING_AVERAGE_WEEKS = 4

# Sized for about 30 seconds of backtesting per task, which limits the cost of retrying a failed task.
SERIES_PER_TASK = 32_768
SERIES_PER_TASK_WITH_TREES = 1_024

_TREE_HISTORY = f"IF(model_name = '{BOOSTED_TREES}', history, NULL)"


def baseline_expression(model_name: str, step: str, settings: Settings) -> str:
    """Return SQL for the seasonal naive or moving average forecast ``step`` weeks after the end of ``history``."""
    if model_name == SEASONAL_NAIVE:
        return f"try_element_at(history, {step} - {settings.season_length + 1})"
    window_size = f"least(size(history), {MOVING_AVERAGE_WEEKS})"
    return (
        f"{array_sum(f'slice(history, -{window_size}, {window_size})')} / {window_size}"
    )


def baseline_forecasts(series_df: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per series and ``horizon`` with ``origin_date``, ``week_start`` and a column for each baseline."""
    steps_df = series_df.selectExpr(
        "*",
        f"{LAST_WEEK_START} AS origin_date",
        f"explode({_steps(settings)}) AS horizon",
    )
    forecast_exprs = {
        name: baseline_expression(name, "horizon", settings)
        for name in (SEASONAL_NAIVE, MOVING_AVERAGE)
    }
    return with_columns(
        steps_df, week_start="date_add(origin_date, 7 * horizon)", **forecast_exprs
    )


def spread(series_df: DataFrame, num_series: int, settings: Settings) -> DataFrame:
    """Repartition the series by training cost, since Spark's size-based partitioning would create too few tasks."""
    parallelism = series_df.sparkSession.sparkContext.defaultParallelism
    series_per_task = (
        SERIES_PER_TASK_WITH_TREES if settings.boosted_trees else SERIES_PER_TASK
    )
    num_partitions = max(math.ceil(num_series / series_per_task), parallelism)
    return series_df.repartition(
        max(min(num_partitions, num_series), 1), *get_key_columns(series_df)
    )


def fit(tasks: DataFrame, settings: Settings) -> DataFrame:
    """Fit each row's model, adding the parameters ``phi``, ``mu``, ``sigma2`` and ``trees`` (null where not applicable)."""
    fitted_df = seasonal_ar.fit(
        tasks, settings.season_length, where=f"model_name = '{SEASONAL_AR}'"
    )
    if not settings.boosted_trees:
        return with_columns(fitted_df, trees="CAST(NULL AS array<double>)")
    return fitted_df.withColumn("trees", trees.fit_trees_column(_TREE_HISTORY))


def predict(fitted_df: DataFrame, settings: Settings) -> DataFrame:
    """Forecast from the end of ``history``, adding the ``predicted`` array (clipped at zero) and any ``failure`` code.

    The parameters are not refitted, so the history may include weeks added since training.
    """
    if settings.boosted_trees:
        fitted_df = fitted_df.withColumn(
            "tree_path", trees.forecast_trees_column(settings.horizon)
        )
    return _add_predictions(fitted_df, settings)


def fit_predict(tasks: DataFrame, settings: Settings) -> DataFrame:
    """Like ``predict(fit(tasks))`` for models that are not persisted: trees are fitted and discarded within one task."""
    fitted_df = seasonal_ar.fit(
        tasks, settings.season_length, where=f"model_name = '{SEASONAL_AR}'"
    )
    if settings.boosted_trees:
        fitted_df = fitted_df.withColumn(
            "tree_path", trees.fit_trees_column(_TREE_HISTORY, settings.horizon)
        )
    return _add_predictions(fitted_df, settings)


def _add_predictions(fitted_df: DataFrame, settings: Settings) -> DataFrame:
    step_exprs = {
        name: baseline_expression(name, "h", settings)
        for name in (SEASONAL_NAIVE, MOVING_AVERAGE)
    }
    step_exprs[SEASONAL_AR] = seasonal_ar.forecast("h", settings.season_length)
    forecast_exprs = {
        name: f"transform({_steps(settings)}, h -> {expr})"
        for name, expr in step_exprs.items()
    }
    if settings.boosted_trees:
        forecast_exprs[BOOSTED_TREES] = "tree_path"
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {expr}" for name, expr in forecast_exprs.items()
    )
    return with_columns(
        with_columns_once(fitted_df, path=f"CASE model_name {when_clauses} END"),
        origin_date=LAST_WEEK_START,
        predicted="transform(path, value -> greatest(value, 0d))",
        failure=f"""CASE
            WHEN path IS NULL OR path[0] IS NULL THEN 'FIT_FAILED'
            WHEN NOT forall(path, value -> {is_finite('value')}) THEN 'FORECAST_NOT_FINITE'
        END""",
    ).drop("path", "tree_path")


def explode_predictions(predictions_df: DataFrame) -> DataFrame:
    """Explode ``predicted``, and ``actual`` if present, into one row per ``horizon`` and ``target_date``."""
    exploded_df = predictions_df.drop("history", "trees").selectExpr(
        "*", "posexplode_outer(predicted) AS (step, value)"
    )
    actual_exprs = (
        {"actual": "get(actual, step)"} if "actual" in predictions_df.columns else {}
    )
    return with_columns(
        exploded_df,
        horizon="step + 1",
        target_date="date_add(origin_date, 7 * (step + 1))",
        predicted="value",
        **actual_exprs,
    ).drop("step", "value")


def forecast_with_model(
    model_name: str, series_df: DataFrame, settings: Settings
) -> DataFrame:
    """Fit one candidate model to every series and return one row per forecast week. Failed series are dropped."""
    if model_name not in settings.candidates:
        raise ValueError(f"{model_name!r} is not one of {settings.candidates}")
    predictions_df = fit_predict(
        with_columns(series_df, model_name=f"'{model_name}'"), settings
    )
    return explode_predictions(predictions_df.filter("failure IS NULL"))


def _steps(settings: Settings) -> str:
    return f"sequence(1, {settings.horizon})"
