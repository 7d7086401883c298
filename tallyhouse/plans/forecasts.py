"""Queries that validate, forecast and backtest the weekly time series."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.forecasting import models, pooled, seasonal_ar
from tallyhouse.forecasting.evaluation import SCALED_RESIDUAL, release_status
from tallyhouse.forecasting.features import build_training_rows
from tallyhouse.forecasting.fingerprint import data_hash
from tallyhouse.forecasting.series import (
    collect_series,
    split_holdout,
    rolling_splits,
    collect_valid_series,
)
from tallyhouse.forecasting.settings import (
    BOOSTED_TREES,
    MOVING_AVERAGE,
    SEASONAL_AR,
    SEASONAL_NAIVE,
    Settings,
)
from tallyhouse.forecasting.tables import FAILED_CANDIDATES, SEASONAL_AR_FITS
from tallyhouse.forecasting.training import Backtest, Training
from tallyhouse.functions.columns import with_columns, summarize
from tallyhouse.plans.defaults import (
    SETTINGS_WITHOUT_TREES,
    published,
    open_or_create_store,
)
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.schemas import WEEKLY_SERIES
from tallyhouse.sources.scratch import materialize_measured


def series_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate that each series has unique, consecutive Monday dates and finite, non-negative values."""
    series = collect_series(Source(spark, source_dir).read(WEEKLY_SERIES))
    return with_columns(series.drop("history"), is_valid="reason = ''")


def series_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a hash of each valid series, used to detect runs on unchanged data."""
    return _series(spark, source_dir).selectExpr(
        "series_id", "size(history) AS weeks", f"{data_hash()} AS data_hash"
    )


def rolling_origin_splits(
    spark: SparkSession, source_dir: str, settings: Settings = SETTINGS_WITHOUT_TREES
) -> DataFrame:
    """Return the validation folds and holdout split for each series with enough history."""
    return rolling_splits(_series(spark, source_dir), settings).selectExpr(
        "series_id",
        "fold",
        "evaluation_set",
        "size(history) AS train_weeks",
        "origin_date",
        "date_add(origin_date, 7) AS first_target",
        f"date_add(origin_date, {7 * settings.horizon}) AS last_target",
    )


def lag_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build lag, rolling-mean and seasonal features for each week that has a year of history."""
    return build_training_rows(_series(spark, source_dir))


def seasonal_naive_forecast(
    spark: SparkSession, source_dir: str, settings: Settings = SETTINGS_WITHOUT_TREES
) -> DataFrame:
    """Forecast each series using its values from one season earlier."""
    forecasts = models.baseline_forecasts(
        _series(spark, source_dir, settings.season_length), settings
    )
    return forecasts.selectExpr(
        "series_id", "horizon", "week_start", f"{SEASONAL_NAIVE} AS predicted"
    )


def moving_average_forecast(
    spark: SparkSession, source_dir: str, settings: Settings = SETTINGS_WITHOUT_TREES
) -> DataFrame:
    """Forecast each series using the mean of its last four weeks."""
    forecasts = models.baseline_forecasts(_series(spark, source_dir), settings)
    return forecasts.selectExpr(
        "series_id", "horizon", "week_start", f"{MOVING_AVERAGE} AS predicted"
    )


def seasonal_ar_fit(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = SETTINGS_WITHOUT_TREES,
    store_dir: str | None = None,
) -> DataFrame:
    """Fit a seasonal autoregressive model to each series by exact maximum likelihood and store its parameters."""
    fits = seasonal_ar.fit(
        _series(spark, source_dir, settings.min_train_weeks), settings.season_length
    )
    fit_summary = with_columns(
        fits,
        observations=f"size(history) - {settings.season_length}",
        fitted="phi IS NOT NULL",
    )
    return published(SEASONAL_AR_FITS, fit_summary, store_dir).read(SEASONAL_AR_FITS)


def seasonal_ar_forecast(
    spark: SparkSession, source_dir: str, settings: Settings = SETTINGS_WITHOUT_TREES
) -> DataFrame:
    """Forecast each series for which the seasonal autoregressive model can be fitted."""
    forecasts = models.forecast_with_model(
        SEASONAL_AR, _series(spark, source_dir, settings.min_train_weeks), settings
    )
    return forecasts.selectExpr(
        "series_id", "horizon", "target_date AS week_start", "predicted"
    )


def boosted_tree_forecast(
    spark: SparkSession, source_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Fit boosted trees to each series, holding out its last weeks, and forecast the holdout recursively."""
    series = _series(spark, source_dir, settings.min_train_weeks + settings.horizon)
    series, metrics = materialize_measured(series, "series")
    train_series = split_holdout(
        models.spread(series, metrics["rows"], settings),
        str(settings.horizon),
        settings.horizon,
    )
    forecasts = models.forecast_with_model(BOOSTED_TREES, train_series, settings)
    return forecasts.selectExpr(
        "series_id", "horizon", "target_date AS week_start", "actual", "predicted"
    )


def pooled_boosted_forecast(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = Settings(),
    store_dir: str | None = None,
) -> DataFrame:
    """Evaluate one boosted-tree model pooled across all series on the holdout, then refit it, store it and forecast."""
    series = _series(spark, source_dir, settings.min_train_weeks + settings.horizon)
    return pooled.evaluate_and_forecast(
        series, settings.horizon, open_or_create_store(spark, store_dir)
    )


def rolling_backtest(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = SETTINGS_WITHOUT_TREES,
    store_dir: str | None = None,
) -> DataFrame:
    """Return each candidate model's predictions on the validation folds, and store failed candidates with reasons."""
    backtest = Backtest.of(_series(spark, source_dir), settings).materialized()
    published(FAILED_CANDIDATES, backtest.failures(), store_dir)
    return backtest.predictions().select(
        "series_id",
        "model_name",
        "origin_date",
        "horizon",
        "target_date",
        "actual",
        "predicted",
    )


def backtest_metrics(
    spark: SparkSession, source_dir: str, settings: Settings = SETTINGS_WITHOUT_TREES
) -> DataFrame:
    """Return validation error metrics per series and candidate model."""
    return (
        Backtest.of(_series(spark, source_dir), settings)
        .scores()
        .drop("residual_rank", "scale")
    )


def interval_calibration(
    spark: SparkSession, source_dir: str, settings: Settings = SETTINGS_WITHOUT_TREES
) -> DataFrame:
    """Calibrate the prediction interval scale per series and candidate model from its validation residuals."""
    scores = Backtest.of(_series(spark, source_dir), settings).scores()
    return scores.selectExpr(
        "series_id", "model_name", "n AS residuals", "residual_rank", "scale"
    )


def pooled_error_quantiles(
    spark: SparkSession, source_dir: str, settings: Settings = SETTINGS_WITHOUT_TREES
) -> DataFrame:
    """Return the approximate prediction interval scale per candidate model and horizon, pooled across all series."""
    return summarize(
        Backtest.of(_series(spark, source_dir), settings).predictions(),
        ["model_name", "horizon"],
        residuals="count(1)",
        approx_scale=f"percentile_approx({SCALED_RESIDUAL}, {settings.interval_level})",
    )


def champion_selection(
    spark: SparkSession, source_dir: str, settings: Settings = SETTINGS_WITHOUT_TREES
) -> DataFrame:
    """Select the champion model for each series based only on validation error."""
    champions = Backtest.of(_series(spark, source_dir), settings).champions()
    return champions.selectExpr(
        "series_id", "model_name AS champion", "candidates", "wmape", "mae", "rmse"
    )


def holdout_evaluation(
    spark: SparkSession, source_dir: str, settings: Settings = SETTINGS_WITHOUT_TREES
) -> DataFrame:
    """Return each champion model's holdout error metrics, interval coverage and release status."""
    series = _series(spark, source_dir, settings.weeks_needed)
    scores = Training.of(
        series, Backtest.of(series, settings), refit=False
    ).holdout_scores()
    return with_columns(
        scores.drop("n").withColumnRenamed("model_name", "champion"),
        release_status=release_status("wmape"),
    )


def _series(spark: SparkSession, source_dir: str, min_weeks: int = 1) -> DataFrame:
    return collect_valid_series(
        Source(spark, source_dir).read(WEEKLY_SERIES), min_weeks
    )
