"""Tests that distributed forecasts match a reference model that forecasts each series independently."""

import hashlib
from datetime import timedelta
from functools import partial

import pytest

from tallyhouse.plans import forecasts
from tests.support import forecast_model as model
from tests.support.compare import assert_rows
from tests.support.extracts import FIRST_MONDAY, Extracts

CHART_VALUE_COLUMNS = ("actual", "predicted", "lower_bound", "upper_bound")

assert_close = partial(assert_rows, rel=1e-6, near=1e-5)


@pytest.fixture
def source_dir(awkward_dir):
    return awkward_dir


@pytest.fixture
def panel(source_dir):
    return model.load_valid_series(source_dir)


@pytest.fixture
def newest_runs(panel):
    return [
        history[-1] for series in panel if (history := model.build_run_history(series))
    ]


def test_fingerprint_formats_any_value_to_exact_six_decimals(spark, tmp_path):
    values = [
        0.0,
        5e-7,
        0.9999996,
        2.0**53 - 1,
        2.0**61,
        2.0**63,
        1.2345678901234567e19,
        1e23,
        1.7976931348623157e308,
    ]
    extracts = Extracts()
    for series_id, value in enumerate(values):
        extracts.series(series_id, [value])
    hashes = (
        hashlib.sha256(f"WeekStart,NetSales\n{FIRST_MONDAY},{value:.6f}\n".encode())
        for value in values
    )
    expected = [
        (series_id, 1, digest.hexdigest()) for series_id, digest in enumerate(hashes)
    ]
    assert_rows(forecasts.series_fingerprint(spark, extracts.write(tmp_path)), expected)


def test_seasonal_ar_fit(spark, source_dir, panel):
    fits = {
        series: model.fit_seasonal_ar(series.values)
        for series in panel
        if len(series.values) >= 104
    }
    expected = [
        (
            series.series_id,
            len(series.values) - 52,
            bool(fit),
            *(fit.values() if fit else [None] * 3),
        )
        for series, fit in fits.items()
    ]
    assert_rows(
        forecasts.seasonal_ar_fit(spark, source_dir), expected, rel=1e-7, near=1e-7
    )


def test_seasonal_ar_forecast(spark, source_dir, panel):
    expected = [
        row
        for series in panel
        if len(series.values) >= 104
        for row in model.forecast("sarima", series)
    ]
    assert_close(forecasts.seasonal_ar_forecast(spark, source_dir), expected)


def test_rolling_backtest(spark, source_dir, panel):
    expected = [
        row
        for series in panel
        for rows in model.backtest(series).values()
        for row in rows
    ]
    assert_close(forecasts.rolling_backtest(spark, source_dir), expected)


def test_validation_scores(spark, source_dir, panel):
    expected = [
        model.scores(rows)
        for series in panel
        for rows in model.backtest(series).values()
    ]
    assert_close(forecasts.backtest_metrics(spark, source_dir), expected)
    assert_close(forecasts.interval_calibration(spark, source_dir), expected)


def test_pooled_error_quantiles(spark, source_dir, panel):
    backtest_rows = [
        row
        for series in panel
        for rows in model.backtest(series).values()
        for row in rows
    ]
    quantiles = forecasts.pooled_error_quantiles(spark, source_dir).collect()
    assert len(quantiles) == len(
        {(row["model_name"], row["horizon"]) for row in backtest_rows}
    )
    for quantile in quantiles:
        group_rows = (
            row
            for row in backtest_rows
            if (row["model_name"], row["horizon"])
            == (quantile.model_name, quantile.horizon)
        )
        residuals = sorted(
            abs(row["actual"] - row["predicted"]) / quantile.horizon**0.5
            for row in group_rows
        )
        assert quantile.residuals == len(residuals)
        low = residuals[int(0.79 * len(residuals)) - 1]
        high = residuals[int(0.81 * len(residuals))]
        assert low * 0.9999 <= quantile.approx_scale <= high * 1.0001


def test_champion_selection(spark, source_dir, panel):
    assert_close(
        forecasts.champion_selection(spark, source_dir),
        filter(None, map(model.champion, panel)),
    )


def test_holdout_evaluation(spark, source_dir, panel):
    expected = [trained.verdict for trained in map(model.train, panel) if trained]
    assert_close(forecasts.holdout_evaluation(spark, source_dir), expected)


def _get_evaluation_folds(trained: model.TrainedModel) -> list[list[dict]]:
    return [*model.backtest(trained.series).values(), trained.holdout]


def _build_expected_chart(panel: list[model.Series]) -> list[dict]:
    points = []
    for series in panel:
        for week, value in enumerate(series.values):
            week_start = series.first_week + timedelta(weeks=week)
            points.append(
                {
                    "series_id": series.series_id,
                    "week_start": week_start,
                    "actual": value,
                }
            )
        for run in model.build_run_history(series, requests=4)[-1:]:
            points += [
                week for week in run["weeks"] if week["week_start"] > series.origin
            ]
    return [dict.fromkeys(CHART_VALUE_COLUMNS) | point for point in points]
