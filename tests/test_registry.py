"""Tests for sequences of training and scoring requests submitted to the model registry."""

from dataclasses import replace
from datetime import timedelta

import pytest

from tallyhouse.forecasting import marts
from tallyhouse.forecasting import registry as registry_module
from tallyhouse.forecasting.evaluation import (
    champions,
    compute_validation_scores,
    with_bounds,
)
from tallyhouse.forecasting.registry import (
    PublishValidationError,
    Registry,
    build_requests,
)
from tallyhouse.forecasting.settings import Settings, code_digest
from tallyhouse.forecasting.tables import (
    BACKTESTS,
    EVALUATIONS,
    FORECASTS,
    MODELS,
    RUNS,
)
from tallyhouse.functions.columns import with_columns
from tallyhouse.plans.defaults import SETTINGS_WITHOUT_TREES
from tallyhouse.sources.literals import create_local_df
from tallyhouse.sources.schemas import WEEKLY_SERIES
from tallyhouse.sources.store import open_store
from tests.support.compare import assert_rows
from tests.support.extracts import FIRST_MONDAY, Extracts

WEEKLY_SALES = [100.0 + 3 * (week % 52) + week + week * week % 7 for week in range(160)]


@pytest.fixture
def requests(spark):
    def make_requests(*histories, first_week=FIRST_MONDAY):
        extracts = Extracts()
        for series_id, values in enumerate(histories, start=1):
            extracts.series(series_id, values, first_week)
        return build_requests(
            create_local_df(spark, WEEKLY_SERIES.schema, extracts.rows["weekly_series"])
        )

    return make_requests


@pytest.fixture
def registry(spark, tmp_path):
    return Registry(spark, str(tmp_path), SETTINGS_WITHOUT_TREES)


def get_failure_reasons(submission):
    return submission.failures.select("series_id", "model_name", "reason")


def test_rejected_requests_and_failed_candidates_are_reported_with_reasons(
    spark, registry, requests
):
    trained = registry.train(
        requests(
            WEEKLY_SALES[:150],
            WEEKLY_SALES[:150],
            WEEKLY_SALES[:143],
            [*WEEKLY_SALES, -1.0],
            [7.0] * 150,
        )
    )
    assert_rows(
        get_failure_reasons(trained),
        [(3, None, "TOO_SHORT"), (4, None, "NEGATIVE;"), (5, "sarima", "FIT_FAILED")],
    )

    scored = registry.score(
        requests(
            WEEKLY_SALES,
            [WEEKLY_SALES[0] + 1e-9, *WEEKLY_SALES[1:]],
            WEEKLY_SALES,
            [],
            [7.0] * 149,
        )
    )
    assert_rows(
        get_failure_reasons(scored),
        [
            (2, None, "HISTORY_CHANGED"),
            (3, None, "NO_MODEL"),
            (5, None, "HISTORY_CHANGED"),
        ],
    )
    assert_rows(
        scored.accepted.select("series_id", "run_no", "training_run_no"), [(1, 2, 1)]
    )
    assert (
        marts.audit_constraints(scored.state)
        .filter("violations > 0 OR checked = 0")
        .isEmpty()
    )

    shifted = registry.score(
        requests(WEEKLY_SALES, first_week=FIRST_MONDAY + timedelta(weeks=1))
    )
    assert_rows(get_failure_reasons(shifted), [(1, None, "HISTORY_CHANGED")])
    new_settings_registry = Registry(
        spark, registry.folder, Settings(boosted_trees=False, interval_level=0.9)
    )
    assert_rows(
        get_failure_reasons(new_settings_registry.score(requests(WEEKLY_SALES))),
        [(1, None, "VERSION_CHANGED")],
    )
    new_code_registry = replace(
        registry, settings=replace(SETTINGS_WITHOUT_TREES, code_version="next")
    )
    assert_rows(
        get_failure_reasons(new_code_registry.score(requests(WEEKLY_SALES))),
        [(1, None, "VERSION_CHANGED")],
    )


def test_default_code_version_is_derived_from_source_digest(tmp_path, monkeypatch):
    for package, code in (
        ("one", "RATE = 1"),
        ("same", "RATE = 1"),
        ("other", "RATE = 2"),
    ):
        (tmp_path / package).mkdir()
        (tmp_path / package / "__init__.py").write_text(code)
    monkeypatch.syspath_prepend(tmp_path)
    assert code_digest("one") == code_digest("same") != code_digest("other")
    assert Settings().version.startswith(code_digest())


def test_audit_counts_injected_constraint_violations(registry, requests):
    with registry.train(requests(WEEKLY_SALES)).state.publishing() as draft:
        forecasts_df = draft.read(FORECASTS)
        draft.add(
            FORECASTS,
            with_columns(
                forecasts_df.filter("horizon <= 2"),
                lower_bound="IF(horizon = 1, -1, lower_bound)",
            ),
        )
        draft.add(
            FORECASTS, with_columns(forecasts_df.filter("horizon <= 3"), run_no="7")
        )
        draft.add(
            RUNS,
            with_columns(
                draft.read(RUNS), run_no="2", run_type="'score'", training_run_no="2"
            ),
        )
        draft.add(MODELS, with_columns(draft.read(MODELS), run_no="2"))
        draft.add(
            EVALUATIONS, draft.read(EVALUATIONS).filter("evaluation_set = 'holdout'")
        )
        draft.add(
            BACKTESTS,
            with_columns(
                draft.read(BACKTESTS).filter("evaluation_set = 'holdout'"), run_no="7"
            ),
        )
    assert_rows(
        marts.audit_constraints(draft).filter("violations > 0"),
        [
            ("forecasts", "primary_key", 11, 2),
            ("forecasts", "bounds", 13, 1),
            ("forecasts", "run", 13, 3),
            ("runs", "training_run", 2, 1),
            ("models", "training_run", 2, 1),
            ("evaluations", "primary_key", 4, 1),
            ("backtests", "training_run", 112, 8),
        ],
    )


def test_forecasts_outside_prediction_interval_abort_publish(
    spark, registry, requests, monkeypatch
):
    monkeypatch.setattr(
        registry_module,
        "with_bounds",
        lambda df: with_columns(with_bounds(df), upper_bound="0d"),
    )
    with pytest.raises(PublishValidationError, match="8 forecasts"):
        registry.train(requests(WEEKLY_SALES))
    assert open_store(spark, registry.folder).version == 0


def test_training_is_idempotent_and_reverted_restatement_reactivates_model(
    registry, requests
):
    initial = registry.train(requests(WEEKLY_SALES[:150]))
    assert (
        registry.train(requests(WEEKLY_SALES[:150])).state.version
        == initial.state.version
    )
    registry.train(requests([0.0, *WEEKLY_SALES[1:150]]))
    reverted = registry.train(requests(WEEKLY_SALES[:150]))
    assert_rows(reverted.accepted.select("run_no", "reused"), [(1, True)])
    assert_rows(
        registry.score(requests(WEEKLY_SALES)).accepted.select(
            "run_no", "training_run_no"
        ),
        [(3, 1)],
    )


def test_forecast_beyond_calendar_range_aborts_publish(spark, requests, tmp_path):
    calendar_df = spark.range(7 * 167).selectExpr(
        f"date_add(DATE'{FIRST_MONDAY}', int(id)) AS calendar_date"
    )
    with pytest.raises(PublishValidationError, match="calendar"):
        Registry(
            spark, str(tmp_path), SETTINGS_WITHOUT_TREES, calendar=calendar_df
        ).train(requests(WEEKLY_SALES))
    assert open_store(spark, str(tmp_path)).version == 0


def test_holdout_does_not_leak_into_champion_or_scale_and_persisted_trees_can_score(
    spark, requests, tmp_path
):
    # Boosted trees are the only candidate model that can learn a five-week cycle.
    cyclic_sales = [100.0 * (week % 5) for week in range(164)]
    registry = Registry(spark, str(tmp_path))
    trained = registry.train(
        requests(cyclic_sales[:160], [*cyclic_sales[:152], *[9999.0] * 8])
    )
    ((champion, _),) = (
        trained.state.read(MODELS).select("model_name", "scale").distinct().collect()
    )
    assert champion == "boosted_trees"
    statuses_df = (
        marts.latest_forecast(trained.state)
        .select("series_id", "release_status")
        .distinct()
    )
    assert_rows(statuses_df, [(1, "PLANNING_REVIEW"), (2, "REVIEW_REQUIRED")])

    scored = registry.score(requests(cyclic_sales))
    forecast_df = marts.get_run_forecasts(scored.state, scored.accepted).select(
        "horizon", "predicted"
    )
    assert_rows(
        forecast_df,
        [(step, 100.0 * ((163 + step) % 5)) for step in range(1, 9)],
        near=15,
    )


def test_custom_horizon_season_length_and_folds(spark, requests, tmp_path):
    settings = Settings(
        horizon=3, season_length=4, min_train_weeks=8, validation_folds=2
    )
    trained = Registry(spark, str(tmp_path), settings).train(
        requests([float(week % 4) for week in range(17)])
    )
    assert_rows(
        get_failure_reasons(trained),
        [(1, "sarima", "FIT_FAILED"), (1, "boosted_trees", "FIT_FAILED")],
    )
    assert trained.state.read(BACKTESTS).count() == 2 * 2 * 3 + 3
    forecast_df = marts.latest_forecast(trained.state).select(
        "horizon", "predicted", "upper_bound", "champion"
    )
    assert_rows(
        forecast_df,
        [(step, float(step), float(step), "seasonal_naive") for step in (1, 2, 3)],
    )


@pytest.mark.parametrize(
    "setting",
    [
        {"interval_level": 1},
        {"horizon": 0},
        {"horizon": 53},
        {"validation_folds": 1},
        {"min_train_weeks": 103},
    ],
)
def test_invalid_settings_are_rejected(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Settings(**setting)


def test_metrics_and_prediction_intervals_match_known_values(spark):
    predictions_df = spark.sql(
        """VALUES (1, 1, 100d, 90d), (1, 2, 100d, 120d), (1, 3, 100d, 70d), (1, 4, 100d, 140d), (2, 4, 0d, 1d)
        AS errors(series_id, horizon, actual, predicted)"""
    )
    scores_df = compute_validation_scores(predictions_df, ["series_id"], 0.8).select(
        "series_id", "mae", "wmape", "bias", "scale"
    )
    assert_rows(scores_df, [(1, 25.0, 0.25, 0.05, 20.0), (2, 1.0, None, None, 0.5)])
    intervals_df = with_bounds(
        predictions_df.filter("horizon = 4").selectExpr(
            "horizon", "predicted", "20d AS scale"
        )
    )
    assert_rows(
        intervals_df.select("lower_bound", "upper_bound"), [(100.0, 180.0), (0.0, 41.0)]
    )


def test_champion_ties_are_broken_by_rmse_then_candidate_order(spark):
    scores_df = spark.sql("""VALUES
            (1, 'seasonal_naive', 0.2d, 1d, 9d), (1, 'sarima', 0.2000000000001d, 1d, 8d),
            (2, 'moving_average_4', 0.2000000000001d, 1d, 8.000000000001d), (2, 'sarima', 0.2d, 1d, 8d),
            (3, 'seasonal_naive', NULL, 2d, 2d), (3, 'moving_average_4', NULL, 1d, 3d)
        AS scores(series_id, model_name, wmape, mae, rmse)""")
    champions_df = champions(scores_df, ["series_id"], SETTINGS_WITHOUT_TREES).select(
        "series_id", "model_name"
    )
    assert_rows(
        champions_df, [(1, "sarima"), (2, "moving_average_4"), (3, "moving_average_4")]
    )
