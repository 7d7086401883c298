from datetime import date
from statistics import mean

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from tallyhouse.forecasting import boosting, pooled
from tallyhouse.forecasting.features import feature_expressions, build_training_rows
from tallyhouse.forecasting.series import collect_valid_series
from tallyhouse.plans import forecasts
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.schemas import WEEKLY_SERIES
from tallyhouse.sources.store import open_store
from tests.support import forecast_model
from tests.support.compare import assert_rows
from tests.support.extracts import FIRST_MONDAY, Extracts

FIRST_MONDAY_EPOCH_DAY = (FIRST_MONDAY - date(1970, 1, 1)).days


def make_noisy_series(weeks: int, seed: int) -> np.ndarray:
    noise = np.random.default_rng(seed).normal(0, 30, weeks)
    return np.maximum(60 + 80 * np.sin(np.arange(weeks) / 8.3) + noise, 0)


def fit_tree_brute_force(
    x: np.ndarray, residuals: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a regression tree by exhaustive split search and return each row's leaf value."""

    def score_node(node_residuals: np.ndarray) -> float:
        return node_residuals.sum() ** 2 / (len(node_residuals) + boosting.LEAF_PENALTY)

    masks = (
        (
            x[:, feature] > threshold
            for feature in range(x.shape[1])
            for threshold in np.unique(x[:, feature])
        )
        if depth
        else ()
    )
    valid_masks = (
        mask
        for mask in masks
        if min(mask.sum(), (~mask).sum()) >= boosting.MIN_LEAF_ROWS
    )
    best_mask = max(
        valid_masks,
        key=lambda mask: score_node(residuals[mask]) + score_node(residuals[~mask]),
        default=None,
    )
    values = np.full(
        len(x),
        boosting.LEARNING_RATE * residuals.sum() / (len(x) + boosting.LEAF_PENALTY),
    )
    if best_mask is not None and score_node(residuals[best_mask]) + score_node(
        residuals[~best_mask]
    ) > score_node(residuals):
        for mask in (best_mask, ~best_mask):
            values[mask] = fit_tree_brute_force(x[mask], residuals[mask], depth - 1)
    return values


@pytest.mark.parametrize("weeks", [58, 63, 150])
def test_boosting_matches_exhaustive_split_search(monkeypatch, weeks):
    monkeypatch.setattr(boosting, "TREES", 30)
    history = make_noisy_series(weeks, seed=weeks)
    lag_windows = np.lib.stride_tricks.sliding_window_view(history[:-1], 52)
    week_starts = FIRST_MONDAY_EPOCH_DAY + 7 * np.arange(52, weeks)
    x = boosting.features(lag_windows / history.max(), week_starts)
    y = history[52:]
    expected = np.full(len(y), y.mean())
    for _ in range(30):
        expected += fit_tree_brute_force(x, y - expected, depth=2)

    model = boosting.fit([history], np.array([FIRST_MONDAY_EPOCH_DAY]))
    fitted = boosting.forecast(
        model.repeat(len(y), axis=0), lag_windows, week_starts - 7, horizon=1
    )
    assert fitted[:, 0] == pytest.approx(expected, rel=1e-5)


def test_model_is_independent_of_other_series_in_batch():
    histories = [
        make_noisy_series(140, seed=1),
        1e30 * make_noisy_series(300, seed=2),
        np.zeros(120),
        make_noisy_series(104, seed=3),
    ]
    batch_models = boosting.fit(histories, np.full(4, FIRST_MONDAY_EPOCH_DAY))
    for history, model in zip(histories, batch_models, strict=True):
        assert np.array_equal(
            boosting.fit([history], np.array([FIRST_MONDAY_EPOCH_DAY]))[0], model
        )


def test_sparse_series_scores_only_candidate_split_points(monkeypatch):
    history = np.zeros(200)
    candidate_counts = set()
    best_split = boosting._SortedTrainingRows.best_split
    history[::29] = 5

    def best_split_spy(rows, sums, counts):
        candidate_counts.add(sums.size)
        return best_split(rows, sums, counts)

    monkeypatch.setattr(boosting._SortedTrainingRows, "best_split", best_split_spy)
    boosting.fit([history], np.array([FIRST_MONDAY_EPOCH_DAY]))
    x = boosting.features(
        np.lib.stride_tricks.sliding_window_view(history[:-1], 52),
        FIRST_MONDAY_EPOCH_DAY + 7 * np.arange(52, 200),
    )
    assert candidate_counts == {1 + sum(len(np.unique(feature)) - 1 for feature in x.T)}


def test_multi_step_forecast_is_recursive():
    history = make_noisy_series(140, seed=4)
    origin = np.array([FIRST_MONDAY_EPOCH_DAY + 7 * 139])
    model = boosting.fit([history], np.array([FIRST_MONDAY_EPOCH_DAY]))
    (predictions,) = boosting.forecast(model, history[None, -52:], origin, horizon=8)
    for step in range(8):
        lag_window = np.append(history, predictions[:step])[None, -52:]
        assert boosting.forecast(model, lag_window, origin + 7 * step, horizon=1)[
            0, 0
        ] == pytest.approx(predictions[step])


def test_numpy_features_match_feature_table(spark, tmp_path):
    extracts = Extracts()
    history = make_noisy_series(400, seed=5)
    extracts.series(1, history)
    feature_rows = (
        forecasts.lag_features(spark, extracts.write(tmp_path))
        .orderBy("week_start")
        .collect()
    )
    lag_windows = np.lib.stride_tricks.sliding_window_view(history[:-1], 52)
    numpy_features = boosting.features(
        lag_windows, FIRST_MONDAY_EPOCH_DAY + 7 * np.arange(52, 400)
    )
    assert numpy_features == pytest.approx(
        np.array([row[3:] for row in feature_rows]), rel=1e-6
    )


def test_holdout_weeks_do_not_leak_into_predictions(spark, tmp_path):
    extracts = Extracts()
    history = make_noisy_series(112, seed=6)
    extracts.series(1, history)
    extracts.series(2, [*history[:-8], *[1e6] * 8])
    extracts.series(3, history[1:])
    counts_df = (
        forecasts.boosted_tree_forecast(spark, extracts.write(tmp_path))
        .groupBy("horizon", "predicted")
        .count()
    )
    assert_rows(counts_df.drop("predicted"), [(horizon, 2) for horizon in range(1, 9)])


def assert_beats_mean_baseline(rows: list, source_dir: str) -> None:
    valid_series = forecast_model.load_valid_series(source_dir)
    series_by_id = {
        series.series_id: series for series in valid_series if len(series.values) >= 112
    }
    assert len(rows) == 8 * len(series_by_id)
    assert all(
        row.actual == series_by_id[row.series_id].values[row.horizon - 9]
        and row.predicted >= 0
        for row in rows
    )
    total_abs_error = sum(abs(row.actual - row.predicted) for row in rows)
    assert total_abs_error <= 0.6 * sum(
        abs(row.actual - mean(series_by_id[row.series_id].values[:-8])) for row in rows
    )


def test_per_series_trees_beat_mean_baseline(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    assert_beats_mean_baseline(
        forecasts.boosted_tree_forecast(spark, source_dir).collect(), source_dir
    )


def test_pooled_trees_beat_mean_baseline_and_are_persisted(spark, data_dir, tmp_path):
    source_dir = str(data_dir / "sf0.01")
    store_dir = str(tmp_path)
    series_df = collect_valid_series(Source(spark, source_dir).read(WEEKLY_SERIES), 112)
    rows = pooled.evaluate_and_forecast(
        series_df, 8, open_store(spark, store_dir)
    ).collect()
    assert_beats_mean_baseline(
        [row for row in rows if row.stage == "holdout"], source_dir
    )

    loaded_model = pooled.load_model(open_store(spark, store_dir))
    assert loaded_model.getNumTrees == 200
    predictions_df = pooled.predict(loaded_model, series_df, 8).selectExpr(
        "series_id", "NULL", "posexplode(predicted)"
    )
    future_rows = (row for row in rows if row.stage == "future")
    assert_rows(
        predictions_df,
        [
            (row.series_id, row.actual, row.horizon - 1, row.predicted)
            for row in future_rows
        ],
    )


@pytest.mark.parametrize("count", [3, 150])
def test_pooled_trees_match_mllib_with_at_most_one_pass_per_tree(
    spark, monkeypatch, count
):
    monkeypatch.setattr(pooled, "TREES", 30)
    histories = [
        (series_id, FIRST_MONDAY, make_noisy_series(150, seed=series_id).tolist())
        for series_id in range(count)
    ]
    series_df = spark.createDataFrame(
        histories, "series_id bigint, first_week date, history array<double>"
    )
    spark.sparkContext.setJobGroup(f"pooled-{count}", "Fitting pooled trees")
    try:
        model = pooled.fit(series_df)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"pooled-{count}"))
        <= 30 + 25
    )

    train_df = build_training_rows(
        pooled._scale_history(
            series_df.repartition(1).sortWithinPartitions("series_id")
        )
    )
    train_df = train_df.select(
        "target", pooled._assemble_features(*feature_expressions("week_number"))
    )
    estimator = GBTRegressor(
        labelCol="target",
        maxIter=30,
        maxDepth=2,
        stepSize=0.04,
        minInstancesPerNode=4,
        seed=42,
    )
    actual, expected = (
        [row.prediction for row in m.transform(train_df).collect()]
        for m in (model, estimator.fit(train_df))
    )
    assert actual == pytest.approx(expected, abs=1e-9)


def assert_valid_forecast(
    rows: list, weeks: list[dict], excluded_weeks: int = 0
) -> None:
    """Assert that the champion among all four candidates, its holdout error, forecast and bounds match the reference model."""
    weeks = sorted(weeks, key=lambda week: week["week_start"])
    series = forecast_model.Series(
        0, weeks[0]["week_start"], tuple(float(week["net_sales"]) for week in weeks)
    )
    trained = forecast_model.train(
        series.without_last(excluded_weeks),
        (*forecast_model.CANDIDATE_MODELS, "boosted_trees"),
    )
    for row, expected in zip(
        sorted(rows, key=lambda row: row.horizon), trained.forecast(series), strict=True
    ):
        for name in row.asDict().keys() & expected.keys():
            is_float = isinstance(expected[name], float)
            assert row[name] == (
                pytest.approx(expected[name], rel=1e-6, abs=1e-5)
                if is_float
                else expected[name]
            ), name
