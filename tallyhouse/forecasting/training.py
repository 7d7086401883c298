"""Backtest all candidates, select a champion on validation data only, evaluate it on the holdout and refit on all data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.forecasting import evaluation, models
from tallyhouse.forecasting.fingerprint import history_hash
from tallyhouse.forecasting.series import split_holdout, get_key_columns, rolling_splits
from tallyhouse.forecasting.settings import Settings
from tallyhouse.functions.columns import with_columns, union_by_name
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class Backtest:
    """Validation forecasts. ``trials`` holds one row of arrays per series, candidate model and forecast origin."""

    trials: DataFrame
    keys: list[str]
    settings: Settings

    @classmethod
    def of(cls, series: DataFrame, settings: Settings) -> "Backtest":
        """Run walk-forward validation on series with enough history. A candidate that fails one fold fails them all."""
        keys = get_key_columns(series)
        folds_df = rolling_splits(series, settings).filter(
            f"fold <= {settings.validation_folds}"
        )
        candidates_df = folds_df.selectExpr(
            "*",
            f"explode(array({', '.join(map(repr, settings.candidates))})) AS model_name",
        )
        trials_df = models.fit_predict(candidates_df, settings).select(
            *keys, "model_name", "fold", "origin_date", "actual", "predicted", "failure"
        )
        return cls(
            _propagate_failures(trials_df, [*keys, "model_name"]), keys, settings
        )

    def materialized(self) -> "Backtest":
        """Materialize the trials so that repeated reads do not refit the models."""
        return Backtest(materialize(self.trials, "backtest"), self.keys, self.settings)

    def predictions(self) -> DataFrame:
        return models.explode_predictions(self.trials.filter("failure IS NULL"))

    def failures(self) -> DataFrame:
        return _select_failures(self.trials.filter("fold = 1"), self.keys)

    def scores(self) -> DataFrame:
        group_columns = [*self.keys, "model_name"]
        return evaluation.compute_validation_scores(
            self.predictions(), group_columns, self.settings.interval_level
        )

    def champions(self) -> DataFrame:
        return evaluation.champions(self.scores(), self.keys, self.settings)


@dataclass(frozen=True)
class Training:
    """A backtest and its champions' fits in ``finals``: one excluding the holdout and, if refitted, one on all data."""

    backtest: Backtest
    finals: DataFrame

    @classmethod
    def of(
        cls, series: DataFrame, backtest: Backtest, refit: bool = True
    ) -> "Training":
        settings, keys = backtest.settings, backtest.keys
        holdout_sizes = (
            f"array({settings.horizon}, 0)" if refit else f"array({settings.horizon})"
        )
        champions_df = series.join(
            backtest.champions().select(*keys, "model_name", "scale"), keys
        )
        splits_df = split_holdout(
            champions_df.selectExpr("*", f"explode({holdout_sizes}) AS held_back"),
            "held_back",
            settings.horizon,
        )
        final_fits_df = with_columns(
            models.predict(models.fit(splits_df, settings), settings),
            trained_weeks="size(history)",
            history_hash=history_hash("history"),
            trees="IF(held_back = 0, trees, NULL)",
        )
        return cls(backtest, _propagate_failures(final_fits_df.drop("history"), keys))

    def models(self) -> DataFrame:
        """Return one row per trained series with its champion as ``model_name``, frozen parameters and forecast."""
        return self.finals.filter("held_back = 0 AND failure IS NULL")

    def holdout_predictions(self) -> DataFrame:
        return evaluation.with_bounds(
            models.explode_predictions(
                self.finals.filter("held_back > 0 AND failure IS NULL")
            )
        )

    def holdout_scores(self) -> DataFrame:
        return evaluation.holdout_scores(
            self.holdout_predictions(), [*self.backtest.keys, "model_name"]
        )

    def predictions(self) -> DataFrame:
        return _union_evaluation_sets(
            self.backtest.predictions(), self.holdout_predictions()
        )

    def scores(self) -> DataFrame:
        return _union_evaluation_sets(self.backtest.scores(), self.holdout_scores())

    def failures(self) -> DataFrame:
        """Return the candidates that failed in validation and the champions that failed later, producing no model."""
        champion_fits_df = with_columns(
            self.finals.filter("held_back > 0"), failure="concat('CHAMPION_', failure)"
        )
        return self.backtest.failures().union(
            _select_failures(champion_fits_df, self.backtest.keys)
        )


def train(series: DataFrame, settings: Settings) -> Training:
    """Train every series with enough history, materializing the results so that each model is fitted only once."""
    training = Training.of(series, Backtest.of(series, settings).materialized())
    return Training(training.backtest, materialize(training.finals, "champions"))


def _propagate_failures(fits_df: DataFrame, partition_columns: list[str]) -> DataFrame:
    return with_columns(
        fits_df,
        failure=f"min(failure) OVER (PARTITION BY {', '.join(partition_columns)})",
    )


def _select_failures(fits_df: DataFrame, keys: list[str]) -> DataFrame:
    return fits_df.filter("failure IS NOT NULL").selectExpr(
        *keys, "model_name", "failure AS reason"
    )


def _union_evaluation_sets(
    validation_df: DataFrame, holdout_df: DataFrame
) -> DataFrame:
    return union_by_name(
        with_columns(validation_df, evaluation_set="'validation'"),
        with_columns(holdout_df, evaluation_set="'holdout'"),
    )
