"""Publish training and scoring runs with their lineage. Each submission is committed atomically."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.forecasting import models
from tallyhouse.forecasting.evaluation import BOUNDS_ARE_ORDERED, with_bounds
from tallyhouse.forecasting.fingerprint import data_hash, history_hash
from tallyhouse.forecasting.series import collect_series
from tallyhouse.forecasting.settings import Settings
from tallyhouse.forecasting.tables import (
    ACTIVE_MODELS,
    BACKTESTS,
    EVALUATIONS,
    FAILURES,
    FORECASTS,
    MODELS,
    RUNS,
)
from tallyhouse.forecasting.training import Training, train
from tallyhouse.functions.columns import with_columns, union_by_name, summarize
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.scratch import materialize_measured
from tallyhouse.sources.store import Draft, StoreState, open_store

REQUEST_KEY = ["series_id", "request_no"]


class PublishValidationError(RuntimeError):
    """Raised when forecasts fail validation. Nothing from the submission is published."""


def build_requests(
    weeks: DataFrame, weeks_missing: Mapping[int, int] | None = None
) -> DataFrame:
    """Build requests for every series in a DataFrame of ``series_id``, ``week_start`` and ``net_sales``.

    By default each series gets a single request, numbered 1, with its full history. To backfill past runs,
    ``weeks_missing`` maps each request number to the number of trailing weeks that had not yet arrived at that time.
    """
    map_entries = ", ".join(
        f"{request_no}, {missing}"
        for request_no, missing in (weeks_missing or {1: 0}).items()
    )
    requests_df = collect_series(weeks).selectExpr(
        "*", f"explode(map({map_entries})) AS (request_no, missing)"
    )
    available_history = "slice(history, 1, greatest(size(history) - missing, 0))"
    return requests_df.selectExpr(
        *REQUEST_KEY, "first_week", f"{available_history} AS history", "reason"
    )


@dataclass(frozen=True)
class SubmissionResult:
    """The outcome of a submission and the resulting registry state.

    ``accepted`` holds each accepted request with its run and a ``reused`` flag. ``failures`` holds the reasons for
    rejected requests and failed models.
    """

    state: StoreState
    accepted: DataFrame
    failures: DataFrame


@dataclass(frozen=True)
class Registry:
    """A registry of forecast runs for any number of series, stored in one folder.

    A request with the same data, version and run type as a stored run, or as an earlier request in its submission,
    reuses that run without refitting. If a ``calendar`` is given, any forecast week outside it fails the submission.
    """

    spark: SparkSession
    folder: str
    settings: Settings = Settings()
    calendar: DataFrame | None = None
    source_batch_id: int | None = None

    def train(self, requests: DataFrame) -> SubmissionResult:
        """Store a champion, forecast, evaluations and backtest per request, and activate each series' latest model."""
        too_short = f"size(history) < {self.settings.weeks_needed}"
        requests = with_columns(
            requests, reason=f"IF(reason = '' AND {too_short}, 'TOO_SHORT', reason)"
        )
        with open_store(self.spark, self.folder).publishing() as draft:
            requests_df, new_count = self._identify(draft, requests, "train")
            write_tasks, failures_df = [], None
            if new_count:
                series = requests_df.filter("is_new").select(
                    *REQUEST_KEY, "first_week", "history"
                )
                training = train(
                    models.spread(series, new_count, self.settings), self.settings
                )
                write_tasks, failures_df = (
                    self._add_training(draft, requests_df, training),
                    training.failures(),
                )
            accepted_df = self._accepted(draft, requests_df, "train")
            run_in_parallel(
                self.spark,
                *write_tasks,
                lambda: self._activate(draft, accepted_df),
                lambda: self._add_failures(draft, requests_df, failures_df, "train"),
            )
        return SubmissionResult(draft, accepted_df, draft.added(FAILURES))

    def score(self, requests: DataFrame) -> SubmissionResult:
        """Store a forecast per request using the series' active model, with its parameters and scale frozen.

        A request is rejected unless its history starts with the model's training history and the versions match.
        """
        with open_store(self.spark, self.folder).publishing() as draft:
            active_models_df = draft.read(MODELS).join(
                draft.read(ACTIVE_MODELS), ACTIVE_MODELS.columns, "left_semi"
            )
            validated_df = with_columns(
                requests.join(
                    active_models_df.withColumnRenamed("run_no", "training_run_no"),
                    "series_id",
                    "left",
                ),
                reason=f"""CASE
                    WHEN reason != '' THEN reason
                    WHEN model_name IS NULL THEN 'NO_MODEL'
                    WHEN version != '{self.settings.version}' THEN 'VERSION_CHANGED'
                    WHEN history_hash != {history_hash('slice(history, 1, trained_weeks)')} THEN 'HISTORY_CHANGED'
                    ELSE ''
                END""",
            )
            requests_df, _ = self._identify(draft, validated_df, "score")
            scored_df = models.predict(requests_df.filter("is_new"), self.settings)
            runs_df = self._add_runs(
                draft, scored_df.filter("failure IS NULL"), "score"
            )
            run_in_parallel(
                self.spark,
                lambda: self._add_forecasts(
                    draft,
                    scored_df.join(runs_df.select(*REQUEST_KEY, "run_no"), REQUEST_KEY),
                ),
                lambda: self._add_failures(
                    draft,
                    requests_df,
                    with_columns(scored_df, reason="failure"),
                    "score",
                ),
            )
        return SubmissionResult(
            draft, self._accepted(draft, requests_df, "score"), draft.added(FAILURES)
        )

    def _identify(
        self, state: StoreState, requests: DataFrame, run_type: str
    ) -> tuple[DataFrame, int]:
        """Hash the requests and flag those that need a run as ``is_new``. Return all requests and the count of new ones."""
        stored_df = self._runs(state, run_type).selectExpr(
            "series_id", "data_hash", "true AS is_stored"
        )
        hashed_df = with_columns(
            requests, data_hash=f"IF(reason = '', {data_hash()}, NULL)"
        )
        is_first = (
            "request_no = min(request_no) OVER (PARTITION BY series_id, data_hash)"
        )
        flagged_df = with_columns(hashed_df, is_first=is_first).join(
            stored_df, ["series_id", "data_hash"], "left"
        )
        flagged_df = with_columns(
            flagged_df, is_new="reason = '' AND is_first AND is_stored IS NULL"
        )
        requests_df, metrics = materialize_measured(
            flagged_df, "requests", new="count_if(is_new)"
        )
        return requests_df, metrics["new"]

    def _add_training(
        self, draft: Draft, requests_df: DataFrame, training: Training
    ) -> list[Callable]:
        """Append the new runs and return callables that write the related tables. These can run concurrently."""
        models_df = with_columns(
            training.models(),
            training_end_date="origin_date",
            version=f"'{self.settings.version}'",
        )
        runs_df = self._add_runs(
            draft,
            models_df.join(requests_df.select(*REQUEST_KEY, "data_hash"), REQUEST_KEY),
            "train",
        )

        def add_run_no(df: DataFrame) -> DataFrame:
            return df.join(runs_df.select(*REQUEST_KEY, "run_no"), REQUEST_KEY)

        return [
            lambda: self._add_forecasts(draft, add_run_no(models_df)),
            lambda: draft.add(MODELS, add_run_no(models_df)),
            lambda: draft.add(EVALUATIONS, add_run_no(training.scores())),
            lambda: draft.add(BACKTESTS, add_run_no(training.predictions())),
        ]

    def _activate(self, draft: Draft, accepted_df: DataFrame) -> None:
        latest_df = summarize(
            accepted_df, ["series_id"], run_no="max_by(run_no, request_no)"
        )
        draft.add(
            ACTIVE_MODELS,
            latest_df.join(
                draft.read(ACTIVE_MODELS), ACTIVE_MODELS.columns, "left_anti"
            ),
        )

    def _add_runs(
        self, draft: Draft, succeeded_df: DataFrame, run_type: str
    ) -> DataFrame:
        """Append and return the new runs, continuing ``run_no`` from each series' last stored run."""
        last_run_df = summarize(
            draft.read(RUNS), ["series_id"], last_run_no="max(run_no)"
        )
        numbered_df = with_columns(
            succeeded_df.join(last_run_df, "series_id", "left"),
            run_no="coalesce(last_run_no, 0) + row_number() OVER (PARTITION BY series_id ORDER BY request_no)",
        )
        run_metadata = {
            "run_type": run_type,
            "interval_level": self.settings.interval_level,
            "version": self.settings.version,
            "settings": self.settings.as_json,
            "source_batch_id": self.source_batch_id,
        }
        runs_df = with_columns(
            numbered_df.withColumns(
                {name: F.lit(value) for name, value in run_metadata.items()}
            ),
            champion="model_name",
            training_run_no="run_no" if run_type == "train" else "training_run_no",
            created_at="current_timestamp()",
        )
        draft.add(RUNS, runs_df)
        return draft.added(RUNS)

    def _add_forecasts(self, draft: Draft, predictions_df: DataFrame) -> None:
        forecasts_df = with_columns(
            with_bounds(models.explode_predictions(predictions_df)),
            week_start="target_date",
        )
        metrics = draft.add(
            FORECASTS,
            forecasts_df,
            disordered=f"count_if(({BOUNDS_ARE_ORDERED}) IS NOT TRUE)",
        )
        if metrics["disordered"]:
            raise PublishValidationError(
                f"{metrics['disordered']} forecasts do not lie between bounds of at least zero"
            )
        if self.calendar is not None:
            calendar_df = self.calendar.selectExpr("calendar_date AS week_start")
            forecast_weeks_df = draft.added(FORECASTS).select("week_start").distinct()
            if not forecast_weeks_df.join(
                calendar_df, "week_start", "left_anti"
            ).isEmpty():
                raise PublishValidationError(
                    "Some forecast weeks lie outside the calendar; a load extends it"
                )

    def _add_failures(
        self,
        draft: Draft,
        requests_df: DataFrame,
        failed_models_df: DataFrame | None,
        run_type: str,
    ) -> None:
        failures_df = requests_df.selectExpr(
            *REQUEST_KEY, "CAST(NULL AS string) AS model_name", "reason"
        )
        if failed_models_df is not None:
            failures_df = union_by_name(
                failures_df, failed_models_df.select(failures_df.columns)
            )
        labelled_df = with_columns(
            failures_df.filter("reason != ''"),
            submission=str(draft.version + 1),
            run_type=f"'{run_type}'",
        )
        draft.add(FAILURES, labelled_df)

    def _accepted(
        self, state: StoreState, requests_df: DataFrame, run_type: str
    ) -> DataFrame:
        valid_df = requests_df.filter("reason = ''").selectExpr(
            *REQUEST_KEY, "data_hash", "NOT is_new AS reused"
        )
        return valid_df.join(
            self._runs(state, run_type).drop("request_no"), ["series_id", "data_hash"]
        )

    def _runs(self, state: StoreState, run_type: str) -> DataFrame:
        return state.read(RUNS).filter(
            f"run_type = '{run_type}' AND version = '{self.settings.version}'"
        )
