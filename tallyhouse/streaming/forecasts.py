"""Baseline forecasts, refreshed as weekly observations arrive for each series."""

from tallyhouse.forecasting.models import baseline_forecasts
from tallyhouse.forecasting.series import collect_valid_series
from tallyhouse.forecasting.settings import Settings
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.schemas import WEEKLY_SERIES, Table
from tallyhouse.streaming.runner import MicroBatch, StreamJob

BASELINE_FORECASTS = Table(
    "baseline_forecasts",
    "series_id bigint, horizon int, origin_date date, week_start date, seasonal_naive double, moving_average_4 double",
    key=("series_id",),
    grouped=True,
)


def build_baseline_scoring_job(settings: Settings = Settings()) -> StreamJob:
    """Build a job that maintains ``BASELINE_FORECASTS`` for valid series with at least one season of history.

    A late week that fills a gap makes a series eligible for forecasts; a duplicate or invalid week deletes them.
    """

    def process_batch(batch: MicroBatch) -> None:
        batch.draft.add(WEEKLY_SERIES, batch.arrived[WEEKLY_SERIES])
        affected_ids = batch.draft.added(WEEKLY_SERIES).select("series_id").distinct()
        history = lookup_join(
            batch.stored(WEEKLY_SERIES, affected_ids),
            affected_ids,
            ["series_id"],
            "left_semi",
        )
        forecasts = baseline_forecasts(
            collect_valid_series(history, settings.season_length), settings
        )
        batch.draft.add(BASELINE_FORECASTS, forecasts, removed=affected_ids)

    return StreamJob((WEEKLY_SERIES,), process_batch)
