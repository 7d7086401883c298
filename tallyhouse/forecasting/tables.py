"""Table definitions for the forecast registry. Runs are numbered per series."""

from tallyhouse.sources.schemas import Table

_RUN_KEY_SCHEMA = "series_id bigint, run_no int"
_PREDICTION_SCHEMA = "predicted double, lower_bound double, upper_bound double"

RUNS = Table(
    "runs",
    f"""{_RUN_KEY_SCHEMA}, run_type string, training_run_no int, request_no int, origin_date date, training_end_date date,
    champion string, interval_level double, data_hash string, version string, settings string,
    source_batch_id bigint, created_at timestamp""",
)
FORECASTS = Table(
    "forecasts",
    f"{_RUN_KEY_SCHEMA}, horizon int, week_start date, {_PREDICTION_SCHEMA}",
)
EVALUATIONS = Table(
    "evaluations",
    f"""{_RUN_KEY_SCHEMA}, model_name string, evaluation_set string, mae double, rmse double, wmape double, bias double,
    interval_coverage double, n int""",
)
BACKTESTS = Table(
    "backtests",
    f"""{_RUN_KEY_SCHEMA}, model_name string, evaluation_set string, origin_date date, horizon int, target_date date,
    actual double, {_PREDICTION_SCHEMA}""",
)
MODELS = Table(
    "models",
    f"""{_RUN_KEY_SCHEMA}, model_name string, scale double, phi double, mu double, sigma2 double, trees array<double>,
    trained_weeks int, training_end_date date, history_hash bigint, version string""",
)
# Maps each series to the training run whose model is used for scoring.
ACTIVE_MODELS = Table("active_models", _RUN_KEY_SCHEMA, key=("series_id",))
# model_name is null for rejected requests and set for failed candidates and champions.
FAILURES = Table(
    "failures",
    "series_id bigint, submission bigint, request_no int, run_type string, model_name string, reason string",
)

SEASONAL_AR_FITS = Table(
    "seasonal_ar_fits",
    "series_id bigint, observations int, fitted boolean, phi double, mu double, sigma2 double",
    key=("series_id",),
)
FAILED_CANDIDATES = Table(
    "failed_candidates", "series_id bigint, model_name string, reason string"
)
POOLED_FORECASTS = Table(
    "pooled_forecasts",
    "series_id bigint, stage string, horizon int, week_start date, actual double, predicted double",
)
