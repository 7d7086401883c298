"""Forecast evaluation: error metrics, calibrated prediction intervals, champion selection and the release gate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.forecasting.settings import Settings
from tallyhouse.functions.columns import with_columns, summarize

# The release gate is advisory: it sets a forecast's status and never blocks publishing.
MAX_HOLDOUT_WMAPE = 0.30
REVIEW_REQUIRED = "REVIEW_REQUIRED"
PLANNING_REVIEW = "PLANNING_REVIEW"

# Tolerances that keep floating-point error from affecting champion selection or interval coverage.
TIE_TOLERANCE = 1e-9
BOUND_TOLERANCE = 1e-6

# Over-forecasting gives a positive bias. wMAPE and bias are null when all actuals are zero.
ERROR_METRICS = {
    "mae": "avg(abs(predicted - actual))",
    "rmse": "sqrt(avg(pow(predicted - actual, 2)))",
    "wmape": "try_divide(sum(abs(predicted - actual)), sum(abs(actual)))",
    "bias": "try_divide(sum(predicted - actual), sum(abs(actual)))",
    "n": "CAST(count(1) AS int)",
}

# Errors are assumed to grow with the square root of the horizon.
SCALED_RESIDUAL = "abs(actual - predicted) / sqrt(horizon)"
BOUNDS_ARE_ORDERED = (
    "0 <= lower_bound AND lower_bound <= predicted AND predicted <= upper_bound"
)


def release_status(holdout_wmape: str) -> str:
    """Return the SQL expression for the release status. A null wMAPE also yields ``REVIEW_REQUIRED``."""
    return f"IF({holdout_wmape} <= {MAX_HOLDOUT_WMAPE}d, '{PLANNING_REVIEW}', '{REVIEW_REQUIRED}')"


def compute_validation_scores(
    predictions_df: DataFrame, group_cols: Sequence[str], coverage_level: float
) -> DataFrame:
    """Compute error metrics and the prediction interval ``scale`` for each series and model.

    The scale is the conformal quantile of the folds' small sample of scaled residuals: the value at ``residual_rank``.
    """
    rank = f"CAST(least(count(1), ceil((count(1) + 1) * {coverage_level}BD)) AS int)"
    residuals = f"sort_array(collect_list({SCALED_RESIDUAL}))"
    return summarize(
        predictions_df,
        group_cols,
        **ERROR_METRICS,
        residual_rank=rank,
        scale=f"element_at({residuals}, {rank})",
    )


def with_bounds(predictions_df: DataFrame) -> DataFrame:
    """Add interval bounds that widen with the square root of the horizon, clipping the lower bound at zero."""
    margin = "scale * sqrt(horizon)"
    return with_columns(
        predictions_df,
        lower_bound=f"greatest(predicted - {margin}, 0d)",
        upper_bound=f"predicted + {margin}",
    )


def holdout_scores(predictions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute error metrics and interval coverage, the fraction of actuals within the prediction bounds."""
    is_covered = f"actual >= lower_bound - {BOUND_TOLERANCE} AND actual <= upper_bound + {BOUND_TOLERANCE}"
    return summarize(
        predictions_df,
        group_cols,
        **ERROR_METRICS,
        interval_coverage=f"avg(IF({is_covered}, 1d, 0d))",
    )


def champions(
    scores_df: DataFrame, group_cols: Sequence[str], settings: Settings
) -> DataFrame:
    """Select the best model's validation scores for each series, adding the number of ``candidates``.

    Models are ranked by lowest wMAPE, or by MAE if all actuals are zero. Ties are broken by RMSE, then candidate order.
    """
    window = f"OVER (PARTITION BY {', '.join(group_cols)})"
    remaining_df = with_columns(scores_df, candidates=f"CAST(count(1) {window} AS int)")
    candidate_order = f"array_position(array({', '.join(map(repr, settings.candidates))}), model_name)"
    for criterion in ("coalesce(wmape, mae)", "rmse", candidate_order):
        ties_with_best = (
            f"{criterion} * {1 - TIE_TOLERANCE}d <= min({criterion}) {window}"
        )
        remaining_df = (
            with_columns(remaining_df, stays=ties_with_best)
            .filter("stays")
            .drop("stays")
        )
    return remaining_df
