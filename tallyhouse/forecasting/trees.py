"""Per-series boosted-tree models. Spark distributes the series, and each task fits its partition in small batches."""

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.forecasting import boosting
from tallyhouse.forecasting.series import LAST_WEEK_START

# Serialize the module with the tasks so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(boosting)

# Small enough for a batch's cumulative sums to fit in one core's CPU cache.
SERIES_PER_BATCH = 32


def fit_trees_column(history: str = "history", horizon: int | None = None) -> Column:
    """Return the trees fitted to a history starting at ``first_week``, or only their forecast if ``horizon`` is given.

    The result is null if the history is null or no longer than a year.
    """
    batch_size = SERIES_PER_BATCH

    @F.pandas_udf("array<double>")
    def fit_trees(histories: pd.Series, first_weeks: pd.Series) -> pd.Series:
        results = [None] * len(histories)
        # The series with the most candidate splits determines a batch's cost, so batch sparse series together.
        valid_indices = sorted(
            np.flatnonzero(histories.notna()),
            key=lambda i: np.count_nonzero(histories.iloc[i]),
        )
        for start in range(0, len(valid_indices), batch_size):
            batch_indices = valid_indices[start : start + batch_size]
            batch_histories, batch_first_weeks = histories.iloc[
                batch_indices
            ].tolist(), first_weeks.iloc[batch_indices].to_numpy(int)
            batch_results = boosting.fit(batch_histories, batch_first_weeks)
            if horizon:
                origins = batch_first_weeks + [
                    7 * (len(values) - 1) for values in batch_histories
                ]
                recent_values = np.stack(
                    [values[-boosting.MAX_LAG :] for values in batch_histories]
                )
                batch_results = boosting.forecast(
                    batch_results, recent_values, origins, horizon
                )
            for index, result in zip(batch_indices, batch_results, strict=True):
                results[index] = result
        return pd.Series(results, dtype=object)

    valid_history = f"IF(size({history}) > {boosting.MAX_LAG}, {history}, NULL)"
    return fit_trees(F.expr(valid_history), F.expr("unix_date(first_week)"))


def forecast_trees_column(horizon: int) -> Column:
    """Return the recursive forecast of ``trees`` from the end of ``history``, or null if ``trees`` is null."""

    @F.pandas_udf("array<double>")
    def forecast_with_trees(
        models: pd.Series, recent_values: pd.Series, origins: pd.Series
    ) -> pd.Series:
        forecasts = [None] * len(models)
        valid_indices = np.flatnonzero(models.notna())
        if len(valid_indices):
            stacked_inputs = (
                np.stack(column.iloc[valid_indices].tolist())
                for column in (models, recent_values)
            )
            predictions = boosting.forecast(
                *stacked_inputs, origins.iloc[valid_indices].to_numpy(int), horizon
            )
            for index, prediction in zip(valid_indices, predictions, strict=True):
                forecasts[index] = prediction
        return pd.Series(forecasts, dtype=object)

    last_year = f"slice(history, -{boosting.MAX_LAG}, {boosting.MAX_LAG})"
    return forecast_with_trees(
        "trees", F.expr(last_year), F.expr(f"unix_date({LAST_WEEK_START})")
    )
