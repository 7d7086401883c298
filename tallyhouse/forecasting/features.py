"""Lag, rolling-mean and calendar features for tree models, using only data available before the target week."""

from pyspark.sql import DataFrame

from tallyhouse.forecasting.boosting import LAGS, MEAN_WINDOWS, MAX_LAG, WEEKS_PER_YEAR
from tallyhouse.forecasting.series import get_key_columns, nth_week_start
from tallyhouse.functions.columns import alias_expressions


def feature_expressions(week_number: str) -> dict[str, str]:
    """Return SQL expressions for the features of a series' n-th week. They read only earlier weeks of ``history``."""

    def lag(weeks: int) -> str:
        return f"element_at(history, {week_number} - {weeks})"

    angle = f"2 * pi() * weekofyear({nth_week_start(week_number)}) / {WEEKS_PER_YEAR}d"
    return {
        **{f"lag_{k}": lag(k) for k in LAGS},
        **{
            f"mean_{k}": f"({' + '.join(map(lag, range(k, 0, -1)))}) / {k}"
            for k in MEAN_WINDOWS
        },
        "week_sin": f"sin({angle})",
        "week_cos": f"cos({angle})",
        "month": f"month({nth_week_start(week_number)})",
    }


def build_training_rows(series_df: DataFrame) -> DataFrame:
    """Return ``week_start``, ``target`` and the features for each week with a full year of prior history."""
    weeks_df = series_df.filter(f"size(history) > {MAX_LAG}").selectExpr(
        "*", f"explode(sequence({MAX_LAG + 1}, size(history))) AS week_number"
    )
    return weeks_df.selectExpr(
        *get_key_columns(series_df),
        f"{nth_week_start('week_number')} AS week_start",
        "element_at(history, week_number) AS target",
        *alias_expressions(feature_expressions("week_number")),
    )
