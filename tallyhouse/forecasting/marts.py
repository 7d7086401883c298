"""Planning data marts over the forecast registry. ``actuals_df`` has columns series_id, week_start and net_sales."""

from pyspark.sql import DataFrame

from tallyhouse.forecasting.evaluation import (
    BOUNDS_ARE_ORDERED,
    REVIEW_REQUIRED,
    release_status,
)
from tallyhouse.forecasting.tables import (
    BACKTESTS,
    EVALUATIONS,
    FORECASTS,
    MODELS,
    RUNS,
)
from tallyhouse.functions.columns import with_columns, union_by_name, summarize
from tallyhouse.functions.measures import single_value_or_default
from tallyhouse.operators.quality import row_violations
from tallyhouse.sources.schemas import Table
from tallyhouse.sources.store import StoreState

RUN_KEY = ["series_id", "run_no"]
WEEK_KEY = ["series_id", "week_start"]

# Guidance text shown on the decision card.
REVIEW_REQUIRED_GUIDANCE = "Review model and sales history before changing plans"
DEFAULT_GUIDANCE = "Review forecast with the sales planning team"


def get_latest_runs(registry: StoreState) -> DataFrame:
    """Return the run with the highest ``run_no`` for each series."""
    ranked_df = with_columns(
        registry.read(RUNS),
        recency="row_number() OVER (PARTITION BY series_id ORDER BY run_no DESC)",
    )
    return ranked_df.filter("recency = 1").drop("recency")


def get_run_forecasts(registry: StoreState, runs_df: DataFrame) -> DataFrame:
    """Return the runs' weekly forecasts with lineage and the holdout wMAPE and release status of their training runs."""
    holdout_df = registry.read(EVALUATIONS).filter("evaluation_set = 'holdout'")
    wmape_df = holdout_df.selectExpr(
        "series_id", "run_no AS training_run_no", "wmape AS holdout_wmape"
    )
    evaluated_df = runs_df.join(wmape_df, ["series_id", "training_run_no"], "left")
    return registry.read(FORECASTS).join(
        with_columns(evaluated_df, release_status=release_status("holdout_wmape")),
        RUN_KEY,
    )


def latest_forecast(registry: StoreState) -> DataFrame:
    """Return the forecast from the latest run of each series."""
    return get_run_forecasts(registry, get_latest_runs(registry))


def latest_evaluations(registry: StoreState) -> DataFrame:
    """Return the validation and holdout metrics of the training run used by each series' latest run."""
    return filter_by_training_runs(registry, EVALUATIONS, get_latest_runs(registry))


def latest_backtest(registry: StoreState) -> DataFrame:
    """Return the validation and holdout predictions of the training run used by each series' latest run."""
    return filter_by_training_runs(registry, BACKTESTS, get_latest_runs(registry))


def filter_by_training_runs(
    registry: StoreState, table: Table, runs_df: DataFrame
) -> DataFrame:
    """Filter a table to the training runs referenced by ``runs_df``."""
    df = registry.read(table).withColumnRenamed("run_no", "training_run_no")
    return df.join(runs_df, ["series_id", "training_run_no"], "left_semi")


def forecast_errors(registry: StoreState, actuals_df: DataFrame) -> DataFrame:
    """Compute the error of every published forecast week that has an actual. Under-forecasting gives a positive error."""
    forecasts_df = registry.read(FORECASTS).join(
        registry.read(RUNS).select(*RUN_KEY, "champion"), RUN_KEY
    )
    return with_columns(
        forecasts_df.join(
            actuals_df.selectExpr(*WEEK_KEY, "net_sales AS actual"), WEEK_KEY
        ),
        forecast_error="actual - predicted",
        ape="try_divide(abs(actual - predicted), actual)",
    )


def forecast_chart(registry: StoreState, actuals_df: DataFrame) -> DataFrame:
    """Return chart data per series and week: the actual if there is one, otherwise the latest forecast."""
    forecast_df = latest_forecast(registry).select(
        *WEEK_KEY, "predicted", "lower_bound", "upper_bound"
    )
    return summarize(
        union_by_name(
            actuals_df.selectExpr(*WEEK_KEY, "net_sales AS actual"), forecast_df
        ),
        WEEK_KEY,
        actual="max(actual)",
        **{
            column: f"IF(count(actual) = 0, max({column}), NULL)"
            for column in forecast_df.columns[len(WEEK_KEY) :]
        },
    )


def chart_totals(chart_df: DataFrame) -> DataFrame:
    """Sum actuals, forecasts and bounds across series by week. Summed bounds are wider than an interval for the total."""
    measures = {"actual_sales": "actual", "forecast_sales": "predicted"} | {
        b: b for b in ("lower_bound", "upper_bound")
    }
    return summarize(
        chart_df,
        ["week_start"],
        **{name: f"sum({column})" for name, column in measures.items()},
    )


def decision_cards(registry: StoreState, series_ids_df: DataFrame) -> DataFrame:
    """Return status, champion, forecast total, holdout metrics and guidance per series, even if it has no forecast."""
    holdout_df = latest_evaluations(registry).filter("evaluation_set = 'holdout'")
    cards_df = summarize(
        union_by_name(
            series_ids_df.select("series_id"), latest_forecast(registry), holdout_df
        ),
        ["series_id"],
        model_status=single_value_or_default("release_status", "NO FORECAST"),
        champion=single_value_or_default("champion", "NO MODEL"),
        origin_date="max(origin_date)",
        eight_week_forecast="sum(predicted)",
        holdout_wmape="max(wmape)",
        holdout_coverage="max(interval_coverage)",
        holdout_bias="max(bias)",
    )
    needs_review = f"model_status = '{REVIEW_REQUIRED}'"
    return with_columns(
        cards_df,
        planning_guidance=f"IF({needs_review}, '{REVIEW_REQUIRED_GUIDANCE}', '{DEFAULT_GUIDANCE}')",
    )


def audit_constraints(registry: StoreState) -> DataFrame:
    """Report checked and violation counts per table and rule: primary keys, foreign keys to runs and bound ordering."""
    parent_runs_df = registry.read(RUNS).selectExpr(*RUN_KEY, "run_type AS parent_type")
    training_run_rule = {"training_run": "parent_type = 'train'"}
    evaluation_key = [*RUN_KEY, "model_name", "evaluation_set"]
    constraints = {
        FORECASTS: (
            [*RUN_KEY, "week_start"],
            {"run": "parent_type IS NOT NULL", "bounds": BOUNDS_ARE_ORDERED},
        ),
        MODELS: (RUN_KEY, training_run_rule),
        EVALUATIONS: (evaluation_key, training_run_rule),
        BACKTESTS: ([*evaluation_key, "origin_date", "horizon"], training_run_rule),
    }
    violation_dfs = [
        row_violations(
            registry.read(table).join(parent_runs_df, RUN_KEY, "left"),
            {table.name: "true"},
            key,
            rules,
        )
        for table, (key, rules) in constraints.items()
    ]
    training_run_key = ["series_id", "training_run_no"]
    runs_df = registry.read(RUNS).join(
        parent_runs_df.toDF(*training_run_key, "parent_type"), training_run_key, "left"
    )
    return union_by_name(
        row_violations(runs_df, {RUNS.name: "true"}, RUN_KEY, training_run_rule),
        *violation_dfs,
    )
