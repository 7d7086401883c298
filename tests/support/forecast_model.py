"""Unoptimized reference implementation of forecasting that processes one series at a time."""

import math
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cache
from itertools import groupby

import numpy as np

from tallyhouse.forecasting import boosting
from tests.support.compare import run_reference_query

CANDIDATE_MODELS = ("seasonal_naive", "moving_average_4", "sarima")
HORIZONS = range(1, 9)


@dataclass(frozen=True)
class Series:
    series_id: int
    first_week: date
    values: tuple[float, ...]

    @property
    def origin(self) -> date:
        return self.first_week + timedelta(weeks=len(self.values) - 1)

    def without_last(self, weeks: int) -> "Series":
        return Series(
            self.series_id,
            self.first_week,
            self.values[: max(len(self.values) - weeks, 0)],
        )


def load_valid_series(source_dir: str) -> list[Series]:
    weeks = sorted(
        run_reference_query(source_dir, "valid_weeks"),
        key=lambda row: (row["series_id"], row["week_start"]),
    )
    grouped = (
        (key, list(rows))
        for key, rows in groupby(weeks, key=lambda row: row["series_id"])
    )
    return [
        Series(key, rows[0]["week_start"], tuple(row["net_sales"] for row in rows))
        for key, rows in grouped
    ]


@cache
def fit_seasonal_ar(values: tuple[float, ...]) -> dict | None:
    """Fit AR(1) to the seasonal differences by coarse-to-fine grid search, computing the likelihood directly from residuals."""
    z = np.array(values[52:], np.longdouble) - np.array(values[:-52], np.longdouble)
    if np.ptp(z) < 1e-6:
        return None
    grid = np.linspace(-0.999999, 0.999999, 401, dtype=np.longdouble)
    for _ in range(9):
        phi = grid[:, None]
        first_weight = np.sqrt(1 - phi**2)
        response = np.hstack([first_weight * z[0], z[1:] - phi * z[:-1]])
        regressor = np.hstack([first_weight, np.repeat(1 - phi, len(z) - 1, axis=1)])
        mu = (response * regressor).sum(axis=1) / (regressor**2).sum(axis=1)
        sse = ((response - mu[:, None] * regressor) ** 2).sum(axis=1)
        best_idx = int(np.argmin(len(z) * np.log(sse) - np.log(1 - grid**2)))
        params = {
            "phi": float(grid[best_idx]),
            "mu": float(mu[best_idx]),
            "sigma2": float(sse[best_idx] / len(z)),
        }
        grid = np.linspace(
            grid[max(best_idx - 1, 0)], grid[min(best_idx + 1, len(grid) - 1)], 21
        )
    return params if abs(params["phi"]) < 0.9999 else None


@cache
def tree_forecast(series: Series, trained_on: Series) -> list[float]:
    """Forecast one series with the production boosted trees; other tests check their fit against an exhaustive split search."""
    first_day, origin_day = (
        np.array([(day - date(1970, 1, 1)).days])
        for day in (series.first_week, series.origin)
    )
    trees = boosting.fit([np.array(trained_on.values)], first_day)
    return boosting.forecast(trees, np.array([series.values[-52:]]), origin_day, 8)[
        0
    ].tolist()


def forecast(
    model: str,
    series: Series,
    trained_on: Series | None = None,
    scale: float | None = None,
) -> list[dict]:
    """Return one row for each of the eight horizons, or an empty list if the model cannot be fitted."""
    y = series.values
    params = fit_seasonal_ar((trained_on or series).values) if model == "sarima" else {}
    if params is None:
        return []
    rows = []
    for h in HORIZONS:
        predicted = (
            sum(y[-4:]) / len(y[-4:])
            if model == "moving_average_4"
            else y[len(y) + h - 53]
        )
        if model == "boosted_trees":
            predicted = tree_forecast(series, trained_on or series)[h - 1]
        elif params:
            predicted = max(
                predicted
                + params["mu"]
                + params["phi"] ** h * (y[-1] - y[-53] - params["mu"]),
                0.0,
            )
        target_week = series.origin + timedelta(weeks=h)
        rows.append(
            {
                "series_id": series.series_id,
                "model_name": model,
                "origin_date": series.origin,
                "horizon": h,
                "week_start": target_week,
                "target_date": target_week,
                "predicted": predicted,
                "lower_bound": (
                    None
                    if scale is None
                    else max(predicted - scale * math.sqrt(h), 0.0)
                ),
                "upper_bound": (
                    None if scale is None else predicted + scale * math.sqrt(h)
                ),
            }
        )
    return rows


def backtest(
    series: Series, models: tuple[str, ...] = CANDIDATE_MODELS
) -> dict[str, list[dict]]:
    """Return the 32 validation rows for each candidate model that could be fitted in every fold."""
    if len(series.values) < 144:
        return {}
    rows_by_model = {
        model: [
            row
            for weeks_back in (40, 32, 24, 16)
            for row in _evaluate_forecast(model, series, weeks_back)
        ]
        for model in models
    }
    return {model: rows for model, rows in rows_by_model.items() if len(rows) == 32}


def scores(rows: list[dict]) -> dict:
    errors = np.array([row["predicted"] - row["actual"] for row in rows])
    total_actual = sum(row["actual"] for row in rows)
    metrics = {
        **{
            name: rows[0][name]
            for name in ("series_id", "model_name", "evaluation_set")
        },
        "mae": float(np.abs(errors).mean()),
        "rmse": math.sqrt((errors**2).mean()),
        "wmape": float(np.abs(errors).sum() / total_actual) if total_actual else None,
        "bias": float(errors.sum() / total_actual) if total_actual else None,
        "n": len(rows),
    }
    if metrics["evaluation_set"] == "validation":
        residuals = sorted(
            abs(row["predicted"] - row["actual"]) / math.sqrt(row["horizon"])
            for row in rows
        )
        return metrics | {
            "interval_coverage": None,
            "residuals": 32,
            "residual_rank": 27,
            "scale": residuals[26],
        }
    covered = [
        row["lower_bound"] - 1e-6 <= row["actual"] <= row["upper_bound"] + 1e-6
        for row in rows
    ]
    return metrics | {"interval_coverage": sum(covered) / len(rows)}


def champion(series: Series, models: tuple[str, ...] = CANDIDATE_MODELS) -> dict | None:
    best = candidates = [scores(rows) for rows in backtest(series, models).values()]
    for criterion in (
        lambda row: row["mae"] if row["wmape"] is None else row["wmape"],
        lambda row: row["rmse"],
    ):
        best = [
            row
            for row in best
            if math.isclose(criterion(row), min(map(criterion, best)), rel_tol=1e-9)
        ]
    return (
        best[0] | {"champion": best[0]["model_name"], "candidates": len(candidates)}
        if best
        else None
    )


@dataclass(frozen=True)
class TrainedModel:
    series: Series
    champion: dict
    holdout: list[dict]

    @property
    def verdict(self) -> dict:
        metrics = scores(self.holdout)
        status = (
            "REVIEW_REQUIRED"
            if metrics["wmape"] is None or metrics["wmape"] > 0.3
            else "PLANNING_REVIEW"
        )
        return metrics | {
            "champion": metrics["model_name"],
            "release_status": status,
            "holdout_wmape": metrics["wmape"],
        }

    def forecast(self, series: Series) -> list[dict]:
        lineage = self.verdict | {
            "training_end_date": self.series.origin,
            "interval_level": 0.8,
        }
        return [
            lineage | row
            for row in forecast(
                lineage["champion"], series, self.series, self.champion["scale"]
            )
        ]


def train(
    series: Series, models: tuple[str, ...] = CANDIDATE_MODELS
) -> TrainedModel | None:
    best_model = champion(series, models)
    holdout = best_model and _evaluate_forecast(
        best_model["champion"], series, 8, best_model["scale"]
    )
    return TrainedModel(series, best_model, holdout) if holdout else None


def build_run_history(series: Series, requests: int = 6) -> list[dict]:
    """Replay up to three training and three scoring requests in order, and return the accepted ones."""
    accepted, run_cache, active_model = [], {}, None
    for request_no, weeks_back in enumerate((16, 8, 8, 4, 0, 0)[:requests], start=1):
        run_type = "train" if request_no <= 3 else "score"
        observed = series.without_last(weeks_back)
        reused = (run_type, observed) in run_cache
        if not reused:
            run_no = len(run_cache) + 1
            run_model = (
                {"trained": train(observed), "training_run_no": run_no}
                if run_type == "train"
                else active_model
            )
            if not (
                run_model
                and run_model["trained"]
                and (forecast_rows := run_model["trained"].forecast(observed))
            ):
                continue
            active_model = run_model
            run_cache[run_type, observed] = (
                forecast_rows[0]
                | run_model
                | {"run_no": run_no, "run_type": run_type, "weeks": forecast_rows}
            )
        accepted.append(
            run_cache[run_type, observed] | {"request_no": request_no, "reused": reused}
        )
    return accepted


def _evaluate_forecast(
    model: str, series: Series, weeks_back: int, scale: float | None = None
) -> list[dict]:
    evaluation_set = "validation" if scale is None else "holdout"
    return [
        row
        | {
            "actual": series.values[
                len(series.values) - weeks_back + row["horizon"] - 1
            ],
            "evaluation_set": evaluation_set,
        }
        for row in forecast(model, series.without_last(weeks_back), scale=scale)
    ]
