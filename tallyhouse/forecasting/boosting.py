"""Vectorized gradient boosting of depth-2 trees for a batch of short series, run inside a Spark task.

MLlib fits one model per job, which does not scale to one model per series. Here a batch is fitted in shared arrays,
with a separate slice per series so that the models stay independent. Split finding is exact: every threshold is tried.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Feature parameters, in weeks: lags, rolling-mean windows and the yearly seasonal period.
LAGS = (1, 2, 4, 8, 13, 52)
MEAN_WINDOWS = (4, 8, 13)
WEEKS_PER_YEAR = 52.1775
MAX_LAG = max(LAGS)

# Boosting hyperparameters. There is no subsampling, so training is deterministic.
TREES = 200
LEARNING_RATE = 0.04
MIN_LEAF_ROWS = 4
LEAF_PENALTY = 10
# Cumulative sums are computed in blocks of this many rows, which needs far fewer array operations than row by row.
ROWS_PER_BLOCK = 8


class _Split(NamedTuple):
    """One tree node's split for every series in the batch, with the leaf values below and above the threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray


class _SortedTrainingRows:
    """The training rows of a batch of series, presorted by each feature in descending order.

    Each threshold is the midpoint of two adjacent values, so recursive forecasts tolerate small errors in predictions
    that are fed back. Ranks are ordered by offset within their block first, so each step of a cumulative sum adds two
    contiguous slices.

    Equal values cannot be split, so a series with many zero weeks has few candidate splits, and only those are scored.
    Candidates are ordered by feature, preceded by an entry for the last rank, whose cumulative sum covers all rows.
    """

    def __init__(self, tables: Sequence[np.ndarray]):
        self._x = _pad_and_stack(tables, -np.inf)
        self._series = np.arange(len(tables))
        order = np.argsort(-self._x, axis=0, kind="stable")
        ranks = np.arange(len(order)).reshape(-1, ROWS_PER_BLOCK).T.ravel()
        self._cells = order[ranks] * len(tables) + self._series
        sorted_values = np.take_along_axis(self._x, order, axis=0)
        ranked_values = sorted_values[ranks]
        next_values = sorted_values.take(ranks + 1, axis=0, mode="clip")
        can_split = (ranked_values > next_values) & np.isfinite(next_values)
        candidate_mask = can_split.T.reshape(len(tables), -1)
        candidate_idx = np.argsort(~candidate_mask, axis=1, kind="stable")[
            :, : candidate_mask.sum(axis=1).max()
        ]
        self._features, positions = np.divmod(
            np.insert(candidate_idx, 0, len(ranks) - 1, axis=1), len(ranks)
        )
        self._cuts = np.ravel_multi_index(
            (positions, self._features, self._series[:, None]), can_split.shape
        )
        self._thresholds = ((ranked_values + next_values) / 2).take(self._cuts)
        self._can_cut = can_split.take(self._cuts)

    def ranked(self, values: np.ndarray) -> np.ndarray:
        """Reindex ``values`` from (row, series) to (rank, feature, series)."""
        return values.astype(np.float32).take(self._cells, mode="wrap")

    def above_cuts(self, ranked_values: np.ndarray) -> np.ndarray:
        """Sum the values above each candidate split, indexed by (series, candidate). Overwrites the input."""
        return _cumsum_in_place(ranked_values).take(self._cuts, mode="wrap")

    def are_above(self, split: _Split) -> np.ndarray:
        return self._x[:, split.feature, self._series] > split.threshold

    def best_split(self, sums: np.ndarray, counts: np.ndarray) -> _Split:
        """Find each series' best split from per-candidate sums and counts. The threshold is inf if none has a gain."""
        total, num_rows = sums[:, 0], counts[:, 0]
        weight = num_rows + 2 * LEAF_PENALTY
        # With regularized weights a and b, g^2/a + (total - g)^2/b equals total^2/weight + weight * score.
        node_weight, node_mean, min_weight_product = (
            per_series[:, None]
            for per_series in (
                weight,
                total / weight,
                (MIN_LEAF_ROWS + LEAF_PENALTY)
                * (num_rows - MIN_LEAF_ROWS + LEAF_PENALTY),
            )
        )
        right_weights = counts + LEAF_PENALTY
        weight_product = (node_weight - right_weights) * right_weights
        scores = right_weights * node_mean
        scores -= sums
        scores *= scores
        scores /= weight_product
        scores *= self._can_cut & (weight_product >= min_weight_product)
        best_idx = self._series, scores.argmax(axis=1)

        gain = (
            weight * scores[best_idx]
            + total**2 / weight
            - total**2 / (num_rows + LEAF_PENALTY)
        )
        should_split = (gain > 0) & (num_rows >= 2 * MIN_LEAF_ROWS)
        right_sum = sums[best_idx] * should_split
        right_count = counts[best_idx] * should_split
        left_value = (
            LEARNING_RATE
            * (total - right_sum)
            / (num_rows - right_count + LEAF_PENALTY)
        )
        right_value = LEARNING_RATE * right_sum / (right_count + LEAF_PENALTY)
        return _Split(
            self._features[best_idx],
            np.where(should_split, self._thresholds[best_idx], np.inf),
            left_value,
            right_value,
        )


def fit(histories: Sequence[np.ndarray], first_weeks: np.ndarray) -> np.ndarray:
    """Fit one model per series. Each output row holds scale, mean, then 3 features, 3 thresholds and 4 leaves per tree."""
    scales, means, residuals, tables = zip(
        *map(_prepare_training_data, histories, first_weeks), strict=True
    )
    rows = _SortedTrainingRows(tables)
    residuals = _pad_and_stack(residuals, 0.0)
    valid_mask = _pad_and_stack([np.ones(len(table), bool) for table in tables], False)
    counts = rows.above_cuts(rows.ranked(valid_mask))
    tree_params = []
    for _ in range(TREES):
        ranked_residuals = rows.ranked(residuals)
        sums = rows.above_cuts(ranked_residuals.copy())
        root = rows.best_split(sums, counts)
        right_mask = rows.are_above(root)
        ranked_mask = rows.ranked(right_mask)
        right_sums = rows.above_cuts(ranked_residuals * ranked_mask)
        right_counts = rows.above_cuts(ranked_mask)
        left = rows.best_split(sums - right_sums, counts - right_counts)
        right = rows.best_split(right_sums, right_counts)

        left_values, right_values = (
            np.where(rows.are_above(node), node.high, node.low)
            for node in (left, right)
        )
        residuals -= np.where(right_mask, right_values, left_values) * valid_mask
        tree_params += [
            root.feature,
            left.feature,
            right.feature,
            root.threshold,
            left.threshold,
            right.threshold,
        ]
        tree_params += [left.low, left.high, right.low, right.high]
    return np.column_stack([scales, means, *tree_params])


def forecast(
    models: np.ndarray, recent_history: np.ndarray, origins: np.ndarray, horizon: int
) -> np.ndarray:
    """Forecast each series recursively from its last year, clipping each prediction at zero before feeding it back."""
    scales = models[:, :1]
    means = models[:, 1]
    trees = models[:, 2:].reshape(len(models), TREES, -1)
    feature_idx, thresholds, leaves = np.split(trees, [3, 6], axis=2)
    feature_idx = feature_idx.astype(int)
    values = recent_history / scales
    for step in range(1, horizon + 1):
        x = features(values[:, -MAX_LAG:], origins + 7 * step)
        root, left, right = np.split(
            np.take_along_axis(x[:, None], feature_idx, axis=2) > thresholds, 3, axis=2
        )
        leaf_values = np.take_along_axis(
            leaves, np.where(root, 2 + right, left), axis=2
        )
        values = np.column_stack(
            [values, np.maximum(means + leaf_values[..., 0].sum(axis=1), 0)]
        )
    return values[:, -horizon:] * scales


def features(past_values: np.ndarray, week_starts: np.ndarray) -> np.ndarray:
    """Build the feature matrix from each week's preceding year of values and its Monday in days since 1970-01-01.

    Features are cast to float32 so that means differing only by rounding error do not create candidate splits.
    """
    thursdays = (week_starts + 3).astype("datetime64[D]")
    iso_weeks = (thursdays - thursdays.astype("datetime64[Y]")).astype(int) // 7 + 1
    months = (
        week_starts.astype("datetime64[D]").astype("datetime64[M]").astype(int) % 12 + 1
    )
    angles = 2 * np.pi * iso_weeks / WEEKS_PER_YEAR
    latest_first = past_values[:, ::-1]
    means = latest_first.cumsum(axis=1)[:, np.array(MEAN_WINDOWS) - 1] / MEAN_WINDOWS
    matrix = np.column_stack(
        [
            latest_first[:, np.array(LAGS) - 1],
            means,
            np.sin(angles),
            np.cos(angles),
            months,
        ]
    )
    return matrix.astype(np.float32)


def _prepare_training_data(history: np.ndarray, first_week: int) -> tuple:
    """Return the scale, target mean, initial residuals and feature matrix of a series."""
    scale = history.max() or 1.0
    windows = np.lib.stride_tricks.sliding_window_view(history / scale, MAX_LAG + 1)
    x = features(windows[:, :-1], first_week + 7 * np.arange(MAX_LAG, len(history)))
    targets = windows[:, -1]
    return scale, targets.mean(), targets - targets.mean(), x


def _pad_and_stack(
    tables: Sequence[np.ndarray], fill_value: float | bool
) -> np.ndarray:
    """Stack the arrays along a new last axis, padding the row count to a multiple of ``ROWS_PER_BLOCK``."""
    num_rows = -(-max(map(len, tables)) // ROWS_PER_BLOCK) * ROWS_PER_BLOCK
    stacked = np.full((num_rows, *tables[0].shape[1:], len(tables)), fill_value)
    for series_idx, table in enumerate(tables):
        stacked[: len(table), ..., series_idx] = table
    return stacked


def _cumsum_in_place(values: np.ndarray) -> np.ndarray:
    """Compute the cumulative sum over ranks in place, for values in the layout of ``_SortedTrainingRows.ranked``."""
    by_offset = values.reshape(ROWS_PER_BLOCK, len(values) // ROWS_PER_BLOCK, -1)
    for offset in range(1, ROWS_PER_BLOCK):
        by_offset[offset] += by_offset[offset - 1]
    by_offset[:, 1:] += by_offset[-1, :-1].cumsum(axis=0)
    return values
