"""An AR(1) model with a constant on seasonal differences, fitted by exact maximum likelihood in SQL.

Let z[1..m] be each week's value minus the value one season earlier. Maximizing the stationary Gaussian likelihood means
minimizing ``m ln S - ln(1 - phi^2)``, with ``S = (1 - phi^2)(z[1] - mu)^2 + sum (z[t] - mu - phi (z[t-1] - mu))^2``.

For mean-centred z, the optimal mu at a given phi is ``phi E / D`` with ``E = z[1] + z[m]`` and
``D = m - (m - 2) phi``, and S becomes a cubic in phi divided by D. That quotient is convex on (-1, 1), so the objective
has a single minimum there, and bisection on the sign of its derivative finds it without an initial guess.
"""

from pyspark.sql import DataFrame

from tallyhouse.forecasting.series import array_sum
from tallyhouse.functions.columns import with_columns_once

# A fit fails if the differences are nearly constant or the process is nearly non-stationary.
MIN_SPAN = 1e-6
MAX_PHI = 0.9999
BISECTION_STEPS = 42


def fit(df: DataFrame, season_length: int, where: str = "true") -> DataFrame:
    """Add ``phi``, ``mu`` and ``sigma2`` for each row's ``history``; null if the fit fails or ``where`` excludes the row."""
    solved_df = _add_optimal_phi(
        _add_cubic_coefficients(_add_centred_differences(df, season_length, where))
    )
    phi = f"IF(abs(minimum) < {MAX_PHI}, minimum, NULL)"
    return solved_df.selectExpr(
        *df.columns,
        f"{phi} AS phi",
        f"mean + span * {phi} * ends / {_divisor_expression(phi)} AS mu",
        f"span * span * {_cubic_expression(phi)} / {_divisor_expression(phi)} / m AS sigma2",
    )


def forecast(step: str, season_length: int) -> str:
    """Return SQL for the forecast ``step`` weeks after ``history``, up to one season ahead. Requires ``phi`` and ``mu``."""
    last_difference = (
        f"element_at(history, -1) - try_element_at(history, {-1 - season_length})"
    )
    return f"try_element_at(history, {step} - {season_length + 1}) + mu + pow(phi, {step}) * ({last_difference} - mu)"


def _add_centred_differences(
    df: DataFrame, season_length: int, where: str
) -> DataFrame:
    """Add the seasonal differences, centred on their ``mean`` and scaled by their ``span`` so squares cannot overflow."""
    length = f"size(history) - {season_length}"
    current = f"slice(history, {season_length + 1}, {length})"
    lagged = f"slice(history, 1, {length})"
    differences = f"zip_with({current}, {lagged}, (now, before) -> now - before)"
    df = with_columns_once(df, z=f"IF(({where}) AND {length} > 2, {differences}, NULL)")
    df = with_columns_once(
        df, mean=f"{array_sum('z')} / size(z)", span="array_max(z) - array_min(z)"
    )
    return with_columns_once(
        df,
        centred=f"IF(span >= {MIN_SPAN}, transform(z, d -> (d - mean) / span), NULL)",
    )


def _add_cubic_coefficients(df: DataFrame) -> DataFrame:
    """Add ``m``, E as ``ends``, and the coefficients ``c0`` to ``c3`` of the cubic S * D."""
    sums_df = with_columns_once(
        df,
        m="double(size(centred))",
        squares="aggregate(centred, 0d, (total, d) -> total + d * d)",
        products=array_sum(
            "transform(slice(centred, 2, size(centred)), (d, i) -> d * centred[i])"
        ),
        ends="centred[0] + element_at(centred, -1)",
        end_squares="pow(centred[0], 2) + pow(element_at(centred, -1), 2)",
    )
    return with_columns_once(
        sums_df,
        c0="m * squares",
        c1="-2 * m * products - (m - 2) * squares",
        c2="m * (squares - end_squares) + 2 * (m - 2) * products - ends * ends",
        c3="ends * ends - (m - 2) * (squares - end_squares)",
    )


def _add_optimal_phi(df: DataFrame) -> DataFrame:
    """Add ``minimum``, the phi that minimizes the objective, by bisection from 0 on the sign of the derivative."""
    cubic_derivative = "c1 + p * (2 * c2 + p * 3 * c3)"
    derivative = f"{cubic_derivative} + {_cubic_expression('p')} * ((m - 2) / {_divisor_expression('p')} + 2 * p / (m * (1 - p * p)))"
    step_sizes = ", ".join(
        f"{0.5**iteration:.17e}" for iteration in range(1, BISECTION_STEPS + 1)
    )
    bisection_expr = f"aggregate(array({step_sizes}), 0d, (p, step) -> p - step * sign({derivative}))"
    return with_columns_once(df, minimum=f"IF(centred IS NULL, NULL, {bisection_expr})")


def _cubic_expression(phi: str) -> str:
    return f"(c0 + {phi} * (c1 + {phi} * (c2 + {phi} * c3)))"


def _divisor_expression(phi: str) -> str:
    return f"(m - (m - 2) * {phi})"
