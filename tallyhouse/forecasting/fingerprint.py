"""SQL expressions that hash a series from its ``first_week`` and ``history`` columns."""

from tallyhouse.forecasting.series import nth_week_start
from tallyhouse.functions.hashing import sha256

CSV_HEADER = "WeekStart,NetSales"


def data_hash() -> str:
    """Return SQL that identifies a run's input data: the SHA-256 of the series as CSV with six decimal places."""
    amount = f"concat({_format_integer_part('history[i]', 'millionths DIV 1000000')}, '.', lpad(millionths % 1000000, 6, '0'))"
    line = rf"concat(string({nth_week_start('i + 1')}), ',', {amount}, '\n')"
    fractions = "transform(history, sales -> sales % 1d)"
    lines = f"transform(transform({fractions}, fraction -> {_round_to_millionths('fraction')}), (millionths, i) -> {line})"
    return sha256(rf"concat('{CSV_HEADER}\n', concat_ws('', {lines}))")


def history_hash(history: str) -> str:
    """Return SQL for a hash that detects restated training data: any change to the first week or to a value's bits."""
    return f"xxhash64(first_week, {history})"


def _format_integer_part(value: str, carry: str) -> str:
    """Return SQL for the exact decimal digits of a finite, non-negative value's integer part plus a rounding carry.

    The value is halved losslessly until it fits in a bigint, then its digit string is doubled the same number of times.
    """
    num_halvings = f"greatest(int(log2({value} + 1)) - 60, 0)"
    doubled_digit = "int(substr(concat('0', digits), place, 1)) * 2 % 10 + int(substr(digits, place, 1) >= '5')"
    digit_array = (
        f"transform(sequence(1, length(digits) + 1), place -> string({doubled_digit}))"
    )
    doubled_string = f"trim(LEADING '0' FROM array_join({digit_array}, ''))"
    initial_digits = f"string(bigint({value} / power(2, {num_halvings})) + {carry})"
    return f"aggregate(array_repeat(0, {num_halvings}), {initial_digits}, (digits, unused) -> {doubled_string})"


def _round_to_millionths(fraction: str) -> str:
    """Return SQL that rounds a fraction to a number of millionths from its exact binary value, matching ``printf``.

    Spark's casts and format functions round the shortest decimal representation instead, so they differ at apparent
    ties. Here the fraction is split into high and low parts that can each be multiplied by a million exactly.
    """
    high_part = f"(floor({fraction} * {2**38}d) / {2**38}d)"
    midpoint = f"(floor({fraction} * 1e6) + 0.5d)"
    midpoint_diff = f"{high_part} * 1e6 - {midpoint} + ({fraction} - {high_part}) * 1e6"
    return f"bigint(rint({midpoint} + sign({midpoint_diff}) / 4))"
