"""Date and time expressions as SQL strings. None of them depends on the session's time zone or locale."""

from datetime import datetime

# Lower and upper bounds of a dimension member's validity history.
HISTORY_START = "TIMESTAMP_NTZ'1900-01-01 00:00:00'"
HISTORY_END = "TIMESTAMP_NTZ'9999-12-31 00:00:00'"

# Sentinels for open-ended ranges; every source timestamp falls within them.
MIN_TIMESTAMP = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"
FAR_FUTURE_TIMESTAMP = "TIMESTAMP_NTZ'+10000-01-01 00:00:00'"

# The current time, used as the timestamp for jobs that have no load time.
NOW = "localtimestamp()"

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def local_time(timestamp: datetime) -> str:
    """Return a ``TIMESTAMP_NTZ`` literal in the order system's local time, which has no time zone."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"Expected a local time without a time zone, got {timestamp}")
    return f"TIMESTAMP_NTZ'{timestamp.isoformat(sep=' ')}'"


def cast_to_date(timestamp: str) -> str:
    return f"CAST({timestamp} AS date)"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the exact wall-clock difference in seconds; ``timestampdiff`` would apply the session's DST rules."""
    return f"CAST({end} - {start} AS decimal(18,6))"


def date_key(date: str) -> str:
    """Return SQL for the date as a yyyymmdd integer."""
    return f"(year({date}) * 10000 + month({date}) * 100 + day({date}))"


def week_start(date: str) -> str:
    """Return SQL for the Monday on or before the date."""
    return f"date_sub({date}, weekday({date}))"


def year_month(date: str) -> str:
    """Return SQL for the date formatted as yyyy-MM."""
    return f"substring_index(CAST({cast_to_date(date)} AS string), '-', 2)"


def month_name(month: str) -> str:
    """Return SQL for the English name of a month number."""
    return f"elt({month}, {', '.join(map(repr, MONTH_NAMES))})"


def calendar_attributes(date: str) -> dict[str, str]:
    """Map each date dimension column to its SQL expression for the given date."""
    return {
        "date_key": date_key(date),
        "calendar_date": date,
        "year": f"year({date})",
        "quarter": f"quarter({date})",
        "month": f"month({date})",
        "month_name": month_name(f"month({date})"),
        "year_month": year_month(date),
        "week_start": week_start(date),
        "iso_week": f"weekofyear({date})",
        "iso_year": f"extract(YEAROFWEEK FROM {date})",
        "day_of_week": f"weekday({date}) + 1",
    }
