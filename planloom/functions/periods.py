"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date

ACADEMIC_YEAR_START_MONTH = 9

_MICROSECONDS_PER_DAY = 86_400_000_000


def minute_label(ts: str) -> str:
    """Format a timestamp to the minute, e.g. ``2023-03-09 13:05``."""
    return f"left(CAST({ts} AS STRING), 16)"


def hour_label(ts: str) -> str:
    """Format a timestamp to the hour, e.g. ``2023-03-09 13``."""
    return f"left(CAST({ts} AS STRING), 13)"


def day_label(ts: str) -> str:
    """Format a timestamp as a date, e.g. ``2023-03-09``."""
    return f"CAST(CAST({ts} AS DATE) AS STRING)"


def week_label(ts: str) -> str:
    """Format a timestamp as ISO year and two-digit week, e.g. ``2022-52`` for 2023-01-01."""
    day = f"CAST({ts} AS DATE)"
    year = f"extract(YEAROFWEEK FROM {day})"
    week = f"weekofyear({day})"
    return f"concat(lpad({year}, 4, '0'), '-', lpad({week}, 2, '0'))"


def minute_number(ts: str) -> str:
    """Return whole minutes since the Unix epoch."""
    return f"({day_number(ts)} * 1440L + hour({ts}) * 60 + minute({ts}))"


def day_number(ts: str) -> str:
    """Return whole days since the Unix epoch. The inverse is ``date_from_unix_date``."""
    return f"unix_date(CAST({ts} AS DATE))"


def month_number(ts: str) -> str:
    """Return whole months since year 0. The inverse is :func:`month_start`."""
    return f"(year({ts}) * 12 + month({ts}) - 1)"


def month_start(month_index: str) -> str:
    """Return the first day of the month with the given :func:`month_number`."""
    return f"make_date(CAST({month_index} DIV 12 AS INT), {month_index} % 12 + 1, 1)"


def days_between(start: str, end: str) -> str:
    """Return the time from ``start`` to ``end`` in fractional 24-hour days."""
    return f"((({end} - {start}) DIV INTERVAL '0.000001' SECOND) / {_MICROSECONDS_PER_DAY}D)"


def next_intake_year(ts: str) -> str:
    """Return the start year of the first academic year that begins after ``ts``."""
    return f"(year({ts}) + IF(month({ts}) >= {ACADEMIC_YEAR_START_MONTH}, 1, 0))"


def academic_year(day: date) -> int:
    """Return the start year of the academic year that contains ``day``."""
    return day.year if day.month >= ACADEMIC_YEAR_START_MONTH else day.year - 1
