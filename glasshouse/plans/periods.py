"""Driver-side checks of single report arguments.

A single report takes plain arguments; they are checked here, on the
driver, before any plan is built, so a bad argument raises ``ValueError``
instead of producing an empty result.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re

_DAY = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


def parse_day(day: str | dt.date) -> dt.date:
    """A report day from ``yyyy-M-d`` text (month and day may be unpadded)."""
    if isinstance(day, dt.date):
        return day
    m = _DAY.fullmatch(day or "")
    if not m:
        raise ValueError(f"not a yyyy-M-d date: {day!r}")
    y, mo, d = (int(g) for g in m.groups())
    if y < 1900:
        raise ValueError(f"year out of range: {day!r}")
    return dt.date(y, mo, d)


def _check_month(year: int, month: int) -> None:
    if not 1900 <= year <= 9999:
        raise ValueError(f"year out of range: {year}")
    if not 1 <= month <= 12:
        raise ValueError(f"month out of range: {month}")


def first_monday(year: int, month: int) -> dt.date:
    """The month's first day that is a Monday."""
    first = dt.date(year, month, 1)
    return first + dt.timedelta(days=(7 - first.weekday()) % 7)


def week_period(year: int, month: int, week: int) -> tuple[dt.date, int]:
    """(start, 7) of week ``week``: it starts on the week-th Monday of the month."""
    _check_month(year, month)
    if not 1 <= week <= 5:
        raise ValueError(f"week out of range: {week}")
    start = first_monday(year, month) + dt.timedelta(days=7 * (week - 1))
    if start.month != month:
        raise ValueError(f"{year}-{month:02d} has no week {week}")
    return start, 7


def month_period(year: int, month: int, anchor: str = "first_monday") -> tuple[dt.date, int]:
    """(start, days) of a monthly report.

    ``anchor="first_monday"`` starts on the month's first Monday and lasts as
    many days as the month has; ``anchor="calendar"`` is the calendar month.
    """
    _check_month(year, month)
    days = calendar.monthrange(year, month)[1]
    if anchor == "first_monday":
        return first_monday(year, month), days
    if anchor == "calendar":
        return dt.date(year, month, 1), days
    raise ValueError(f"unknown anchor: {anchor!r}")
