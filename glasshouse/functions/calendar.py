"""Calendar arithmetic for report periods.

Weeks and months of the reports are anchored on the month's first Monday
(the month's first day that is a Monday), not on ISO weeks: week n starts
on the n-th Monday of the month and may run into the next month, and a
month's period starts on its first Monday and lasts as many days as the
month has.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_YEAR, MAX_YEAR = 1900, 9999


def safe_month_start(year: Column, month: Column) -> Column:
    """First day of (year, month); null when either part is null or out of
    range, so ``make_date`` never raises under ANSI mode."""
    ok = year.between(MIN_YEAR, MAX_YEAR) & month.between(1, 12)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def month_length(month_start: Column) -> Column:
    """Number of days in the month that starts on ``month_start``."""
    return F.dayofmonth(F.last_day(month_start))


def first_monday(month_start: Column) -> Column:
    """The month's first day that is a Monday."""
    return F.next_day(F.date_sub(month_start, 1), "MON")


def nth_monday(month_start: Column, n: Column) -> Column:
    """The n-th Monday of the month, or null when it falls outside the
    month or n is below 1."""
    start = F.date_add(first_monday(month_start), (F.when(n.between(1, 5), n) - 1) * 7)
    return F.when(start <= F.last_day(month_start), start)


def week_start(year: Column, month: Column, week: Column) -> Column:
    """Start of week ``week`` of (year, month); null when that week does
    not exist or a part is null or out of range."""
    return nth_monday(safe_month_start(year, month), week)


def day_spine(start: Column, days: Column) -> Column:
    """Array of ``days`` consecutive dates from ``start`` (``days`` >= 1)."""
    return F.sequence(start, F.date_add(start, days - 1))


def wall_micros(at: Column) -> Column:
    """Microseconds from 1970 to a zone-less timestamp; holds every year that
    Spark has, and no session time zone plays a part."""
    minutes = F.unix_date(F.to_date(at)).cast("bigint") * 1440 + F.hour(at) * 60 + F.minute(at)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), at) * 1_000_000).cast("bigint")


def from_wall_micros(micros: Column) -> Column:
    """The zone-less timestamp that :func:`wall_micros` made a number of."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = (micros.cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)")
    return epoch + F.make_dt_interval(secs=seconds)
