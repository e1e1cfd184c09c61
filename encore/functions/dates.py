"""Calendar helpers over ``timestamp_ntz`` columns (local store time)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day(ts: Column | str) -> Column:
    """The calendar day of a timestamp (time of day dropped)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def month_start(ts: Column | str) -> Column:
    """The first day of the timestamp's calendar month, as a date."""
    return F.trunc(day(ts), "month")


def minus_years(ts: Column | str, years: int) -> Column:
    """Subtract calendar years keeping the time of day (29 Feb becomes 28 Feb)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c - F.make_ym_interval(F.lit(years), F.lit(0))


def minus_months(d: Column | str, months: int) -> Column:
    """Subtract calendar months from a date, clamped to the month's end."""
    c = F.col(d) if isinstance(d, str) else d
    return F.add_months(c, -months)
