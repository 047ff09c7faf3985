"""Date and timestamp helpers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def start_of_day(day: date) -> Column:
    """Return the start of the day in the Spark session time zone, not the Python process time zone."""
    return F.lit(day.isoformat()).cast("timestamp")


def date_or_today(day: date | None) -> Column:
    return F.current_date() if day is None else F.lit(day.isoformat()).cast("date")


def month_start(time: Column | str) -> Column:
    return F.trunc(time, "month")


def month_name(time: Column) -> Column:
    """Return the full English month name. Spark constant-folds the 12 names, avoiding a formatter call per row."""
    name_exprs = ", ".join(
        f"date_format(make_date(2000, {month}, 1), 'MMMM')" for month in range(1, 13)
    )
    return F.get(F.expr(f"array({name_exprs})"), F.month(time) - 1)


def completed_years(start: Column | str, end: Column | str) -> Column:
    """Return the whole years between two dates, rounded down. In non-leap years, 29 February maps to the 28th."""
    return F.floor(F.months_between(end, start) / 12)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)
