"""Date and local timestamp expressions. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    expr,
    lit,
    sequence,
    trunc,
    weekday,
)

from tillhouse.settings import Settings

MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY, SUNDAY = range(7)


def to_timestamp_ntz(value: date | datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. Dates are interpreted as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value}'")


def day_of(time_col: str) -> Column:
    """Extract the date from a timestamp column."""
    return expr(f"date({time_col})")


def month_of(time_col: str) -> Column:
    """Format a date or timestamp column as ``yyyy-MM``."""
    return date_format(day_of(time_col), "yyyy-MM")


def month_start(time_col: str) -> Column:
    """Truncate a date or timestamp column to the first of the month, which is cheaper to group by than a string."""
    return trunc(day_of(time_col), "month")


def date_key(time_col: str) -> Column:
    """Convert a date or timestamp column to an integer ``yyyyMMdd`` date key."""
    return expr(
        f"year(date({time_col})) * 10000 + month(date({time_col})) * 100 + day(date({time_col}))"
    )


def month_day(day: Column) -> Column:
    """Convert a date to a year-independent ``MMdd`` integer."""
    return F.month(day) * 100 + dayofmonth(day)


def key_date(key: str) -> Column:
    """Convert a ``yyyyMMdd`` date key column to a date."""
    return expr(
        f"make_date(int({key} div 10000), int({key} div 100) % 100, {key} % 100)"
    )


def key_month(key: str) -> Column:
    """Format a ``yyyyMMdd`` date key column as ``yyyy-MM``."""
    return expr(f"concat(left(string({key}), 4), '-', substring(string({key}), 5, 2))")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds between two timestamp columns, negative if the end precedes the start."""
    return (col(end_col) - col(start_col)).cast("bigint")


def in_period(time_col: str, settings: Settings) -> Column:
    """Check whether a timestamp column is within the business period, in a form that allows predicate pushdown."""
    end = settings.last_day + timedelta(days=1)
    return expr(
        f"{time_col} >= TIMESTAMP_NTZ '{settings.first_day}' AND {time_col} < TIMESTAMP_NTZ '{end}'"
    )


def period_days(settings: Settings) -> Column:
    """Return an array of every date in the business period."""
    return sequence(lit(settings.first_day), lit(settings.last_day))


def is_weekend(day: Column) -> Column:
    return weekday(day) >= SATURDAY


def is_holiday(day: Column, settings: Settings) -> Column:
    return month_day(day).isin(
        [month * 100 + day_of_month for month, day_of_month in settings.holidays]
    )


def stores_open(day: Column, settings: Settings) -> Column:
    """Check whether stores are open on ``day``. They are closed on Sundays and holidays."""
    return (weekday(day) != SUNDAY) & ~is_holiday(day, settings)
