"""Business day arithmetic (Monday to Friday, excluding annual holidays). Works for any year without a calendar table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    floor,
    least,
    lit,
    make_date,
    sequence,
    unix_date,
    weekday,
    when,
)

from tillhouse.functions.dates import is_holiday, is_weekend
from tillhouse.settings import Settings

WORKDAYS_PER_WEEK = 5
MIN_WORKDAYS_PER_YEAR = 260


def is_business_day(day: Column, settings: Settings) -> Column:
    return ~is_weekend(day) & ~is_holiday(day, settings)


def business_days_after(day: Column, num_days: int, settings: Settings) -> Column:
    """Return an array of the first ``num_days`` business days strictly after ``day``."""
    holidays_per_year = len(settings.holidays)
    years = num_days // (MIN_WORKDAYS_PER_YEAR - holidays_per_year) + 1
    workdays = num_days + years * holidays_per_year
    lookahead_days = workdays + 2 * (workdays // WORKDAYS_PER_WEEK + 1)
    candidates = sequence(day + 1, day + lookahead_days)
    return F.slice(
        F.filter(candidates, lambda candidate: is_business_day(candidate, settings)),
        1,
        num_days,
    )


def add_business_days(day: Column, num_days: int, settings: Settings) -> Column:
    """Add ``num_days`` business days to ``day``. Return ``day`` unchanged if ``num_days`` isn't positive."""
    return (
        business_days_after(day, num_days, settings)[num_days - 1]
        if num_days > 0
        else day
    )


def business_days_between(start: Column, end: Column, settings: Settings) -> Column:
    """Count business days in ``(start, end]``. Return 0 if there are none, or null if either date is null."""

    def add_year_holiday_count(acc: Column, year: Column) -> Column:
        for month, day in set(settings.holidays):
            holiday = make_date(year, lit(month), lit(day))
            acc += ((holiday > start) & (holiday <= end) & ~is_weekend(holiday)).cast(
                "int"
            )
        return acc

    holiday_count = aggregate(
        sequence(F.year(start), F.year(end)), lit(0), add_year_holiday_count
    )
    return when(
        end > start, _workdays_until(end) - _workdays_until(start) - holiday_count
    ).when(end <= start, 0)


def _workdays_until(day: Column) -> Column:
    """Count weekdays (Monday to Friday) from an arbitrary fixed reference week through ``day``, inclusive."""
    weeks = floor((unix_date(day) - weekday(day)) / 7).cast("int")
    return weeks * WORKDAYS_PER_WEEK + least(weekday(day) + 1, lit(WORKDAYS_PER_WEEK))
