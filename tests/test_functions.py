from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.shop import parse_timestamp
from tillhouse.functions import dates, measures
from tillhouse.functions.business_days import add_business_days, business_days_between
from tillhouse.operators.grids import literal_table
from tillhouse.settings import DEFAULT_SETTINGS, Settings


def evaluate(spark, schema, rows, expression):
    return [
        row[0]
        for row in literal_table(spark, rows, schema).select(expression).collect()
    ]


def is_business_day(day):
    return day.weekday() < 5 and (day.month, day.day) not in DEFAULT_SETTINGS.holidays


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    rows = [(285, 1000), (-285, 1000), (1005, 1000), (2, 3), (1, 0), (None, 4)]
    rounded = evaluate(
        spark, "part int, whole int", rows, measures.rounded_ratio("part", "whole", 2)
    )
    assert rounded == [0.29, -0.29, 1.01, 0.67, None, None]


def test_round_to_units_rounds_half_to_even(spark):
    rows = [[Decimal(text)] for text in ("1.50", "2.50", "2.51", "-2.50")]
    assert evaluate(
        spark, "amount decimal(12,2)", rows, measures.round_to_units(col("amount"))
    ) == [2, 2, 3, -2]


def test_exceeds_tolerance_is_false_at_boundary(spark):
    rows = [(Decimal("1.10"), Decimal(text)) for text in ("1.11", "1.09", "1.12")]
    exceeds_tolerance = measures.exceeds_tolerance("a", "b", Decimal("0.01"))
    assert evaluate(
        spark, "a decimal(12,2), b decimal(12,2)", rows, exceeds_tolerance
    ) == [False, False, True]


def test_seconds_between_ignores_dst_transitions(spark):
    rows = [
        (parse_timestamp("2024-03-10 01:30"), parse_timestamp("2024-03-10 03:30")),
        (parse_timestamp("2024-11-03 02:30"), parse_timestamp("2024-11-03 00:30")),
    ]
    assert evaluate(
        spark, "a timestamp_ntz, b timestamp_ntz", rows, dates.seconds_between("a", "b")
    ) == [7200, -7200]


def test_in_period_includes_full_start_and_end_days(spark):
    boundaries = [
        "2023-12-31 23:59:59",
        "2024-01-01 00:00:00",
        "2025-09-30 23:59:59",
        "2025-10-01 00:00:00",
    ]
    is_in_period = dates.in_period("moment", DEFAULT_SETTINGS)
    assert evaluate(
        spark,
        "moment timestamp_ntz",
        [[parse_timestamp(ts)] for ts in boundaries],
        is_in_period,
    ) == [False, True, True, False]


@pytest.mark.parametrize("count", [0, 1, 5, 11])
def test_add_business_days_matches_naive_implementation(spark, count):
    def add_business_days_naive(day):
        following_days = (day + timedelta(days=offset) for offset in range(1, 40))
        return [day, *filter(is_business_day, following_days)][count]

    days = [date(2023, 12, 1) + timedelta(days=offset) for offset in range(430)]
    shifted_date = add_business_days(col("day"), count, DEFAULT_SETTINGS)
    assert evaluate(spark, "day date", [[day] for day in days], shifted_date) == list(
        map(add_business_days_naive, days)
    )


def test_business_days_between_matches_naive_implementation(spark):
    starts = [
        base_date + timedelta(days=offset)
        for base_date in (date(1969, 12, 20), date(2024, 12, 20))
        for offset in range(15)
    ]
    date_ranges = [
        (start, start + timedelta(days=days))
        for start in starts
        for days in (-3, 0, 1, 6, 140, 1500)
    ]
    expected = [
        sum(
            is_business_day(a + timedelta(days=offset + 1))
            for offset in range((b - a).days)
        )
        for a, b in date_ranges
    ]
    day_count = business_days_between(col("a"), col("b"), DEFAULT_SETTINGS)
    assert evaluate(
        spark, "a date, b date", [*date_ranges, (starts[0], None)], day_count
    ) == [*expected, None]


def test_settings_round_trip_through_json():
    settings = Settings(
        date(2020, 11, 5),
        date(2021, 2, 1),
        tax_rate=Decimal("0.105"),
        holidays=((7, 9),),
    )
    assert DEFAULT_SETTINGS.overridden(settings.as_json()) == settings
    assert settings.months == ["2020-11", "2020-12", "2021-01", "2021-02"]
    assert settings.last_quarter_start == date(2021, 1, 1)


@pytest.mark.parametrize(
    "values", [{"last_day": "2023-01-01"}, {"holidays": [[2, 29]]}, {"tax": 0.2}]
)
def test_rejects_invalid_settings(values):
    with pytest.raises(ValueError):
        DEFAULT_SETTINGS.overridden(values)
