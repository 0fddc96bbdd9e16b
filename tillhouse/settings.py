"""Configurable business settings."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, time
from decimal import Decimal
from typing import Any

from tillhouse.events import (
    DEMAND_GROWTH,
    EVENTS,
    MONTHLY_SEASONALITY,
    WEEKDAY_DEMAND,
    Event,
)


def _freeze(value: Any) -> Any:
    return tuple(map(_freeze, value)) if isinstance(value, list | tuple) else value


def _parse_events(listed: list[dict]) -> tuple[Event, ...]:
    return tuple(
        Event(**{name: _freeze(value) for name, value in dict(event).items()})
        for event in listed
    )


# Parsers for JSON values, looked up by setting name first and then by type.
_PARSERS = {
    "events": _parse_events,
    date: date.fromisoformat,
    Decimal: lambda number: Decimal(str(number)),
    tuple: lambda values: _freeze(list(values)),
    int: int,
    str: str,
}


@dataclass(frozen=True)
class Settings:
    """Business period, pricing, deadline and calendar settings. Each job gets them from its input tables."""

    # The business period, inclusive of both dates. The extract cutoff is the end of the last day.
    first_day: date = date(2024, 1, 1)
    last_day: date = date(2025, 9, 30)
    # Label for subtotal rows. It must not collide with a real dimension member.
    total_label: str = "All"

    currency: str = "ARS"
    country: str = "AR"
    tax_rate: Decimal = Decimal("0.21")
    free_shipping_from: Decimal = Decimal("45000")
    money_tolerance: Decimal = Decimal("0.01")
    # Fallback (province id, shipping fee) pairs for extracts whose province table has no tariffs.
    shipping_tariffs: tuple[tuple[int, float | str], ...] = ()

    # Annual holidays as (month, day), when stores are closed and carriers don't operate.
    holidays: tuple[tuple[int, int], ...] = ((1, 1), (5, 1), (12, 25))
    store_opening_hour: int = 10
    store_closing_hour: int = 21
    store_payment_seconds: int = 300
    settlement_hours: int = 72
    dispatch_cutoff_hour: int = 13
    late_delivery_hours: int = 168

    survey_hour: int = 10
    survey_days_after_delivery: int = 7
    survey_days_after_carry_out: int = 1

    deregistered_quiet_days: int = 90
    lapsed_after_days: int = 120
    never_ordered_after_days: int = 180

    events: tuple[Event, ...] = EVENTS
    season: tuple[float, ...] = MONTHLY_SEASONALITY
    weekday_demand: tuple[tuple[float, ...], ...] = WEEKDAY_DEMAND
    demand_growth: tuple[float, ...] = DEMAND_GROWTH

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"The period ends on {self.last_day}, before it begins on {self.first_day}"
            )
        if (2, 29) in self.holidays:
            raise ValueError("29 February can't be a yearly holiday")
        if (
            len(self.season),
            len(self.demand_growth),
            *map(len, self.weekday_demand),
        ) != (12, 3, 7, 7, 7):
            raise ValueError(
                "Planned demand needs 12 months, and 7 weekdays and a growth for web, stores and traffic"
            )

    def overridden(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with JSON overrides applied, such as ``{"last_day": "2025-12-31"}``."""
        current = asdict(self)
        if unknown_keys := sorted(overrides.keys() - current.keys()):
            raise ValueError(f"Unknown settings: {', '.join(unknown_keys)}")
        parsers = {
            name: _PARSERS.get(name) or _PARSERS[type(current[name])]
            for name in overrides
        }
        return replace(
            self, **{name: parsers[name](value) for name, value in overrides.items()}
        )

    def extends(self, previous: Settings) -> bool:
        """Return whether tables built with ``previous`` remain valid under these settings, apart from added days."""
        covers_period = (
            self.first_day <= previous.first_day and self.last_day >= previous.last_day
        )
        return covers_period and self.total_label == previous.total_label

    def as_json(self) -> dict[str, Any]:
        """Serialize the settings to a JSON-compatible dict accepted by :meth:`overridden`."""
        return json.loads(json.dumps(asdict(self), default=str))

    @property
    def last_quarter_start(self) -> date:
        """The first day of the calendar quarter in which the period ends."""
        return date(self.last_day.year, (self.last_day.month - 1) // 3 * 3 + 1, 1)

    @property
    def snapshot(self) -> datetime:
        """The last second that the extracts cover."""
        return datetime.combine(self.last_day, time(23, 59, 59))

    @property
    def months(self) -> list[str]:
        """Every month of the period as ``yyyy-MM``."""
        first_month, last_month = (
            day.year * 12 + day.month - 1 for day in (self.first_day, self.last_day)
        )
        return [
            f"{index // 12:04d}-{index % 12 + 1:02d}"
            for index in range(first_month, last_month + 1)
        ]


DEFAULT_SETTINGS = Settings()
