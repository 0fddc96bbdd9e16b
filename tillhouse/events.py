"""Default retail calendar data, which a delivery's settings can override."""

from __future__ import annotations

from dataclasses import dataclass

TUESDAY, SUNDAY = 1, 6
TAGS = ("campaign", "newsletter", "gift_season")
RECURRENCE_RULES = ("once", "yearly", "monthly", "run_up")


@dataclass(frozen=True)
class Event:
    """A retail calendar event. ``demand`` holds multipliers for web orders, store orders and sessions.

    ``extra_transit`` is the (min, max) delay in business days for shipments dispatched during the event. ``days``
    is one of the following recurrence rules, where Monday is weekday 0 and ranges are inclusive:

    - ``("once", first, last)``: from one ISO date to another
    - ``("yearly", first, last)``: from one (month, day) to a later one in every year
    - ``("monthly", weekday, nth, ...)``: the given occurrences (1-based) of a weekday in every month
    - ``("run_up", days_before, nth, weekday, month)``: the month's nth weekday each year, plus the preceding days
    """

    name: str
    days: tuple
    tag: str | None = None
    demand: tuple[float, float, float] = (1, 1, 1)
    discount_pct: int = 0
    free_shipping: bool = False
    extra_transit: tuple[int, int] | None = None

    def __post_init__(self) -> None:
        if (
            not self.days
            or self.days[0] not in RECURRENCE_RULES
            or self.tag not in (None, *TAGS)
        ):
            raise ValueError(
                f"The event {self.name} needs days by one of {RECURRENCE_RULES}, and no tag or one of {TAGS}"
            )


# The retailer's events. If overlapping events set a discount or transit delay, the last one listed takes precedence.
EVENTS = (
    Event(
        "May sale",
        ("once", "2024-05-13", "2024-05-15"),
        "campaign",
        (3.2, 1, 2.4),
        20,
        True,
        (1, 2),
    ),
    Event(
        "November web sale",
        ("once", "2024-11-04", "2024-11-06"),
        "campaign",
        (2.6, 1, 2.0),
        15,
        True,
        (1, 2),
    ),
    Event(
        "Black Friday",
        ("once", "2024-11-29", "2024-12-01"),
        "campaign",
        (2.0, 1.3, 1.7),
        15,
    ),
    Event(
        "May sale",
        ("once", "2025-05-12", "2025-05-14"),
        "campaign",
        (3.2, 1, 2.4),
        20,
        True,
        (1, 2),
    ),
    Event("Newsletter", ("monthly", TUESDAY, 2, 4), "newsletter", (1.25, 1, 1.3)),
    Event("Back to school", ("yearly", (2, 15), (3, 10)), demand=(1.3, 1.35, 1)),
    Event("Father's Day", ("run_up", 10, 3, SUNDAY, 6), "gift_season", (1.6, 1.8, 1.3)),
    Event("Children's Day", ("run_up", 7, 3, SUNDAY, 8), "gift_season", (1.25, 1.3, 1)),
    Event("Mother's Day", ("run_up", 10, 3, SUNDAY, 10), "gift_season", (1.35, 1.4, 1)),
    Event("Christmas shopping", ("yearly", (12, 10), (12, 24)), demand=(1.8, 2.0, 1.5)),
    Event("Year-end lull", ("yearly", (12, 26), (12, 31)), demand=(0.8, 0.8, 1)),
    Event("Carrier delays", ("once", "2024-07-01", "2024-08-31"), extra_transit=(2, 5)),
    Event(
        "Christmas parcel peak",
        ("once", "2024-12-10", "2024-12-24"),
        extra_transit=(1, 2),
    ),
)

# Planned demand multipliers by month (January first), shared by web orders, store orders and sessions.
MONTHLY_SEASONALITY = (
    1.15,
    1.10,
    1.05,
    0.95,
    0.95,
    0.92,
    0.85,
    0.88,
    0.95,
    1.00,
    1.05,
    1.15,
)
# For each of those three series: demand multipliers by weekday (Monday first) and growth over the business period.
WEEKDAY_DEMAND = (
    (1.10, 1.05, 1.00, 1.00, 0.95, 0.85, 1.05),
    (0.85, 0.85, 0.90, 0.95, 1.15, 1.60, 0.00),
    (1.0,) * 7,
)
DEMAND_GROWTH = (0.45, 0.08, 0.35)
