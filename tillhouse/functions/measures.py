"""Sum and ratio expressions. Money is summed as decimals before dividing, so results don't depend on row order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    col,
    lit,
    try_divide,
    when,
)

from tillhouse.codes import DETRACTOR_MAX_SCORE, PROMOTER_MIN_SCORE

MONEY_TOTAL = "decimal(22,2)"
SECONDS_PER_DAY = 86400
NPS_COUNT_COLUMNS = ("responses", "promoters", "passives", "detractors")


def column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def sums(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in col_names]


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def to_money_total(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used for reported totals."""
    return column(amount).cast(MONEY_TOTAL)


def double_casts(*col_names: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that casts decimal totals to the doubles that marts publish."""
    return {name: col(name).cast("double") for name in col_names}


def exact_sum(amount_col: str) -> Column:
    """Sum a mart's double-typed money column as decimals to avoid floating-point error."""
    return to_money_total(F.sum(to_money_total(amount_col)))


def round_to_units(amount: Column) -> Column:
    """Round an amount to whole currency units using half-even (banker's) rounding."""
    return bround(amount).cast("bigint")


def round_to_cents(amount: Column) -> Column:
    """Round a decimal amount to cents, with ties rounded away from zero."""
    return F.round(amount, 2)


def calculate_tax(subtotal: Column | str, rate: Decimal) -> Column:
    """Calculate the tax on a decimal subtotal, rounded to cents."""
    return round_to_cents(column(subtotal) * lit(rate))


def exceeds_tolerance(
    left: Column | str, right: Column | str, tolerance: Decimal
) -> Column:
    """Check whether two decimal amounts differ by more than ``tolerance``."""
    return F.abs(column(left) - column(right)) > lit(tolerance)


def expected_order_total() -> Column:
    """Return the expected order total: subtotal plus tax and shipping."""
    return col("subtotal") + col("tax_amount") + col("shipping_fee")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or null if ``denominator`` is 0."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded percentage, or null if ``denominator`` is 0."""
    return ratio(column(numerator) * 100, denominator)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, digits: int
) -> Column:
    """Divide exact numeric values, rounding half away from zero. Return null unless ``denominator`` is positive.

    Uses integer division because floating-point error could make a tie round in the wrong direction.
    """
    numerator = column(numerator).cast("decimal(28,2)")
    denominator = column(denominator).cast("decimal(28,2)")
    scaled_quotient = call_function(
        "div", F.abs(numerator) * (2 * 10**digits) + denominator, denominator * 2
    )
    return when(
        denominator > 0,
        when(numerator < 0, -scaled_quotient).otherwise(scaled_quotient) / 10**digits,
    )


def rounded_percent(
    numerator: Column | str, denominator: Column | str, digits: int
) -> Column:
    return rounded_ratio(column(numerator) * 100, denominator, digits)


def nps_category() -> Column:
    """Classify a response as promoter, passive or detractor by its ``score``."""
    score = col("score")
    return (
        when(score >= PROMOTER_MIN_SCORE, "PROMOTER")
        .when(score > DETRACTOR_MAX_SCORE, "PASSIVE")
        .otherwise("DETRACTOR")
    )


def nps_count_conditions() -> dict[str, Column]:
    """Return the ``score`` predicates for counting responses, promoters, passives and detractors."""
    score = col("score")
    return {
        "responses": lit(True),
        "promoters": score >= PROMOTER_MIN_SCORE,
        "passives": (score > DETRACTOR_MAX_SCORE) & (score < PROMOTER_MIN_SCORE),
        "detractors": score <= DETRACTOR_MAX_SCORE,
    }


def net_promoter_score(digits: int | None = None) -> Column:
    """Calculate NPS (% promoters minus % detractors) from the count columns named by :func:`nps_count_conditions`."""
    net_promoters = col("promoters") - col("detractors")
    return (
        percent(net_promoters, "responses")
        if digits is None
        else rounded_percent(net_promoters, "responses", digits)
    )
