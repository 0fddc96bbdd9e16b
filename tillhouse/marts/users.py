"""Active user marts for the web shop. A user is a logged-in customer or an anonymous session.

Customer counts are non-additive, so every total needs its own distinct count. Sessions and anonymous users are additive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, lit

from tillhouse.functions.measures import zero_if_null, sums
from tillhouse.operators.counting import bitmap_bit_mask, bitmap_word_index
from tillhouse.operators.grids import union_all
from tillhouse.operators.totals import cube_per_member
from tillhouse.star.model import SESSIONS
from tillhouse.star.views import Star

SESSION_COUNTS = ("sessions", "anonymous_sessions")


def aggregate_partial_sessions(star: Star, *attributes: str) -> DataFrame:
    """Return partial counts of total and anonymous sessions, a few rows per combination of ``attributes``."""
    return star.tally(
        SESSIONS,
        attributes,
        sessions=lit(True),
        anonymous_sessions=~col("is_logged_in"),
    )


def aggregate_partial_visits(star: Star, *attributes: str) -> DataFrame:
    """Union :func:`aggregate_partial_sessions` with a bitmap of logged-in customer ids."""
    logins = star.logins().withColumn("word", bitmap_word_index("login_id"))
    customer_bitmap = star.summarize(
        logins, [*attributes, "word"], bit_or(bitmap_bit_mask("login_id")).alias("bits")
    )
    return union_all([aggregate_partial_sessions(star, *attributes), customer_bitmap])


def visit_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge :func:`aggregate_partial_visits` rows per bitmap ``word``."""
    return [*sums(*SESSION_COUNTS), bit_or("bits").alias("bits")]


def user_total_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute user and session totals from merged visits."""
    active_users = zero_if_null(F.sum("anonymous_sessions")) + zero_if_null(
        F.sum(bit_count("bits"))
    )
    return [active_users.alias("active_users"), F.sum("sessions").alias("sessions")]


def users_with_totals(
    visits: DataFrame,
    cube_cols: Sequence[str],
    total_label: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute exact active user and session counts for the cube of ``cube_cols``, also grouped by ``within``.

    ``visits`` is the output of :func:`aggregate_partial_visits`.
    """
    bitmap_words = cube_per_member(
        visits, [*within, "word"], cube_cols, total_label, *visit_merge_aggregates()
    )
    return bitmap_words.groupBy(*within, *cube_cols).agg(*user_total_aggregates())


def monthly_visits(star: Star) -> DataFrame:
    """Build the visit summary shared by the monthly mart and the cube."""
    return aggregate_partial_visits(star, "month", "source_name")


def _aggregate_users_by_period(star: Star, visits: DataFrame, grain: str) -> DataFrame:
    users = users_with_totals(
        visits, ["source_name"], star.settings.total_label, within=[grain]
    )
    return users.selectExpr(
        f"string({grain}) AS period",
        "source_name AS source",
        "active_users",
        "sessions",
    )


def active_users_daily(star: Star) -> DataFrame:
    """Count active users and sessions per day, by traffic source and in total."""
    return _aggregate_users_by_period(
        star, aggregate_partial_visits(star, "date", "source_name"), "date"
    )


def active_users_monthly(star: Star) -> DataFrame:
    """Count active users and sessions per month, by traffic source and in total."""
    return _aggregate_users_by_period(star, star.summary(monthly_visits), "month")


def active_users_cube(star: Star) -> DataFrame:
    """Count active users and sessions by month and traffic source, with subtotals and a grand total."""
    users = users_with_totals(
        star.summary(monthly_visits),
        ["month", "source_name"],
        star.settings.total_label,
    )
    return users.withColumnRenamed("source_name", "source")
