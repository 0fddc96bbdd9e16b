"""Web traffic reports: active users, traffic sources and conversion rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    expr,
    lead,
    least,
    lit,
    when,
)

from tillhouse.codes import ONLINE
from tillhouse.functions.measures import (
    zero_if_null,
    percent,
    ratio,
    rounded_percent,
    sums,
)
from tillhouse.marts.sales import aggregate_sales
from tillhouse.marts.users import (
    SESSION_COUNTS,
    visit_merge_aggregates,
    aggregate_partial_sessions,
    user_total_aggregates,
    aggregate_partial_visits,
)
from tillhouse.operators.counting import build_id_bitmap
from tillhouse.operators.grids import union_all
from tillhouse.operators.totals import cube, with_totals
from tillhouse.session import materialize
from tillhouse.star.dimensions import calendar_days
from tillhouse.star.model import CUSTOMER
from tillhouse.star.views import Star

ROLLING_WINDOW_DAYS = {"users_1d": 1, "users_7d": 7, "users_28d": 28}


def logged_in_users_by_month(star: Star) -> DataFrame:
    """Count active users, logged-in customers and sessions per month. All unknown customers count as one."""
    visit_bitmaps = (
        aggregate_partial_visits(star, "month")
        .groupBy("month", "word")
        .agg(*visit_merge_aggregates())
    )
    customer_bitmap = build_id_bitmap(
        star.dimension(CUSTOMER), "customer_id"
    ).withColumnRenamed("bits", "known")
    customer_count_sql = "nvl(sum(bit_count(bits & known)), 0) + int(nvl(any(bits & ~nvl(known, 0) != 0), false))"
    by_month = visit_bitmaps.join(customer_bitmap, "word", "left").groupBy("month")
    totals = by_month.agg(
        *user_total_aggregates(), expr(customer_count_sql).alias("logged_in_customers")
    )
    return totals.select("month", "active_users", "logged_in_customers", "sessions")


def web_conversion_by_month(star: Star) -> DataFrame:
    """Compute online orders per 100 sessions for months with both. Sessions have no order id, so totals are used."""
    sessions = aggregate_partial_sessions(star, "month").select("month", "sessions")
    monthly_counts = sessions.join(_count_online_orders(star, "month"), "month")
    return monthly_counts.withColumn(
        "conversion_pct", rounded_percent("online_orders", "sessions", 2)
    )


def traffic_mix(star: Star) -> DataFrame:
    """Report session count, share and anonymous rate by source and device, with conversion on the grand total row."""
    total_label = star.settings.total_label
    session_counts = aggregate_partial_sessions(
        star, "traffic_source", "traffic_device"
    ).withColumnsRenamed({"traffic_source": "source", "traffic_device": "device"})
    session_cube = materialize(
        with_totals(
            session_counts,
            cube("source", "device"),
            total_label,
            *sums(*SESSION_COUNTS),
        )
    )
    total_sessions = session_cube.agg(F.max("sessions")).scalar()
    conversion = percent(zero_if_null(_count_online_orders(star).scalar()), "sessions")
    return session_cube.select(
        "source",
        "device",
        "sessions",
        percent("sessions", total_sessions).alias("share_pct"),
        percent("anonymous_sessions", "sessions").alias("anonymous_pct"),
        when(
            (col("source") == total_label) & (col("device") == total_label), conversion
        ).alias("conversion_pct"),
    )


def rolling_active_users(star: Star) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active users per day, and ``stickiness`` (1-day over 28-day users).

    Each visit covers the days until the user's next visit, so a user is counted only once per day. Visits are
    pre-aggregated by date and interval length before being exploded into the days they cover.
    """
    max_window_days = max(ROLLING_WINDOW_DAYS.values())
    login_days = star.describe(
        star.logins().select("login_id", "date_key").distinct(), "date"
    )
    next_visit = lead("date").over(Window.partitionBy("login_id").orderBy("date"))
    visit_intervals = login_days.select(
        "date", least(datediff(next_visit, "date"), lit(max_window_days)).alias("days")
    )
    interval_counts = union_all(
        [
            visit_intervals.groupBy("date", "days").agg(count("*").alias("users")),
            aggregate_partial_sessions(star, "date").selectExpr(
                "date", f"{max_window_days} AS days", "anonymous_sessions AS users"
            ),
            calendar_days(star.spark, star.settings).selectExpr(
                "date", "1 AS days", "0L AS users"
            ),
        ]
    )
    exploded = interval_counts.withColumn("age", expr("explode(sequence(0, days - 1))"))
    daily_users = exploded.withColumn("date", date_add("date", "age")).filter(
        col("date") <= star.settings.last_day
    )
    window_counts = (
        expr(f"sum(IF(age < {window_days}, users, 0)) AS {name}")
        for name, window_days in ROLLING_WINDOW_DAYS.items()
    )
    return (
        daily_users.groupBy("date")
        .agg(*window_counts)
        .withColumn("stickiness", ratio("users_1d", "users_28d"))
    )


def _count_online_orders(star: Star, *attributes: str) -> DataFrame:
    online_sales = aggregate_sales(star, "channel_code", *attributes).filter(
        col("channel_code") == ONLINE
    )
    return online_sales.selectExpr(*attributes, "orders AS online_orders")
