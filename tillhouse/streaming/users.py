"""Deduplicate and store incoming web sessions, and maintain exact daily active user counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import day_of, in_period
from tillhouse.functions.measures import sums
from tillhouse.marts.users import SESSION_COUNTS, visit_merge_aggregates
from tillhouse.operators.counting import bitmap_bit_mask, bitmap_word_index
from tillhouse.session import run_concurrently
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.schemas import to_ddl
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.arrivals import (
    Inbox,
    ProcessedIdTracker,
    merge_aggregates,
    collect_partition_labels,
)

JOB = "active_users"
RESULT_TABLE = f"stream/{JOB}"
SESSIONS_TABLE = "stream/web_session"
QUARANTINE_TABLE = "quarantine/streamed_web_session"
VISITS_TABLE = f"state/{JOB}_visits"


def follow_sessions(
    inbox: Inbox, root: str, settings: Settings = DEFAULT_SETTINGS
) -> StreamingQuery:
    """Start a stream that stores new sessions and adds them to the daily counts.

    Sessions that started outside the reporting period are quarantined instead.
    """

    def process_batch(batch: DataFrame, warehouse: Warehouse) -> None:
        tracker = ProcessedIdTracker(warehouse, JOB, "web_session", batch)
        sessions_df = tracker.new_rows()
        run_concurrently(
            warehouse.spark,
            tracker.record,
            lambda: _count(
                warehouse, _append_sessions(warehouse, sessions_df, settings)
            ),
        )

    return inbox.follow(inbox.stream("web_session"), root, JOB, process_batch)


def current_users(warehouse: Warehouse) -> DataFrame:
    """Return the number of active users, sessions and anonymous sessions per date."""
    return warehouse.read(RESULT_TABLE)


def _append_sessions(
    warehouse: Warehouse, sessions_df: DataFrame, settings: Settings
) -> DataFrame:
    """Append sessions to the sessions or quarantine table in one pass, and return the valid rows as written."""
    column_types = dict(sessions_df.dtypes)
    is_valid = in_period("started_at", settings)
    flagged_df = sessions_df.withColumn("reason", when(~is_valid, "outside_calendar"))
    partitions = warehouse.write_parts(
        SESSIONS_TABLE,
        flagged_df,
        when(is_valid, "counted").otherwise("rejected"),
        gather=False,
    )
    warehouse.extend(
        QUARANTINE_TABLE,
        to_ddl(dict(flagged_df.dtypes)),
        [partitions["rejected"]] if "rejected" in partitions else [],
    )
    valid_df = warehouse.extend(
        SESSIONS_TABLE,
        to_ddl(column_types),
        [partitions["counted"]] if "counted" in partitions else [],
    )
    for table in (SESSIONS_TABLE, QUARANTINE_TABLE):
        warehouse.compact(table)
    return valid_df


def _count(warehouse: Warehouse, sessions_df: DataFrame) -> None:
    """Update the daily active user and session counts.

    Each day's customer IDs are stored as a bitmap. A batch reads the bitmaps for its dates and appends only new IDs.
    """
    visits_df = _merged(
        sessions_df.select(
            day_of("started_at").alias("date"),
            bitmap_word_index("customer_id").alias("word"),
            bitmap_bit_mask("customer_id").alias("bits"),
            lit(1).alias("sessions"),
            col("customer_id").isNull().cast("int").alias("anonymous_sessions"),
        )
    )
    if VISITS_TABLE in warehouse:
        existing_df = warehouse.read(VISITS_TABLE).filter(
            col("date").isin(
                collect_partition_labels(sessions_df, day_of("started_at"))
            )
        )
        seen_df = _merged(existing_df).selectExpr("date", "word", "bits AS seen")
        visits_df = visits_df.join(seen_df, ["date", "word"], "left").withColumn(
            "bits", expr("bits & ~nvl(seen, 0)")
        )
    # Sort by date so later batches can use file statistics to skip other dates.
    appended_df = warehouse.append(
        VISITS_TABLE, visits_df.drop("seen").sortWithinPartitions("date")
    )
    warehouse.compact(VISITS_TABLE, lambda df: _merged(df).orderBy("date", "word"))
    increments_df = appended_df.selectExpr(
        "date",
        "anonymous_sessions + nvl(bit_count(bits), 0) AS active_users",
        *SESSION_COUNTS,
    )
    merge_aggregates(
        warehouse,
        RESULT_TABLE,
        increments_df,
        ["date"],
        sums("active_users", *SESSION_COUNTS),
    )


def _merged(visits_df: DataFrame) -> DataFrame:
    return visits_df.groupBy("date", "word").agg(*visit_merge_aggregates())
