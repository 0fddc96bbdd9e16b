"""Sliding-window net promoter score (NPS) per channel, with an alert while it is negative."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.measures import net_promoter_score, sums
from tillhouse.marts.nps import aggregate_partial_responses
from tillhouse.operators.grids import explode_combinations
from tillhouse.session import run_concurrently
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.views import LiveStar
from tillhouse.streaming.arrivals import Inbox, ProcessedIdTracker, merge_aggregates

JOB = "nps_alerts"
RESULT_TABLE = f"stream/{JOB}"
KEYS = ("date", "channel")
COUNT_COLUMNS = ("responses", "promoters", "detractors")

WINDOW_DAYS = 28
# Windows with fewer responses than this are too noisy to raise an alert.
MIN_ALERT_RESPONSES = 30


def follow_answers(
    inbox: Inbox, root: str, settings: Settings = DEFAULT_SETTINGS
) -> StreamingQuery:
    """Start a stream that adds each new response to every window containing it, so late data updates past windows."""

    def process_batch(batch: DataFrame, warehouse: Warehouse) -> None:
        tracker = ProcessedIdTracker(warehouse, JOB, "nps_response", batch)
        batch_extracts = Extracts(
            warehouse.spark, {"nps_response": tracker.unseen}.__getitem__, settings
        )
        exploded_df = explode_combinations(
            aggregate_partial_responses(LiveStar(batch_extracts), *KEYS),
            {"age": range(WINDOW_DAYS)},
        )
        windows_df = exploded_df.withColumn("date", date_add("date", "age")).filter(
            col("date") <= settings.last_day
        )
        run_concurrently(
            warehouse.spark,
            tracker.record,
            lambda: merge_aggregates(
                warehouse,
                RESULT_TABLE,
                windows_df.select(*KEYS, *COUNT_COLUMNS),
                KEYS,
                sums(*COUNT_COLUMNS),
                derive=_with_alert,
            ),
        )

    return inbox.follow(
        inbox.stream("nps_response").drop("customer_id", "comment"),
        root,
        JOB,
        process_batch,
    )


def current_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the response counts, NPS and ``alert`` flag per channel and window end date."""
    return warehouse.read(RESULT_TABLE)


def _with_alert(spans: DataFrame) -> DataFrame:
    scored_df = spans.withColumn("nps", net_promoter_score())
    return scored_df.withColumn(
        "alert", (col("nps") < 0) & (col("responses") >= MIN_ALERT_RESPONSES)
    )
