"""Evaluate the models on a later holdout period and check for data leakage."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tests.compare import assert_same_rows, collect_as_dict, run_duckdb_query
from tests.shop import parse_timestamp
from tillhouse.definitions import with_shared_ctes
from tillhouse.models import queries
from tillhouse.models.detractors import score_responses
from tillhouse.models.forecast import forecast_orders
from tillhouse.models.repeat_purchase import score_buyers
from tillhouse.sources.extracts import open_extracts
from tillhouse.star.views import LiveStar


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def extracts(spark, folder):
    return open_extracts(spark, folder)


def assert_auc_and_calibration(scored_df, label_col, metrics, least_auc):
    """Check calibration and ROC AUC, computed as the fraction of positive-negative pairs ranked correctly."""
    pdf = scored_df.toPandas()
    positives, negatives = (
        pdf.probability[pdf[label_col] == label].to_numpy() for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert pdf.probability.between(0, 1).all()
    assert auc >= least_auc
    assert abs(pdf.probability.mean() - pdf[label_col].mean()) <= 0.07
    assert (metrics.rows, metrics.auc) == (len(pdf), pytest.approx(auc, abs=0.005))


def test_forecast_learns_weekly_seasonality_despite_duplicates_and_refunds(spark, shop):
    for day in (date(2024, 1, 1) + timedelta(days=offset) for offset in range(609)):
        for _ in range({5: 3, 6: 0}.get(day.weekday(), 1)):
            sale = shop.store_sale(f"{day} 12:00:00")
    shop.copy("sales_order", sale.order, 500)
    shop.web_sale(status="REFUNDED")
    forecast = collect_as_dict(
        forecast_orders(shop.star(spark), date(2025, 9, 1)).days,
        "date",
        "forecast_orders",
    )
    assert [forecast[date(2025, 9, day)] for day in range(1, 8)] == pytest.approx(
        [1, 1, 1, 1, 1, 3, 0], abs=0.05
    )


def test_repeat_buyers_score_higher_than_one_time_buyers(spark, shop):
    repeat_buyers, one_time_buyers = (
        [shop.customer() for _ in range(12)] for _ in range(2)
    )
    for i, (repeat_buyer, one_time_buyer) in enumerate(
        zip(repeat_buyers, one_time_buyers), start=1
    ):
        shop.store_sale(f"2024-{i:02d}-10 12:00:00", customer_id=one_time_buyer)
        for month in range(1, 9):
            shop.web_sale(
                f"2025-{month:02d}-{i:02d} 12:00:00", customer_id=repeat_buyer
            )
    for unknown_customer_id in (None, 9999):
        shop.store_sale(customer_id=unknown_customer_id)
    scores = collect_as_dict(
        score_buyers(shop.star(spark), date(2025, 7, 1))[0],
        "customer_id",
        "probability",
    )
    assert scores == pytest.approx(
        dict.fromkeys(repeat_buyers, 1) | dict.fromkeys(one_time_buyers, 0), abs=0.2
    )


def test_detractor_model_flags_slow_deliveries_and_scores_customers_without_orders(
    spark, shop
):
    delivery_days = {}
    for year in (2024, 2025):
        for days in [2, 3, 14, 16] * 5:
            sale = shop.web_sale(f"{year}-03-03 12:00:00", customer_id=shop.customer())
            delivered_at = sale.shipment["delivered_at"] = parse_timestamp(
                f"{year}-03-03"
            ) + timedelta(days=days)
            response = {
                "score": 2 if days > 7 else 10,
                "responded_at": delivered_at + timedelta(days=8),
            }
            delivery_days[
                shop.add(
                    "nps_response", customer_id=sale.order["customer_id"], **response
                )["nps_id"]
            ] = days
    orphan_nps_id = shop.add(
        "nps_response", customer_id=9999, responded_at="2025-01-01"
    )["nps_id"]
    risks = collect_as_dict(
        score_responses(shop.extracts(spark), date(2025, 1, 1))[0],
        "nps_id",
        "probability",
    )
    assert 0 <= risks.pop(orphan_nps_id) <= 1
    assert len(risks) == 20 and all(
        (risk > 0.5) == (delivery_days[nps_id] > 7) for nps_id, risk in risks.items()
    )


def test_forecast_beats_last_week_baseline_without_leakage(extracts):
    start = date(2025, 9, 1)
    forecast = forecast_orders(LiveStar(extracts), start)
    pdf = forecast.days.toPandas()
    errors = [
        ((pdf[name] - pdf.actual_orders) ** 2).sum()
        for name in ("forecast_orders", "baseline_orders")
    ]
    assert errors == pytest.approx([forecast.forecast_error, forecast.baseline_error])
    assert errors[0] < errors[1]

    truncated = forecast_orders(
        LiveStar(extracts.filtered("sales_order", "order_date < '2025-09-01'")), start
    )
    actual, expected = (
        collect_as_dict(run.days, "channel province date", "forecast_orders")
        for run in (forecast, truncated)
    )
    assert actual == pytest.approx(expected)


def test_repeat_purchase_model_meets_auc_threshold_without_leakage(extracts, folder):
    cutoff = date(2025, 7, 1)
    scored_df, metrics = score_buyers(LiveStar(extracts), cutoff)
    assert_auc_and_calibration(scored_df, "bought", metrics, least_auc=0.72)
    labels_sql = """
        SELECT customer_id, count(*) FILTER (date < '2025-07-01') AS prior_orders, max(date) >= '2025-07-01'
        FROM sales WHERE customer_key > 0 GROUP BY customer_id HAVING prior_orders > 0
    """
    assert_same_rows(
        scored_df.drop("probability"),
        run_duckdb_query(with_shared_ctes(labels_sql), folder)[1],
    )

    history = extracts.filtered("sales_order", "order_date < '2025-07-01'")
    expected_df, _ = score_buyers(
        LiveStar(history.filtered("web_session", "started_at < '2025-07-01'")), cutoff
    )
    assert collect_as_dict(scored_df, "customer_id", "probability") == pytest.approx(
        collect_as_dict(expected_df, "customer_id", "probability")
    )


def test_detractor_model_meets_auc_threshold_without_event_score_or_status_leakage(
    extracts,
):
    holdout_start = date(2025, 1, 1)
    cutoff_sql = "'2025-05-01'"
    scored_df, metrics = score_responses(extracts, holdout_start)
    assert_auc_and_calibration(scored_df, "is_detractor", metrics, least_auc=0.68)

    def mask_future_values(table, *timestamp_cols):
        masked_cols = {
            name: expr(f"IF({name} < {cutoff_sql}, {name}, NULL)")
            for name in timestamp_cols
        }
        return extracts[table].withColumns({**masked_cols, "status": lit("?")})

    responses_df = extracts["nps_response"].where(f"responded_at < {cutoff_sql}")
    masked_tables = {
        "nps_response": responses_df.withColumn(
            "score", expr("IF(year(responded_at) = 2025, 10S - score, score)")
        ),
        "sales_order": mask_future_values("sales_order").where(
            f"order_date < {cutoff_sql}"
        ),
        "payment": mask_future_values("payment", "paid_at", "reversed_at"),
        "shipment": mask_future_values("shipment", "shipped_at", "delivered_at"),
    }
    masked_risks = collect_as_dict(
        score_responses(extracts.replacing(masked_tables), holdout_start)[0],
        "nps_id",
        "probability",
    )
    original_risks = collect_as_dict(scored_df, "nps_id", "probability")
    assert masked_risks and masked_risks == pytest.approx(
        {nps_id: original_risks[nps_id] for nps_id in masked_risks}
    )


@pytest.mark.parametrize(
    ("query", "highest"),
    [
        (queries.daily_orders_forecast, 100),
        (queries.repeat_purchase_model, 1),
        (queries.detractor_risk_model, 1),
    ],
)
def test_predictions_stay_in_range_on_corrupted_extracts(spark, unruly, query, highest):
    predictions = [row[-1] for row in query(spark, unruly).collect()]
    assert predictions and all(0 <= prediction <= highest for prediction in predictions)
