"""Test that models beat their baselines on held-out data, avoid data leakage and handle dirty data."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from starwright import jobs
from starwright.sources.warehouse import Warehouse
from tests.support.compare import query, values
from tests.support.tables import PLACE, customer, fact, line

CUTOFF = "DATE '2018-03-01'"


def ids(folder, sql):
    return dict.fromkeys(query(folder, sql).column(0).to_pylist(), 1)


def test_late_delivery_model_beats_shipping_mode_baseline(spark, sample):
    baselines = query(
        sample,
        f"""SELECT order_item_id,
                   avg(late_delivery_risk) FILTER (order_date_dateorders < {CUTOFF}) OVER () AS overall,
                   avg(late_delivery_risk) FILTER (order_date_dateorders < {CUTOFF} AND shipping_mode IS NOT NULL)
                       OVER (PARTITION BY shipping_mode) AS own
            FROM (SELECT DISTINCT * FROM stg_orders)""",
    ).to_pylist()
    baseline_rates = {
        row["order_item_id"]: row["overall"] if row["own"] is None else row["own"]
        for row in baselines
    }
    warehouse = Warehouse.open(spark, sample)

    predictions = (
        jobs.predict_late_delivery(spark, warehouse)
        .filter("late_delivery_risk IN (0, 1)")
        .collect()
    )

    model_error = np.mean(
        [(probability - label) ** 2 for _, label, probability in predictions]
    )
    baseline_error = np.mean(
        [(baseline_rates[item_id] - label) ** 2 for item_id, label, _ in predictions]
    )
    assert model_error <= 0.95 * baseline_error
    metrics = warehouse.read("late_prediction_error").first()
    assert tuple(metrics) == pytest.approx(
        (len(predictions), model_error, baseline_error)
    )


def test_fraud_model_meets_auc_threshold(spark, large_sample):
    warehouse = Warehouse.open(spark, large_sample)
    predictions = jobs.score_suspected_fraud(spark, warehouse).collect()
    positive_scores = np.array(
        [row.fraud_score for row in predictions if row.is_suspected]
    )
    negative_scores = np.array(
        [row.fraud_score for row in predictions if not row.is_suspected]
    )
    auc = np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2
    assert auc >= 0.75
    assert warehouse.read(
        "fraud_score_quality"
    ).first().area_under_roc == pytest.approx(auc, abs=0.001)


@pytest.mark.parametrize(
    "job, key",
    [
        (jobs.predict_late_delivery, "order_item_id"),
        (jobs.score_suspected_fraud, "order_id"),
    ],
)
def test_saved_model_scores_dirty_data_without_target_leakage(spark, awkward, job, key):
    warehouse = Warehouse.open(spark, awkward)
    result_df = job(spark, warehouse)
    holdout_sql = f"FROM stg_orders WHERE {key} IS NOT NULL GROUP BY ALL HAVING min(order_date_dateorders) >= {CUTOFF}"
    assert values(result_df, key) == ids(awkward, f"SELECT {key} {holdout_sql}")
    scores = {row[0]: row[2] for row in result_df.collect()}
    assert all(0 <= score <= 1 for score in scores.values())

    df = warehouse.read("stg_orders")
    outcome_cols = "late_delivery_risk days_for_shipping_real delivery_status shipping_date_dateorders order_status"
    warehouse.replace(
        "stg_orders",
        df.withColumns({name: F.nullif(name, name) for name in outcome_cols.split()}),
    )
    assert {
        row[0]: row[2] for row in job(spark, warehouse, train=False).collect()
    } == scores


def test_forecast_beats_market_mean_baseline(spark, large_sample):
    monthly_revenue = query(
        large_sample,
        """SELECT market, date_id // 100 AS month, sum(sales) AS revenue
           FROM fact_orders JOIN dim_geography USING (geography_id)
           WHERE market IS NOT NULL AND try_strptime(date_id::VARCHAR, '%Y%m%d') IS NOT NULL GROUP BY ALL""",
    ).to_pylist()
    actuals, market_means = {}, defaultdict(float)
    for row in monthly_revenue:
        if row["month"] > 201606:
            actuals[row["market"], 2016, row["month"] % 100] = row["revenue"]
        else:
            market_means[row["market"]] += float(row["revenue"]) / 18
    warehouse = Warehouse.open(spark, large_sample)

    forecasts = jobs.forecast_monthly_revenue(spark, warehouse).collect()

    assert {row[:3]: row.actual_revenue for row in forecasts} == actuals
    model_error = sum(
        abs(row.forecast_revenue - float(row.actual_revenue)) for row in forecasts
    )
    baseline_error = sum(
        abs(market_means[row.market] - float(row.actual_revenue)) for row in forecasts
    )
    assert model_error <= 0.8 * baseline_error
    assert warehouse.read("revenue_forecast_error").first()[1:] == pytest.approx(
        (model_error, baseline_error)
    )


def test_forecast_extrapolates_trend_and_seasonality_without_leakage(
    spark, warehouse_of
):
    def compute_revenue(step):
        return 1_000 * 1.01**step * (2 if step % 12 == 11 else 1)

    days = [20150101 + step // 12 * 10_000 + step % 12 * 100 for step in range(18)]
    train = [
        fact(step, date_id=day, sales=Decimal(f"{compute_revenue(step):.2f}"))
        for step, day in enumerate(days)
    ]
    future_outlier = fact(99, date_id=20160801, sales=Decimal(10**9))
    warehouse = warehouse_of(
        fact_orders=[*train, future_outlier],
        dim_geography=[{"geography_id": 1, **PLACE}],
    )
    forecasts = {
        row.month: row.forecast_revenue
        for row in jobs.forecast_monthly_revenue(spark, warehouse).collect()
    }
    assert forecasts == pytest.approx(
        {month: compute_revenue(11 + month) for month in range(7, 13)}, rel=1e-4
    )


def test_within_cluster_variance_is_low(spark, sample):
    expected_rfm = query(
        sample,
        """SELECT customer_id, DATE '2017-01-01' - max(d), count(DISTINCT order_id), greatest(sum(sales), 0)
           FROM (SELECT *, try_strptime(date_id::VARCHAR, '%Y%m%d')::DATE AS d FROM fact_orders)
           JOIN dim_customer USING (customer_sk) WHERE d < DATE '2017-01-01' GROUP BY ALL""",
    ).to_pylist()
    warehouse = Warehouse.open(spark, sample)

    customers = jobs.cluster_customers(spark, warehouse).collect()

    assert sorted(row[:4] for row in customers) == sorted(
        tuple(row.values()) for row in expected_rfm
    )
    points = np.log1p(np.array([row[1:4] for row in customers], float))
    labels = np.array([row[4] for row in customers])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = {
        row.cluster: row for row in warehouse.read("mart_cluster_centres").collect()
    }
    assert {cluster: row.customers for cluster, row in centroids.items()} == {
        n: sum(labels == n) for n in range(5)
    }
    assert np.sum(
        (points - [centroids[label][2:5] for label in labels]) ** 2
    ) <= 0.35 * np.sum(points**2)


def test_identical_customers_share_a_cluster(spark, warehouse_of):
    warehouse = warehouse_of(
        dim_customer=[customer(key, customer_id=key) for key in range(3)],
        fact_orders=[fact(key, customer_sk=key) for key in range(3)],
    )
    assert values(jobs.cluster_customers(spark, warehouse), "cluster") == {0: 3}


def test_injected_anomalies_are_flagged_with_correct_reason(spark, warehouse_of):
    rng = random.Random(0)

    def make_order_line(item_id, **overrides):
        ordered_at = datetime(2017, 1, 1, rng.randint(9, 16)) + timedelta(item_id)
        quantity = rng.randint(1, 3)
        discount_rate = rng.choice([0.0, 0.05, 0.1])
        defaults = {
            "order_date_dateorders": ordered_at,
            "order_item_quantity": quantity,
            "sales": 59.99 * quantity,
        }
        return line(
            item_id,
            **{**defaults, "order_item_discount_rate": discount_rate, **overrides},
        )

    anomaly_cases = {
        "price": {"order_item_product_price": 0.99},
        "quantity": {"order_item_quantity": 90},
        "discount": {"order_item_discount_rate": 0.9},
        "amount": {"sales": 25_000.0},
        "place": {"order_country": "Farland"},
        "timing": {"order_date_dateorders": datetime(2017, 6, 1, 3)},
    }
    anomalies = [
        make_order_line(1_000 + i, **overrides)
        for i, overrides in enumerate(anomaly_cases.values())
    ]
    cold_start_row = make_order_line(
        2_000, customer_id=2, product_card_id=2, sales=25_000.0
    )
    warehouse = warehouse_of(
        stg_orders=[
            *map(make_order_line, range(600)),
            *anomalies,
            *anomalies,
            cold_start_row,
        ]
    )

    flagged = values(jobs.flag_unusual_orders(spark, warehouse), "order_id", "reasons")

    assert flagged == {(1_000 + i, reason): 1 for i, reason in enumerate(anomaly_cases)}


@pytest.mark.parametrize(
    "job, column",
    [
        (jobs.forecast_monthly_revenue, "forecast_revenue"),
        (jobs.cluster_customers, "cluster"),
        (jobs.flag_unusual_orders, "unusual_score"),
    ],
)
def test_dirty_data_produces_finite_results(spark, awkward, job, column):
    results = values(job(spark, awkward), column)
    assert results and all(0 <= value < math.inf for value in results)


@pytest.mark.parametrize(
    "job",
    [
        jobs.predict_late_delivery,
        jobs.score_suspected_fraud,
        jobs.forecast_monthly_revenue,
        jobs.cluster_customers,
        jobs.flag_unusual_orders,
        jobs.match_misspelt_places,
    ],
)
def test_empty_input_produces_empty_output(spark, empty, job):
    assert job(spark, empty).isEmpty()
