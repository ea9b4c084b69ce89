"""Evaluate each model against a simple baseline on held-out data from the largest sample."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest

from tests.support import rows, run_sql
from tillhouse.learning import queries
from tillhouse.store.duckdb_sql import ORDER_LINES
from tillhouse.warehouse.duckdb_sql import FACT_LINES


@pytest.fixture(scope="module")
def export(samples) -> str:
    return str(samples / "sf0.1")


def test_unpaid_orders_score_higher_than_paid_orders(spark, export):
    predictions = queries.unpaid_order_risk(spark, export).toPandas()
    unpaid_ranks = predictions.unpaid_probability.rank()[~predictions.is_paid]
    roc_auc = (
        unpaid_ranks.mean() - (len(unpaid_ranks) + 1) / 2
    ) / predictions.is_paid.sum()
    assert roc_auc >= 0.7


def test_delivery_estimates_beat_mean_baseline(spark, export):
    predictions = queries.delivery_days_estimate(spark, export).toPandas()
    assert np.mean(
        (predictions.predicted_days - predictions.actual_days) ** 2
    ) <= 0.9 * np.var(predictions.actual_days)


def test_forecast_beats_trailing_four_week_mean(spark, export):
    sql = f"""SELECT category_name, sum(amount) / 28 FROM {FACT_LINES}
              WHERE ordered_at BETWEEN '2026-11-03' AND '2026-11-30' GROUP BY 1"""
    forecast = queries.category_demand_forecast(spark, export).toPandas()
    baseline = forecast.category_name.map(dict(run_sql(sql, export).fetchall())).fillna(
        0
    )
    assert (forecast.forecast_items - forecast.actual_items).abs().sum() <= 0.8 * (
        baseline - forecast.actual_items
    ).abs().sum()


def test_recommendations_are_personalised_and_match_popularity_hit_rate(spark, export):
    sql = f"""SELECT customer_id, product_id, min(ordered_at) < '2026-07-01' FROM {ORDER_LINES}
              WHERE amount > 0 AND ordered_at IS NOT NULL GROUP BY 1, 2"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    for customer, product, in_training in run_sql(sql, export).fetchall():
        (train if in_training else holdout)[customer].add(product)
    for customer, product in rows(
        queries.product_recommendations(spark, export), "customer_id", "product_id"
    ):
        recommended[customer].add(product)
    assert recommended.keys() == train.keys()
    assert all(len(recommended[customer] - train[customer]) == 10 for customer in train)

    ranking = [
        product
        for product, _ in Counter(
            product for seen in train.values() for product in seen
        ).most_common()
    ]
    popular = {
        customer: set(islice((p for p in ranking if p not in seen), 10))
        for customer, seen in train.items()
    }

    def count_hits(recommendations: dict) -> int:
        return sum(
            bool(recommendations[customer] & holdout[customer]) for customer in train
        )

    assert count_hits(recommended) >= 0.97 * count_hits(popular)
    assert sum(
        recommended[customer] != popular[customer] for customer in train
    ) >= 0.6 * len(train)


def test_segments_have_low_within_cluster_variance(spark, export):
    customers = queries.customer_segments(spark, export).toPandas()
    features = np.log1p(
        customers[["recency_days", "total_orders", "total_spent"]]
        .astype(float)
        .clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.mean(squared_distances.argmin(axis=1) == customers.segment) >= 0.97
    assert (
        squared_distances[np.arange(len(features)), customers.segment].sum()
        <= 0.3 * (features.values**2).sum()
    )


def test_new_product_categories_are_predicted_accurately(spark, export):
    products = (
        queries.product_category_suggestion(spark, export)
        .toPandas()
        .dropna(subset="actual_category")
    )
    assert np.mean(products.predicted_category == products.actual_category) >= 0.95
