"""Queries that train each model on the earlier part of the export in ``folder`` and apply it to the later part."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.customers import recency_frequency_spend
from tillhouse.defaults import (
    FORECAST_HISTORY,
    PREVIOUS_RUN_DATE,
    RUN_DATE,
    SCORING_START,
    TRADING_DAYS,
)
from tillhouse.learning import (
    categories,
    delivery_time,
    demand,
    payment_risk,
    recommendations,
    segments,
)
from tillhouse.sources.tables import ParquetFolder
from tillhouse.warehouse.queries import create_live_warehouse


def unpaid_order_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return each recent order's predicted probability of non-payment and its actual payment status."""
    return payment_risk.unpaid_order_risk(ParquetFolder(spark, folder), SCORING_START)


def delivery_days_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted and actual delivery time of each recent order that has been delivered."""
    estimates = delivery_time.estimate_delivery_days(
        ParquetFolder(spark, folder), SCORING_START
    )
    return estimates.filter("actual_days IS NOT NULL")


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return four weeks of forecast and actual daily items sold per category."""
    return demand.category_demand_forecast(
        create_live_warehouse(spark, folder), FORECAST_HISTORY
    )


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten products per customer, excluding previous purchases."""
    return recommendations.recommend_products(
        ParquetFolder(spark, folder), SCORING_START
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return segments.segment_customers(
        recency_frequency_spend(ParquetFolder(spark, folder), TRADING_DAYS, RUN_DATE)
    )


def product_category_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a category for each product listed since the previous run, using its name and description."""
    return categories.suggest_categories(
        ParquetFolder(spark, folder), PREVIOUS_RUN_DATE
    )
