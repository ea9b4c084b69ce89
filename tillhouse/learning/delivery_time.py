"""Estimate delivery time in days from the information available at order time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.store import ADDRESS, SALE, STATUS_UPDATE
from tillhouse.operators.skew import aggregate_for_skew_join
from tillhouse.session import materialise
from tillhouse.sources.tables import Tables

# Delivery times that are negative or exceed this limit are treated as data entry errors.
_MAX_DELIVERY_DAYS = 60

# Destination hierarchy, from coarsest to finest.
_DESTINATION_COLUMNS = ["country", "address_type", "state", "town"]

# Smoothing weight: the parent level's estimate counts as this many orders.
_PRIOR_ORDERS = 100


def estimate_delivery_days(source: Tables, scoring_start: date) -> DataFrame:
    """Return ``predicted_days`` for orders on or after ``scoring_start``, with ``actual_days`` if delivered.

    The prediction is the mean delivery time of earlier orders to the same destination, with hierarchical shrinkage.
    A high-volume town stays close to its own mean, while an unseen town falls back to its state or country.
    """
    orders = materialise(_orders_with_destination(source))
    is_training = F.col("ordered_at") < scoring_start
    training_days = F.when(is_training, F.col("actual_days"))
    destinations = orders.groupBy(*_DESTINATION_COLUMNS).agg(
        F.count(training_days).alias("orders"),
        F.coalesce(F.sum(training_days), F.lit(0)).alias("days"),
    )
    estimates = materialise(_shrunk_means(materialise(destinations)))
    return (
        orders.filter(~is_training)
        .join(estimates, _DESTINATION_COLUMNS)
        .select("sale_id", "actual_days", "predicted_days")
    )


def _shrunk_means(destinations: DataFrame) -> DataFrame:
    """Compute smoothed ``predicted_days`` per destination from its delivered ``orders`` count and total ``days``."""
    global_mean = destinations.selectExpr(
        "coalesce(try_divide(sum(days), sum(orders)), 0)"
    ).scalar()
    estimates = destinations.select(
        *_DESTINATION_COLUMNS, global_mean.alias("predicted_days")
    )
    for depth in range(1, len(_DESTINATION_COLUMNS) + 1):
        level_keys = _DESTINATION_COLUMNS[:depth]
        totals = aggregate_for_skew_join(
            destinations,
            level_keys,
            F.sum("orders").alias("orders"),
            F.sum("days").alias("days"),
        )
        smoothed_mean = f"(days + {_PRIOR_ORDERS} * predicted_days) / (orders + {_PRIOR_ORDERS}) AS predicted_days"
        estimates = estimates.join(totals, level_keys).selectExpr(
            *_DESTINATION_COLUMNS, smoothed_mean
        )
    return estimates


def _orders_with_destination(source: Tables) -> DataFrame:
    delivery_dates = (
        source.read(STATUS_UPDATE)
        .filter("status_change = 'Delivered'")
        .groupBy("sale_id")
        .agg(F.min("update_date").alias("delivered_on"))
    )
    days = F.datediff("delivered_on", "ordered_at")
    return (
        source.read(SALE)
        .join(delivery_dates, "sale_id", "left")
        .withColumn("actual_days", F.when(days.between(0, _MAX_DELIVERY_DAYS), days))
        .join(source.read(ADDRESS), "address_id", "left")
        .fillna("", _DESTINATION_COLUMNS)
        .select("sale_id", "ordered_at", "actual_days", *_DESTINATION_COLUMNS)
    )
