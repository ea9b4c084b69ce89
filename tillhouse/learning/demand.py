"""Forecast daily items sold per category."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import Period
from tillhouse.functions.money import coalesce_to_zero
from tillhouse.session import materialise
from tillhouse.warehouse.stored import StarSchema

_LEVEL_DAYS = 28
_MIX_DAYS = 182

# 52 weeks, so that weekdays align year over year.
_YEAR = timedelta(days=364)


def category_demand_forecast(
    warehouse: StarSchema, history: Period, horizon_days: int = 28
) -> DataFrame:
    """Return daily ``forecast_items`` and ``actual_items`` per category for the horizon after ``history``.

    Daily sales per category are too noisy to extrapolate, so the forecast is top-down: the shop-wide expected
    daily level, times the category's recent share of items sold, times the category's day-of-week factor.
    """
    horizon = Period(
        history.last + timedelta(days=1), history.last + timedelta(days=horizon_days)
    )
    demand = materialise(
        warehouse.sales_lines()
        .filter(Period(history.first, horizon.last).covers("full_date"))
        .groupBy("category_name", "full_date")
        .agg(F.sum("amount").alias("actual_items"))
    )
    training = demand.filter(history.covers("full_date")).selectExpr(
        "category_name",
        "full_date",
        "dayofweek(full_date) AS weekday",
        "greatest(actual_items, 0) AS items",
    )
    recent_items = F.sum(
        F.when(_last_days(history, _MIX_DAYS).covers("full_date"), F.col("items"))
    )
    shares = training.groupBy("category_name").agg(recent_items.alias("recent"))
    shares = shares.select(
        "category_name",
        F.try_divide("recent", training.select(recent_items).scalar()).alias("share"),
    )
    weekday_factors = training.groupBy("category_name", "weekday").agg(
        F.sum("items").alias("items")
    )
    category_total = F.sum("items").over(Window.partitionBy("category_name"))
    weekday_factors = weekday_factors.withColumn(
        "factor", 7 * F.try_divide("items", category_total)
    )

    forecast = F.coalesce(
        _forecast_level(training, history, horizon) * F.expr("share * factor"),
        F.lit(0.0),
    )
    return (
        shares.withColumn(
            "full_date",
            F.explode(F.sequence(F.lit(horizon.first), F.lit(horizon.last))),
        )
        .withColumn("weekday", F.dayofweek("full_date"))
        .join(weekday_factors, ["category_name", "weekday"], "left")
        .join(demand, ["category_name", "full_date"], "left")
        .withColumns(coalesce_to_zero("actual_items"))
        .select(
            "category_name",
            "full_date",
            "actual_items",
            forecast.alias("forecast_items"),
        )
    )


def _forecast_level(training: DataFrame, history: Period, horizon: Period) -> float:
    """Return the shop's recent items per day, scaled by a seasonal factor from the same weeks last year.

    A period's level is the mean of its day-of-week medians, which is robust to outliers such as a one-day promotion.
    """
    recent = _last_days(history, _LEVEL_DAYS)
    periods = [
        recent,
        *(
            Period(period.first - _YEAR, period.last - _YEAR)
            for period in (recent, horizon)
        ),
    ]

    def median_items(period: Period) -> Column:
        return F.median(F.when(period.covers("full_date"), F.col("items")))

    medians = (
        history.days(training.sparkSession)
        .join(
            training.groupBy("full_date").agg(F.sum("items").alias("items")),
            "full_date",
            "left",
        )
        .withColumns(coalesce_to_zero("items"))
        .groupBy(F.dayofweek("full_date").alias("weekday"))
        .agg(
            *(
                median_items(period).alias(f"median_{index}")
                for index, period in enumerate(periods)
            )
        )
    )
    level, level_last_year, horizon_last_year = (
        medians.drop("weekday").groupBy().avg().first()
    )
    seasonal_factor = (
        horizon_last_year / level_last_year
        if level_last_year and horizon_last_year
        else 1.0
    )
    return level * seasonal_factor


def _last_days(period: Period, days: int) -> Period:
    return Period(period.last - timedelta(days=days - 1), period.last)
