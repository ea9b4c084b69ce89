"""Approximate aggregations using mergeable, bounded-size sketches, where exact results would need a full rescan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.model.spec import Field, Table, text
from tillhouse.operators.ordering import with_row_numbers
from tillhouse.session import materialise
from tillhouse.sources.tables import Tables
from tillhouse.store.orders import get_orders_with_lines
from tillhouse.warehouse.stored import StarSchema

# HyperLogLog with 2^14 registers takes at most 16 KB and has a standard error of 0.8 percent.
_REGISTER_BITS = 14

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000

# The quantile sketch keeps 15 digits, including four decimal places. Larger values are looked up in the orders.
_SKETCH_EXACT_LIMIT = 10**11

DAILY_CUSTOMER_SKETCHES = Table(
    "daily_customer_sketches",
    (
        Field("full_date", "date"),
        text("category_name"),
        Field("line_count", "bigint"),
        Field("customers", "binary"),
    ),
    unique=("full_date", "category_name"),
)


def daily_customer_sketches(warehouse: StarSchema) -> DataFrame:
    """Build a HyperLogLog sketch of customers per day and category. Unlike distinct counts, sketches can be merged."""
    return (
        warehouse.customer_lines()
        .groupBy("full_date", "category_name")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_id", _REGISTER_BITS).alias("customers"),
        )
    )


def unique_customers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per month and category, per month, per category and overall."""
    monthly_sketches = daily_sketches.groupBy(
        month_start("full_date").alias("order_month"), "category_name"
    ).agg(
        F.sum("line_count").alias("line_count"),
        F.hll_union_agg("customers").alias("customers"),
    )
    return monthly_sketches.cube("order_month", "category_name").agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )


def category_overlap(warehouse: StarSchema) -> DataFrame:
    """Estimate the size of the customer union and intersection for each pair of categories with sales.

    Lines are first aggregated to one sketch per category, so the self-join only handles sketches.
    """
    category_sketches = (
        warehouse.customer_lines()
        .groupBy("category_name")
        .agg(F.hll_sketch_agg("customer_id", _REGISTER_BITS).alias("audience"))
    )
    numbered_sketches = with_row_numbers(category_sketches, ["category_name"], "number")
    left = numbered_sketches.toDF("category_a", "audience_a", "number")
    right = numbered_sketches.filter("number > 1").selectExpr(
        "category_name AS category_b",
        "audience AS audience_b",
        "explode(sequence(1, number - 1)) AS number",
    )
    overlap = "hll_sketch_estimate(audience_a) + hll_sketch_estimate(audience_b) - approx_either"
    return (
        left.join(right, "number")
        .withColumn(
            "approx_either",
            F.hll_sketch_estimate(F.hll_union("audience_a", "audience_b")),
        )
        .selectExpr(
            "category_a",
            "category_b",
            "approx_either",
            f"least(greatest({overlap}, 0), approx_either) AS approx_both",
        )
    )


def order_value_quantiles(source: Tables) -> DataFrame:
    """Estimate the monthly median, 90th and 99th percentiles of order value. Each is an actual order's value."""
    orders = (
        get_orders_with_lines(source)
        .filter("ordered_at IS NOT NULL")
        .select(month_start("ordered_at").alias("order_month"), "order_value")
    )
    quantiles = F.percentile_approx(
        "order_value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    monthly_quantiles = materialise(
        orders.groupBy("order_month").agg(
            F.count("*").alias("order_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
    if monthly_quantiles.filter(
        F.greatest(*map(F.abs, _QUANTILES)) >= _SKETCH_EXACT_LIMIT
    ).isEmpty():
        return monthly_quantiles
    nearest_values = (
        F.expr(f"min_by(order_value, abs(order_value - {name})) AS {name}")
        for name in _QUANTILES
    )
    return (
        orders.join(monthly_quantiles, "order_month")
        .groupBy("order_month", "order_count")
        .agg(*nearest_values)
    )
