"""Predict the probability that a new order remains unpaid."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_to_zero
from tillhouse.model.store import CUSTOMER_ADDRESSES, SALE
from tillhouse.operators.skew import aggregate_for_skew_join
from tillhouse.session import materialise
from tillhouse.sources.tables import Tables
from tillhouse.store.orders import with_totals

# Smoothing weight: the shop-wide base rate counts as this many orders in each customer's unpaid rate.
_PRIOR_ORDERS = 5


def unpaid_order_risk(source: Tables, scoring_start: date) -> DataFrame:
    """Predict ``unpaid_probability`` for orders on or after ``scoring_start``, training on earlier orders.

    Fits a logistic regression on the customer's payment history, the order size, and whether it ships to a
    saved address. If the training data lacks either class, every order gets the smoothed base rate.
    """
    orders = source.read(SALE).filter("ordered_at IS NOT NULL")
    orders = orders.withColumn("is_training", F.col("ordered_at") < scoring_start)
    training_count, unpaid_count = (
        orders.filter("is_training")
        .selectExpr("count(*)", "count_if(NOT is_paid)")
        .first()
    )
    base_rate = (unpaid_count + 1) / (training_count + 2)
    if unpaid_count in (0, training_count):
        scored = orders.filter("NOT is_training").withColumn(
            "unpaid_probability", F.lit(base_rate)
        )
    else:
        examples = materialise(_build_features(orders, source, base_rate))
        examples = examples.withColumn("features", array_to_vector("features"))
        model = LogisticRegression(regParam=1e-4, tol=1e-5).fit(
            examples.filter("is_training")
        )
        scored = model.transform(examples.filter("NOT is_training"))
        scored = scored.withColumn(
            "unpaid_probability", vector_to_array("probability")[1]
        )
    return scored.select("sale_id", "is_paid", "unpaid_probability")


def _build_features(orders: DataFrame, source: Tables, base_rate: float) -> DataFrame:
    """Build each order's features and label. Training orders use a leave-one-out unpaid rate to avoid leakage."""
    payment_history = aggregate_for_skew_join(
        orders.filter("is_training"),
        ["customer_id"],
        F.expr("count(*) AS past_orders"),
        F.expr("count_if(NOT is_paid) AS past_unpaid"),
    )
    saved_addresses = source.read(CUSTOMER_ADDRESSES).withColumn(
        "to_saved_address", F.lit(1)
    )
    unpaid_rate = (
        F.expr("past_unpaid - int(is_training AND NOT is_paid)")
        + _PRIOR_ORDERS * base_rate
    ) / (F.expr("past_orders - int(is_training)") + _PRIOR_ORDERS)
    features = F.array(
        F.log(unpaid_rate / (1 - unpaid_rate)),
        F.expr("log1p(greatest(order_value, 0))"),
        F.log1p("line_count"),
        "to_saved_address",
    )
    return (
        with_totals(orders, source)
        .join(payment_history, "customer_id", "left")
        .join(saved_addresses, ["customer_id", "address_id"], "left")
        .withColumns(coalesce_to_zero("past_orders", "past_unpaid", "to_saved_address"))
        .select(
            "sale_id",
            "is_paid",
            "is_training",
            F.expr("double(NOT is_paid) AS label"),
            features.alias("features"),
        )
    )
