"""Order lifecycle analytics: fulfilment, status transitions, backlog and payment."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import Period
from tillhouse.functions.money import coalesce_to_zero, quotient, total
from tillhouse.functions.statuses import FINAL_CODES, known_status
from tillhouse.model.store import SALE, STATUS_UPDATE
from tillhouse.operators.ordering import with_previous, with_row_numbers
from tillhouse.sources.tables import Tables
from tillhouse.store.orders import get_orders_with_lines, with_totals
from tillhouse.store.status import with_status

_MILESTONES = ("Processing", "Shipped", "Delivered", "Cancelled")

_AGE_BUCKETS = {
    "due_0_30": "age BETWEEN 0 AND 30",
    "due_31_90": "age BETWEEN 31 AND 90",
    "due_over_90": "age > 90",
    "due_unknown": "age IS NULL OR age < 0",
}


def fulfilment_snapshot(source: Tables) -> DataFrame:
    """Return one row per order with the date it first reached each status and the days to ship and to deliver."""
    milestones = (
        source.read(STATUS_UPDATE)
        .groupBy("sale_id")
        .agg(
            *(
                F.expr(
                    f"min(update_date) FILTER (WHERE status_change = '{code}') AS {code.lower()}_on"
                )
                for code in _MILESTONES
            ),
            F.count("*").alias("updates"),
        )
    )
    return (
        source.read(SALE)
        .select("sale_id", "ordered_at")
        .join(milestones, "sale_id", "left")
        .selectExpr(
            "* EXCEPT (updates)",
            "datediff(shipped_on, ordered_at) AS days_to_ship",
            "datediff(delivered_on, ordered_at) AS days_to_deliver",
            "coalesce(updates, 0) AS update_count",
        )
    )


def status_transitions(source: Tables) -> DataFrame:
    """Return the count and duration of transitions between dated updates. Unknown statuses map to 'Other'."""
    updates = (
        source.read(STATUS_UPDATE)
        .filter("update_date IS NOT NULL")
        .withColumn(
            "to_status", F.coalesce(known_status("status_change"), F.lit("Other"))
        )
        .select("sale_id", "update_date", "status_update_id", "to_status")
    )
    return (
        with_previous(
            updates,
            "sale_id",
            ["update_date", "status_update_id"],
            ["to_status", "update_date"],
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            "*",
            "previous.to_status AS from_status",
            "datediff(update_date, previous.update_date) AS days",
        )
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("transitions"),
            F.countDistinct("sale_id").alias("order_count"),
            quotient("sum(days)", "count(*)").alias("avg_days"),
            F.max("days").alias("max_days"),
        )
        .withColumn(
            "leaves_final",
            F.col("from_status").isin(FINAL_CODES) & F.expr("to_status != from_status"),
        )
    )


def status_disagreement(source: Tables) -> DataFrame:
    """Aggregate order count and revenue by the order's own status and the status resolved from its history."""
    orders = with_status(source.read(SALE), source.read(STATUS_UPDATE))
    return (
        with_totals(orders, source)
        .groupBy("shipping_status", "status_code")
        .agg(F.count("*").alias("order_count"), F.sum("order_value").alias("revenue"))
        .withColumn("agrees", F.expr("shipping_status = status_code"))
    )


def open_order_backlog(source: Tables, period: Period) -> DataFrame:
    """Count the orders opened, closed and still open at end of day for each day in ``period``.

    An order closes on its earliest final-status update, but not before its order date. Orders in a final status
    without such an update have no close date and are excluded. To avoid a range join to the calendar, each order
    becomes one or two events, and the backlog is the running total of the daily net changes.
    """
    final_status_dates = (
        source.read(STATUS_UPDATE)
        .filter(F.col("status_change").isin(FINAL_CODES))
        .groupBy("sale_id")
        .agg(F.min("update_date").alias("final_on"))
    )
    orders = (
        source.read(SALE)
        .filter("ordered_at IS NOT NULL")
        .join(final_status_dates, "sale_id", "left")
        .filter(F.isnotnull("final_on") | ~F.col("shipping_status").isin(FINAL_CODES))
        .withColumn(
            "closed_on", F.expr("IF(final_on < ordered_at, ordered_at, final_on)")
        )
    )
    events = with_totals(orders, source).selectExpr(
        "stack(2, ordered_at, 1, order_value, closed_on, -1, -order_value) AS (full_date, orders, value)"
    )
    date_spine = period.days(source.spark)
    daily_changes = (
        events.filter(F.col("full_date") <= period.last)
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("full_date")
        .agg(
            F.expr("count_if(orders = 1) AS opened_orders"),
            F.expr("count_if(orders = -1) AS closed_orders"),
            F.sum("orders").alias("orders"),
            F.sum("value").alias("value"),
        )
        .withColumns(coalesce_to_zero("orders", "value"))
    )
    running_totals = {"open_orders": "orders", "open_value": "value"}
    backlog = with_row_numbers(
        daily_changes, ["full_date"], "day_no", running_totals=running_totals
    )
    return backlog.filter(period.covers("full_date")).drop("day_no", "orders", "value")


def unpaid_order_ageing(source: Tables, as_of: date) -> DataFrame:
    """Return each customer's unpaid balance on non-cancelled orders, bucketed by order age on ``as_of``."""
    unpaid_orders = get_orders_with_lines(source).filter("NOT is_paid")
    return (
        with_status(unpaid_orders, source.read(STATUS_UPDATE))
        .filter("status_code != 'Cancelled'")
        .withColumn("age", F.datediff(F.lit(as_of), "ordered_at"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("unpaid_orders"),
            F.sum("order_value").alias("unpaid_total"),
            *(
                total("order_value", where=condition).alias(bucket)
                for bucket, condition in _AGE_BUCKETS.items()
            ),
        )
    )
