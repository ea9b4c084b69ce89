"""Resolve an order's status from its update history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.statuses import effective_status, known_status, status_key

# Struct fields that sort updates from oldest to latest. Null dates sort as latest, and the id breaks ties.
UPDATE_SORT_KEY = "update_date IS NULL AS undated, update_date, status_update_id"


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each ``sale_id`` with its ``update_count`` and a ``latest`` struct of its latest update's date, id and ``code``.

    ``code`` is null unless ``status_change`` is a known status. This uses an aggregate rather than a window so that
    an order with a very long history is partially aggregated before the shuffle.
    """
    return (
        updates.withColumn("code", known_status("status_change"))
        .groupBy("sale_id")
        .agg(
            F.expr(f"max(struct({UPDATE_SORT_KEY}, code)) AS latest"),
            F.expr("count(*) AS update_count"),
        )
    )


def with_status(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Add ``status_code``, ``status_key`` and ``status_source`` to each order.

    Uses the latest update if its code is known (source ``history``). Otherwise falls back to the order's
    ``shipping_status`` if that is known (``order``), and then to 'Not sent' (``default``). Older updates are
    ignored, and a final status can be superseded.
    """
    status_source = (
        F.when(F.isnotnull("latest.code"), "history")
        .when(known_status("shipping_status").isNotNull(), "order")
        .otherwise("default")
    )
    return (
        orders.join(get_latest_updates(updates), "sale_id", "left")
        .withColumns(
            {
                "status_code": effective_status("latest.code", "shipping_status"),
                "status_source": status_source,
            }
        )
        .withColumn("status_key", status_key("status_code"))
        .drop("latest", "update_count")
    )
