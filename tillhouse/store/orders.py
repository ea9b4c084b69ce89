"""Order totals aggregated from order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import LINE_VALUE, coalesce_to_zero
from tillhouse.model.store import SALE, SALE_PRODUCTS
from tillhouse.sources.tables import Tables


def aggregate_lines_by_order(lines: DataFrame, *group_columns: str) -> DataFrame:
    """Compute ``line_count``, ``amount`` and ``total_amount`` per ``sale_id`` and ``group_columns``.

    ``group_columns`` must have low cardinality. Lines are pre-aggregated before the join to orders, so even a
    skewed order with a third of all lines sends only one row per task and group to the join.
    """
    return lines.groupBy("sale_id", *group_columns).agg(
        F.expr("count(*) AS line_count"),
        F.expr("sum(amount) AS amount"),
        F.expr(f"sum({LINE_VALUE}) AS total_amount"),
    )


def order_totals(source: Tables) -> DataFrame:
    """Return ``line_count``, ``items`` and ``order_value`` for each ``sale_id`` that has lines."""
    return aggregate_lines_by_order(source.read(SALE_PRODUCTS)).toDF(
        "sale_id", "line_count", "items", "order_value"
    )


def get_orders_with_lines(source: Tables) -> DataFrame:
    """Return the orders that have at least one line, with their totals."""
    return source.read(SALE).join(order_totals(source), "sale_id")


def with_totals(orders: DataFrame, source: Tables) -> DataFrame:
    """Add order totals to ``orders``, defaulting to 0 for orders without lines."""
    joined = orders.join(order_totals(source), "sale_id", "left")
    return joined.withColumns(coalesce_to_zero("line_count", "items", "order_value"))
