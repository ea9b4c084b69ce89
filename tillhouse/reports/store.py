"""Five reports computed directly from the store's OLTP tables.

Every line with a matching order is included, regardless of date, status or sign. Orders without lines are excluded.
Functions that take ``orders_df`` expect the output of :func:`~tillhouse.store.orders.get_orders_with_lines`.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import day_name, day_number, month_name, month_start
from tillhouse.functions.money import LINE_VALUE, percentage, quotient, total
from tillhouse.model.store import PRODUCT, SALE, SALE_PRODUCTS
from tillhouse.session import materialise, run_concurrently
from tillhouse.sources.tables import Tables
from tillhouse.store.catalogue import with_category
from tillhouse.store.orders import get_orders_with_lines, aggregate_lines_by_order


def sales_by_category(source: Tables) -> DataFrame:
    """Return orders, items, revenue and average order value per category, sorted by revenue descending."""
    lines_df = source.read(SALE_PRODUCTS).join(source.read(PRODUCT), "product_id")
    return (
        aggregate_lines_by_order(with_category(lines_df, source), "category_name")
        .join(source.read(SALE), "sale_id")
        .groupBy("category_name")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("amount").alias("items_sold"),
            total("total_amount").alias("total_revenue"),
        )
        .withColumn("avg_order_value", quotient("total_revenue", "order_count"))
        .orderBy(F.desc("total_revenue"), "category_name")
    )


def orders_by_status(orders_df: DataFrame) -> DataFrame:
    """Aggregate orders by ``shipping_status``, ignoring status history. Paid percentage is based on order count."""
    return (
        orders_df.groupBy("shipping_status")
        .agg(
            F.count("*").alias("order_count"),
            F.countDistinct("customer_id").alias("unique_customers"),
            F.sum("items").alias("total_items"),
            F.sum("order_value").alias("total_revenue"),
            quotient("sum(order_value)", "count(*)").alias("avg_order_value"),
            F.count_if("is_paid").alias("paid_orders"),
        )
        .withColumn("paid_percentage", percentage("paid_orders", "order_count"))
        .orderBy(F.desc("total_revenue"), "shipping_status")
    )


def sales_by_weekday(orders_df: DataFrame) -> DataFrame:
    """Return totals per day of the week, starting with Sunday. Orders with a null date form the last row."""
    return (
        orders_df.groupBy(day_number("ordered_at").alias("day_number"))
        .agg(
            F.min("ordered_at").alias("any_day"),
            F.count("*").alias("order_count"),
            F.sum("items").alias("items_sold"),
            F.sum("order_value").alias("total_revenue"),
        )
        .select(
            day_name("any_day").alias("day_of_week"),
            "day_number",
            "order_count",
            "items_sold",
            "total_revenue",
        )
        .orderBy(F.asc_nulls_last("day_number"))
    )


def top_products(source: Tables, limit: int = 10) -> DataFrame:
    """Return the top products by revenue. Products with the same name within a subcategory are grouped together.

    Revenue is additive, so it is cheap to rank by. Distinct order counts are non-additive, so they are computed
    only for the top products.
    """
    group_cols = ["product_name", "category_name", "subcategory_name"]
    sort_cols = [F.desc("total_revenue"), *group_cols]
    lines_df = source.read(SALE_PRODUCTS).join(
        source.read(SALE), "sale_id", "left_semi"
    )
    catalogue_df = with_category(source.read(PRODUCT), source).select(
        "product_id", *group_cols
    )
    top_products_df = (
        lines_df.groupBy("product_id")
        .agg(total(LINE_VALUE).alias("revenue"))
        .join(catalogue_df, "product_id")
        .groupBy(*group_cols)
        .agg(F.sum("revenue").alias("total_revenue"))
        .orderBy(*sort_cols)
        .limit(limit)
    )
    return (
        source.read(SALE_PRODUCTS)
        .join(
            materialise(catalogue_df.join(top_products_df, group_cols, "left_semi")),
            "product_id",
        )
        .join(source.read(SALE), "sale_id")
        .groupBy(*group_cols)
        .agg(
            F.sum("amount").alias("total_items_sold"),
            total(LINE_VALUE).alias("total_revenue"),
            F.countDistinct("sale_id").alias("number_of_orders"),
        )
        .orderBy(*sort_cols)
    )


def monthly_sales(orders_df: DataFrame) -> DataFrame:
    """Return totals per calendar month, newest first. Orders with a null date form the first row."""
    return (
        orders_df.groupBy(month_start("ordered_at").alias("order_month"))
        .agg(
            F.count("*").alias("total_orders"),
            F.sum("items").alias("total_items_sold"),
            F.sum("order_value").alias("total_revenue"),
        )
        .orderBy(F.desc_nulls_first("order_month"))
        .select(
            F.year("order_month").alias("year"),
            F.month("order_month").alias("month"),
            month_name("order_month").alias("month_name"),
            "total_orders",
            "total_items_sold",
            "total_revenue",
        )
    )


def all_reports(source: Tables) -> dict[str, DataFrame]:
    """Return all five reports keyed by name. The three order-level reports share one scan of the order lines."""
    order_totals_df = get_orders_with_lines(source).drop(
        "sale_id", "address_id", "loaded_on"
    )
    orders_df, top_products_df = run_concurrently(
        source.spark,
        [partial(materialise, order_totals_df), partial(top_products, source)],
    )
    return {
        "oltp_sales_by_category": sales_by_category(source),
        "oltp_orders_by_status": orders_by_status(orders_df),
        "oltp_sales_by_weekday": sales_by_weekday(orders_df),
        "oltp_top_products": top_products_df,
        "oltp_monthly_sales": monthly_sales(orders_df),
    }
