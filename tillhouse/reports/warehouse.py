"""Six warehouse reports. See :mod:`tillhouse.reports.summaries` for the measure definitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import DATE_FROM_KEY_SQL
from tillhouse.functions.money import percentage, quotient
from tillhouse.reports.summaries import (
    BY_CATEGORY,
    BY_CURRENT_CUSTOMER,
    BY_MONTH,
    BY_STATUS,
    top_products_sql,
    run_warehouse_sql,
)
from tillhouse.warehouse.stored import StarSchema


def sales_by_category(warehouse: StarSchema) -> DataFrame:
    """Return sales and paid revenue percentage per category, sorted by revenue descending."""
    return (
        run_warehouse_sql(warehouse, BY_CATEGORY)
        .select(
            "category_name",
            "category_group",
            "total_orders",
            "total_items_sold",
            "total_revenue",
            "paid_percentage",
            "unique_customers",
        )
        .orderBy(F.desc("total_revenue"), "category_name")
    )


def monthly_sales(warehouse: StarSchema) -> DataFrame:
    """Return orders, revenue and paid revenue per month, newest first."""
    return (
        run_warehouse_sql(warehouse, BY_MONTH)
        .orderBy(F.desc("year"), F.desc("month"))
        .select(
            "year",
            "month_name",
            "total_orders",
            "total_items_sold",
            "total_revenue",
            "avg_order_value",
            "paid_revenue",
        )
    )


def top_products(warehouse: StarSchema, limit: int = 10) -> DataFrame:
    """Return the top products by revenue."""
    top_df = run_warehouse_sql(warehouse, top_products_sql(limit))
    return top_df.select(
        "product_name",
        "category_name",
        "total_revenue",
        "total_items_sold",
        "number_of_orders",
    )


def status_statistics(warehouse: StarSchema) -> DataFrame:
    """Return orders, revenue and paid revenue percentage per resolved status, sorted by revenue descending."""
    return (
        run_warehouse_sql(warehouse, BY_STATUS)
        .select(
            "status_code",
            "status_group",
            "total_orders",
            "total_revenue",
            "avg_order_value",
            "paid_percentage",
        )
        .orderBy(F.desc("total_revenue"), "status_code")
    )


def top_customers(warehouse: StarSchema, limit: int = 15) -> DataFrame:
    """Return the top customers by spend. Accounts with the same name, city and country are grouped together.

    Each order belongs to one customer, so order counts are additive across accounts.
    """
    group_cols = ("full_name", "city", "country")
    return (
        run_warehouse_sql(warehouse, BY_CURRENT_CUSTOMER)
        .groupBy(*group_cols)
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.sum("total_revenue").alias("total_spent"),
            quotient("sum(total_revenue)", "sum(line_count)").alias("avg_order_value"),
            F.max(F.expr(DATE_FROM_KEY_SQL)).alias("last_purchase"),
        )
        .orderBy(F.desc("total_spent"), *group_cols)
        .limit(limit)
    )


def quarterly_paid(warehouse: StarSchema) -> DataFrame:
    """Return paid and total revenue per quarter, newest first."""
    return (
        run_warehouse_sql(warehouse, BY_MONTH)
        .groupBy("year", "quarter")
        .agg(
            F.sum("total_revenue").alias("total_revenue"),
            F.sum("paid_revenue").alias("paid_revenue"),
        )
        .withColumn("paid_percent", percentage("paid_revenue", "total_revenue"))
        .orderBy(F.desc("year"), F.desc("quarter"))
    )


def all_reports(warehouse: StarSchema) -> dict[str, DataFrame]:
    """Return all six reports keyed by name."""
    return {
        "olap_sales_by_category": sales_by_category(warehouse),
        "olap_monthly_sales": monthly_sales(warehouse),
        "olap_top_products": top_products(warehouse),
        "olap_status_statistics": status_statistics(warehouse),
        "olap_top_customers": top_customers(warehouse),
        "olap_quarterly_paid": quarterly_paid(warehouse),
    }
