"""Standalone entry points that run each report and view on the export in ``data_dir``.

Warehouse queries use a :class:`LiveWarehouse`, so a single query does not require a warehouse load.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.store import STATUS_UPDATE
from tillhouse.reports import store, warehouse
from tillhouse.reports.views import publish_session_view
from tillhouse.sources.tables import ParquetFolder
from tillhouse.store.orders import get_orders_with_lines
from tillhouse.warehouse.queries import create_live_warehouse


def oltp_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, items, revenue and average order value per category from the OLTP tables."""
    return store.sales_by_category(ParquetFolder(spark, data_dir))


def oltp_orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, customers, revenue and paid percentage by the order's ``shipping_status``."""
    return store.orders_by_status(get_orders_with_lines(ParquetFolder(spark, data_dir)))


def oltp_sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, items and revenue per day of the week."""
    return store.sales_by_weekday(get_orders_with_lines(ParquetFolder(spark, data_dir)))


def oltp_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue from the OLTP tables."""
    return store.top_products(ParquetFolder(spark, data_dir))


def oltp_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, items and revenue per month from the OLTP tables."""
    return store.monthly_sales(get_orders_with_lines(ParquetFolder(spark, data_dir)))


def olap_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and paid revenue percentage per category from the daily fact table."""
    return warehouse.sales_by_category(create_live_warehouse(spark, data_dir))


def olap_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue and paid revenue per month from the daily fact table."""
    return warehouse.monthly_sales(create_live_warehouse(spark, data_dir))


def olap_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse's top 10 products by revenue and register the ``agg_top_products`` temp view."""
    star_schema = create_live_warehouse(spark, data_dir)
    publish_session_view(star_schema, "agg_top_products")
    return warehouse.top_products(star_schema)


def olap_status_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue and paid revenue percentage per resolved status."""
    return warehouse.status_statistics(create_live_warehouse(spark, data_dir))


def olap_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 customers by spend, grouped by name and location, with their last purchase date."""
    return warehouse.top_customers(
        create_live_warehouse(spark, data_dir, STATUS_UPDATE)
    )


def olap_quarterly_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid and total revenue per quarter."""
    return warehouse.quarterly_paid(create_live_warehouse(spark, data_dir))


def agg_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the temp view of sales and paid revenue per category."""
    return publish_session_view(
        create_live_warehouse(spark, data_dir), "agg_sales_by_category"
    )


def agg_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the temp view of orders, revenue and customers per month."""
    return publish_session_view(
        create_live_warehouse(spark, data_dir), "agg_sales_by_month"
    )


def agg_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the temp view of the top 10 products by revenue."""
    return publish_session_view(
        create_live_warehouse(spark, data_dir), "agg_top_products"
    )


def agg_status_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the temp view of orders and revenue per resolved status."""
    return publish_session_view(
        create_live_warehouse(spark, data_dir), "agg_status_statistics"
    )


def agg_customer_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the temp view of the top 20 customer accounts by spend."""
    return publish_session_view(
        create_live_warehouse(spark, data_dir, STATUS_UPDATE), "agg_customer_statistics"
    )


def agg_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the single-row temp view of store-wide KPIs."""
    return publish_session_view(
        create_live_warehouse(spark, data_dir, STATUS_UPDATE), "agg_dashboard"
    )
