"""Standalone entry points that run each analytics query on the Parquet export in ``export_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    customers,
    matching,
    orders,
    products,
    quality,
    reconciliation,
    sales,
    sketches,
)
from tillhouse.defaults import CALENDAR, RUN_DATE, TRADING_DAYS
from tillhouse.model.store import ADDRESS, SALE_PRODUCTS, STATUS_UPDATE
from tillhouse.plans.queries import snapshots_by_run_date
from tillhouse.sources.sink import WorkTables
from tillhouse.sources.tables import ParquetFolder, without
from tillhouse.warehouse.build import load_dimensions
from tillhouse.warehouse.facts import load_line_fact
from tillhouse.warehouse.queries import create_live_warehouse
from tillhouse.warehouse.stored import Warehouse


def sales_rollup(spark: SparkSession, export_dir: str) -> DataFrame:
    """Aggregate sales at every level of the product and calendar hierarchies, with exact distinct counts."""
    return sales.sales_rollup(create_live_warehouse(spark, export_dir))


def category_monthly_growth(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return monthly revenue per category with year-to-date totals and month-over-month and year-over-year growth."""
    return sales.category_monthly_growth(create_live_warehouse(spark, export_dir))


def sales_by_region_at_order_time(spark: SparkSession, export_dir: str) -> DataFrame:
    """Aggregate revenue by the customer's home region as of the order date."""
    return sales.sales_by_region_at_order_time(ParquetFolder(spark, export_dir))


def revenue_price_volume_split(spark: SparkSession, export_dir: str) -> DataFrame:
    """Decompose each category's revenue change between the first two years into price, volume and assortment."""
    return sales.price_volume_decomposition(
        create_live_warehouse(spark, export_dir), CALENDAR.first.year
    )


def top_products_per_category(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the ten best-selling products per category and quarter."""
    return products.top_products_per_category(create_live_warehouse(spark, export_dir))


def product_abc_classes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes."""
    return products.abc_classes(create_live_warehouse(spark, export_dir))


def price_realisation(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compare each product's selling prices with its catalogue price as of the order date."""
    return products.price_realisation(ParquetFolder(spark, export_dir))


def product_price_history(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the validity period of each catalogue price and the size of each price change."""
    return products.price_history(ParquetFolder(spark, export_dir))


def product_return_rates(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compare each product's item return rate with that of its category."""
    return products.return_rates(ParquetFolder(spark, export_dir))


def product_stock_cover(spark: SparkSession, export_dir: str) -> DataFrame:
    """Calculate each product's days of stock cover at its recent sales rate."""
    return products.stock_cover(ParquetFolder(spark, export_dir), RUN_DATE)


def products_bought_together(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with confidence and lift."""
    return baskets.products_bought_together(
        ParquetFolder(spark, export_dir).read(SALE_PRODUCTS)
    )


def frequent_product_sets(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return frequent itemsets of any size that occur in at least thirty orders."""
    return baskets.frequent_product_sets(
        ParquetFolder(spark, export_dir).read(SALE_PRODUCTS)
    )


def product_copurchase_rank(spark: SparkSession, export_dir: str) -> DataFrame:
    """Calculate each product's centrality in the co-purchase graph."""
    return baskets.copurchase_rank(ParquetFolder(spark, export_dir).read(SALE_PRODUCTS))


def customer_extract_changes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the customers added, changed and removed in each extract."""
    return customers.diff_extracts(ParquetFolder(spark, export_dir))


def customer_spend_across_versions(spark: SparkSession, export_dir: str) -> DataFrame:
    """Run two warehouse loads, then compare each customer's total spend with that of their current SCD version."""
    warehouse = Warehouse.scratch(spark)
    for run_date, source in snapshots_by_run_date(
        ParquetFolder(spark, export_dir)
    ).items():
        load_dimensions(source, warehouse, run_date, CALENDAR)
        load_line_fact(source, warehouse, run_date)
    return customers.spend_across_versions(warehouse)


def customer_cohort_retention(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count the customers who order again in each month after their first order."""
    return customers.cohort_retention(ParquetFolder(spark, export_dir), CALENDAR)


def customer_lifecycle(spark: SparkSession, export_dir: str) -> DataFrame:
    """Report new, retained, returning and lapsed customers per month."""
    return customers.lifecycle(ParquetFolder(spark, export_dir), RUN_DATE)


def customer_rfm_scores(spark: SparkSession, export_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    rfm_metrics = customers.recency_frequency_spend(
        ParquetFolder(spark, export_dir), TRADING_DAYS, RUN_DATE
    )
    return customers.rfm_scores(rfm_metrics)


def duplicate_addresses(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find duplicate addresses and map each to its canonical ID."""
    return matching.duplicate_addresses(ParquetFolder(spark, export_dir))


def customer_households(spark: SparkSession, export_dir: str) -> DataFrame:
    """Group accounts that are transitively linked by shared addresses into households."""
    return matching.assign_households(ParquetFolder(spark, export_dir))


def customer_identity_matching(spark: SparkSession, export_dir: str) -> DataFrame:
    """Group accounts that belong to the same person and report the match evidence."""
    return matching.resolve_identities(ParquetFolder(spark, export_dir))


def order_fulfilment_snapshot(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each order's milestones and its shipping and delivery times."""
    return orders.fulfilment_snapshot(ParquetFolder(spark, export_dir))


def status_transitions(spark: SparkSession, export_dir: str) -> DataFrame:
    """Report the frequency and duration of order status transitions, including those from final statuses."""
    return orders.status_transitions(ParquetFolder(spark, export_dir))


def status_disagreement(spark: SparkSession, export_dir: str) -> DataFrame:
    """Explain mismatches between the store and warehouse status reports."""
    return orders.status_disagreement(ParquetFolder(spark, export_dir))


def open_order_backlog(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the count and value of open orders at the end of each trading day."""
    return orders.open_order_backlog(ParquetFolder(spark, export_dir), TRADING_DAYS)


def unpaid_order_ageing(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each customer's outstanding balance by order age."""
    return orders.unpaid_order_ageing(ParquetFolder(spark, export_dir), RUN_DATE)


def unloaded_order_lines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the order lines excluded from a warehouse load, with the reason for each."""
    return reconciliation.unloaded_order_lines(
        ParquetFolder(spark, export_dir), CALENDAR
    )


def revenue_restatement(spark: SparkSession, export_dir: str) -> DataFrame:
    """Report how much of each month's revenue arrived after month-end close."""
    return reconciliation.revenue_restatement(
        ParquetFolder(spark, export_dir), RUN_DATE
    )


def order_date_corrections(spark: SparkSession, export_dir: str) -> DataFrame:
    """Suggest a date for each order with a missing date or mistyped year."""
    return quality.order_date_corrections(ParquetFolder(spark, export_dir))


def status_code_suggestions(spark: SparkSession, export_dir: str) -> DataFrame:
    """List unknown status values and suggest a valid code for likely misspellings."""
    return quality.status_code_suggestions(ParquetFolder(spark, export_dir))


def duplicate_orders(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find duplicate orders and map each to its original."""
    return quality.duplicate_orders(ParquetFolder(spark, export_dir))


def daily_sales_anomalies(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find days on which a category's orders are outliers relative to the preceding weeks."""
    return quality.daily_sales_anomalies(
        create_live_warehouse(spark, export_dir), TRADING_DAYS
    )


def approx_unique_customers(spark: SparkSession, export_dir: str) -> DataFrame:
    """Estimate distinct customers per month and category from stored daily HyperLogLog sketches."""
    daily_sketches = sketches.daily_customer_sketches(
        create_live_warehouse(spark, export_dir)
    )
    return sketches.unique_customers(
        WorkTables(spark).replace(sketches.DAILY_CUSTOMER_SKETCHES, daily_sketches)
    )


def approx_category_overlap(spark: SparkSession, export_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of categories."""
    return sketches.category_overlap(create_live_warehouse(spark, export_dir))


def approx_order_value_quantiles(spark: SparkSession, export_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month."""
    return sketches.order_value_quantiles(ParquetFolder(spark, export_dir))
