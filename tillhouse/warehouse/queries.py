"""Standalone queries that each load one warehouse table from the export in ``folder`` and return it.

Queries load into a temporary warehouse. For incrementally maintained tables, earlier runs are replayed from the
export's extracts and arrival dates. Queries given a ``location`` use the warehouse there instead, and insert
only missing rows when rerun.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import CALENDAR, PREVIOUS_RUN_DATE, RUN_DATE
from tillhouse.model import warehouse as model
from tillhouse.model.spec import Table
from tillhouse.model.store import (
    ADDRESS,
    CUSTOMER,
    CUSTOMER_EXTRACTS,
    PRODUCT,
    PRODUCT_EXTRACTS,
    SALE,
    STATUS_UPDATE,
)
from tillhouse.sources.sink import WorkTables
from tillhouse.sources.tables import ParquetFolder, Tables, without
from tillhouse.store.snapshots import (
    filter_by_arrival_date,
    list_extract_dates,
    with_extracts_for_date,
    with_deleted_rows,
)
from tillhouse.store.status import with_status
from tillhouse.warehouse import dimensions, facts
from tillhouse.warehouse.build import load_dimensions
from tillhouse.warehouse.customers import (
    backfill_customers,
    erase_customers,
    load_customers,
)
from tillhouse.warehouse.live import LiveWarehouse
from tillhouse.warehouse.stored import Warehouse

log = logging.getLogger(__name__)

DAILY_MEASURES = (
    "total_orders",
    "total_items_sold",
    "total_revenue",
    "average_order_value",
    "unique_customers",
    "paid_revenue",
)


def create_live_warehouse(
    spark: SparkSession, folder: str, *excluded_tables: Table
) -> LiveWarehouse:
    """Create a live warehouse over the export. ``excluded_tables`` do not affect the result and may be absent."""
    return LiveWarehouse(
        without(ParquetFolder(spark, folder), *excluded_tables), RUN_DATE, CALENDAR
    )


def open_export_excluding(
    spark: SparkSession, folder: str, location: str | None, *excluded_tables: Table
) -> Tables:
    """Open the export, excluding tables that the result does not depend on.

    If ``location`` is set, only tables absent from the export are excluded, as a persistent warehouse has other readers.
    """
    export = ParquetFolder(spark, folder)
    return without(
        export,
        *(table for table in excluded_tables if not (location and export.exists(table)))
    )


def create_warehouse_with_dimensions(
    source: Tables, location: str | None = None
) -> Warehouse:
    """Open the warehouse at ``location``, or create a temporary one, and load its six dimensions from ``source``."""
    warehouse = (
        Warehouse(source.spark, location)
        if location
        else Warehouse.scratch(source.spark)
    )
    load_dimensions(source, warehouse, RUN_DATE, CALENDAR)
    return warehouse


def with_dimension_attributes(
    df: DataFrame, warehouse: Tables, *dimension_tables: Table
) -> DataFrame:
    """Join ``df`` to each dimension on its surrogate key. Existing columns take precedence on name collisions."""
    for dimension in dimension_tables:
        existing_columns = set(df.columns) - {dimension.key}
        df = df.join(warehouse.read(dimension).drop(*existing_columns), dimension.key)
    return df


def denormalise_line_fact(warehouse: Tables) -> DataFrame:
    """Return the stored line fact with its dimension keys replaced by business keys."""
    dimension_tables = (
        model.DIM_TIME,
        model.DIM_STATUS,
        model.DIM_PRODUCT,
        model.DIM_CUSTOMER,
    )
    return with_dimension_attributes(
        warehouse.read(model.FACT_SALES), warehouse, *dimension_tables
    ).select(
        "sales_key",
        "sale_id",
        "product_id",
        "customer_id",
        "full_date",
        "status_code",
        "amount",
        "price_per_piece",
        "total_amount",
        "is_paid",
        "last_updated",
    )


def denormalise_daily_fact(warehouse: Tables) -> DataFrame:
    """Return the stored daily fact with its dimension keys replaced by business keys."""
    daily_sales = with_dimension_attributes(
        warehouse.read(model.FACT_DAILY_SALES),
        warehouse,
        model.DIM_TIME,
        model.DIM_CATEGORY,
    )
    return daily_sales.select(
        "daily_sales_key", "full_date", "category_name", *DAILY_MEASURES, "last_updated"
    )


def dim_category(spark: SparkSession, folder: str) -> DataFrame:
    """Load the category dimension twice and return it, including each category's keyword-derived group."""
    source = ParquetFolder(spark, folder)
    warehouse = Warehouse.scratch(spark)
    for _ in range(2):
        dimensions.load_categories(source, warehouse)
    return warehouse.read(model.DIM_CATEGORY)


def dim_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    """Load the subcategory dimension twice and return it with each row's parent category."""
    source = ParquetFolder(spark, folder)
    warehouse = Warehouse.scratch(spark)
    for _ in range(2):
        dimensions.load_categories(source, warehouse)
        dimensions.load_subcategories(source, warehouse)
    subcategories = with_dimension_attributes(
        warehouse.read(model.DIM_SUBCATEGORY), warehouse, model.DIM_CATEGORY
    )
    return subcategories.select(
        "subcategory_key", "subcategory_name", "category_key", "category_name"
    )


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the insert-only product dimension after loading each extract and then the current products."""
    source, warehouse = _create_warehouse_with_subcategories(spark, folder)
    for extract_date in list_extract_dates(source.read(PRODUCT_EXTRACTS)):
        dimensions.load_products(
            with_extracts_for_date(source, extract_date, PRODUCT),
            warehouse,
            extract_date,
        )
    dimensions.load_products(source, warehouse, RUN_DATE)
    products = with_dimension_attributes(
        warehouse.read(model.DIM_PRODUCT),
        warehouse,
        model.DIM_SUBCATEGORY,
        model.DIM_CATEGORY,
    )
    return products.select(
        "product_key",
        "product_id",
        "product_name",
        "price",
        "subcategory_name",
        "category_name",
        "added_on",
    )


def dim_product_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product dimension after upserting each extract, repeating the last one to simulate a retry."""
    source, warehouse = _create_warehouse_with_subcategories(spark, folder)
    extract_dates = list_extract_dates(source.read(PRODUCT_EXTRACTS))
    for extract_date in extract_dates + extract_dates[-1:]:
        dimensions.upsert_products(
            with_extracts_for_date(source, extract_date, PRODUCT),
            warehouse,
            extract_date,
        )
    return with_dimension_attributes(
        warehouse.read(model.DIM_PRODUCT), warehouse, model.DIM_SUBCATEGORY
    ).select(
        "product_key",
        "product_id",
        "product_name",
        "price",
        "subcategory_name",
        "added_on",
        "change_count",
        "last_updated",
    )


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time dimension: the default calendar (run 1), extended to cover all order dates (run 2)."""
    source = ParquetFolder(spark, folder)
    warehouse = Warehouse.scratch(spark)
    dimensions.load_calendar(warehouse, CALENDAR)
    first_run = warehouse.read(model.DIM_TIME).selectExpr(
        "date_key", "1 AS added_in_run"
    )
    dimensions.extend_calendar_to_orders(source, warehouse)
    return (
        warehouse.read(model.DIM_TIME)
        .join(first_run, "date_key", "left")
        .fillna({"added_in_run": 2})
    )


def dim_customer_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 customer history after merging the extracts in date order and retrying the last one."""
    source = ParquetFolder(spark, folder)
    warehouse = Warehouse.scratch(spark)
    extract_dates = list_extract_dates(source.read(CUSTOMER_EXTRACTS))
    for extract_date in extract_dates + extract_dates[-1:]:
        changes = load_customers(
            with_extracts_for_date(source, extract_date, CUSTOMER),
            warehouse,
            extract_date,
        )
        log.info(
            "extract of %s: %d customers added, %d changed",
            extract_date,
            changes.added,
            changes.changed,
        )
    return warehouse.read(model.DIM_CUSTOMER)


def dim_customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer history backfilled from all extracts, with PII erased for accounts deleted at the source."""
    source = ParquetFolder(spark, folder)
    warehouse = Warehouse.scratch(spark)
    backfill_customers(source, warehouse)
    deleted_customers = warehouse.read(model.DIM_CUSTOMER).join(
        source.read(CUSTOMER), "customer_id", "left_anti"
    )
    for obsolete_path in erase_customers(deleted_customers, warehouse, RUN_DATE):
        log.info(
            "%s is no longer read, and holds erased details until it is deleted",
            obsolete_path,
        )
    return warehouse.read(model.DIM_CUSTOMER)


def dim_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five rows of the status dimension with the order count for each status."""
    source = ParquetFolder(spark, folder)
    warehouse = Warehouse.scratch(spark)
    dimensions.load_statuses(warehouse)
    orders = with_status(source.read(SALE), source.read(STATUS_UPDATE))
    counts = orders.groupBy("status_key").agg(F.count("*").alias("order_count"))
    return (
        warehouse.read(model.DIM_STATUS)
        .join(counts, "status_key", "left")
        .fillna({"order_count": 0})
    )


def resolve_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's status dimension attributes and whether the status came from its history or the order."""
    source = ParquetFolder(spark, folder)
    warehouse = Warehouse.scratch(spark)
    dimensions.load_statuses(warehouse)
    orders = with_dimension_attributes(
        with_status(source.read(SALE), source.read(STATUS_UPDATE)),
        warehouse,
        model.DIM_STATUS,
    )
    return orders.select("sale_id", *model.DIM_STATUS.columns, "status_source")


def bridge_order_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bridge after an initial load as of the previous run date and an incremental load of the rest."""
    source = without(ParquetFolder(spark, folder), ADDRESS, STATUS_UPDATE)
    warehouse = create_warehouse_with_dimensions(source)
    facts.load_bridge(filter_by_arrival_date(source, PREVIOUS_RUN_DATE), warehouse)
    facts.load_bridge(source, warehouse)
    bridge = with_dimension_attributes(
        warehouse.read(model.BRIDGE_ORDER_PRODUCT),
        warehouse,
        model.DIM_PRODUCT,
        model.DIM_CUSTOMER,
    )
    return bridge.select(
        "bridge_key",
        "sale_id",
        "product_id",
        "customer_id",
        "amount",
        "price_per_piece",
        "total_amount",
    )


def fact_sales(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load the line fact and return it joined to the product, customer, time and status dimensions."""
    source = open_export_excluding(spark, folder, location, ADDRESS)
    warehouse = create_warehouse_with_dimensions(source, location)
    facts.load_line_fact(source, warehouse, RUN_DATE)
    return denormalise_line_fact(warehouse)


def fact_sales_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact rows recovered by restoring deleted customers and products from their last extract."""
    source = without(ParquetFolder(spark, folder), ADDRESS)
    warehouse = create_warehouse_with_dimensions(source)
    facts.load_line_fact(source, warehouse, RUN_DATE)
    max_key_before_recovery = warehouse.highest_key(model.FACT_SALES)
    restored_source = with_deleted_rows(source, CUSTOMER, PRODUCT)
    load_dimensions(restored_source, warehouse, RUN_DATE, CALENDAR)
    facts.load_line_fact(restored_source, warehouse, RUN_DATE)
    return (
        denormalise_line_fact(warehouse)
        .filter(F.col("sales_key") > max_key_before_recovery)
        .drop("sales_key", "last_updated")
    )


def fact_status_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge current orders and statuses into the previous run's line fact and return each row's merge action."""
    source = without(ParquetFolder(spark, folder), ADDRESS)
    warehouse = create_warehouse_with_dimensions(source)
    facts.load_line_fact(
        filter_by_arrival_date(source, PREVIOUS_RUN_DATE), warehouse, PREVIOUS_RUN_DATE
    )
    before_merge = with_dimension_attributes(
        warehouse.read(model.FACT_SALES), warehouse, model.DIM_STATUS
    )
    facts.merge_statuses(source, warehouse, RUN_DATE)
    facts.load_line_fact(source, warehouse, RUN_DATE)
    merge_action = (
        F.when(F.isnull("previous_status"), "inserted")
        .when(F.expr("previous_status != status_code"), "updated")
        .otherwise("unchanged")
    )
    return (
        with_dimension_attributes(
            warehouse.read(model.FACT_SALES),
            warehouse,
            model.DIM_STATUS,
            model.DIM_PRODUCT,
        )
        .join(
            before_merge.selectExpr("sales_key", "status_code AS previous_status"),
            "sales_key",
            "left",
        )
        .withColumn("merge_action", merge_action)
        .select(
            "sales_key",
            "sale_id",
            "product_id",
            "status_code",
            "previous_status",
            "merge_action",
            "last_updated",
        )
    )


def fact_daily_sales(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load and return the daily fact, aggregated by day and category from the stored line fact."""
    source = open_export_excluding(spark, folder, location, ADDRESS, STATUS_UPDATE)
    warehouse = create_warehouse_with_dimensions(source, location)
    facts.load_line_fact(source, warehouse, RUN_DATE)
    facts.refresh_daily_fact(warehouse)
    return denormalise_daily_fact(warehouse)


def fact_daily_sales_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the daily fact with late-arriving orders and return each row labelled as kept, revised or added."""
    source = without(ParquetFolder(spark, folder), ADDRESS, STATUS_UPDATE)
    warehouse = create_warehouse_with_dimensions(source)
    facts.load_line_fact(
        filter_by_arrival_date(source, PREVIOUS_RUN_DATE), warehouse, PREVIOUS_RUN_DATE
    )
    facts.refresh_daily_fact(warehouse)
    before_refresh = warehouse.read(model.FACT_DAILY_SALES).selectExpr(
        "daily_sales_key", "last_updated AS first_stored"
    )
    facts.load_line_fact(source, warehouse, RUN_DATE)
    facts.refresh_daily_fact(warehouse)
    row_state = (
        F.when(F.isnull("first_stored"), "added")
        .when(F.expr("first_stored = last_updated"), "kept")
        .otherwise("revised")
    )
    return (
        denormalise_daily_fact(warehouse)
        .join(before_refresh, "daily_sales_key", "left")
        .withColumn("row_state", row_state)
        .drop("first_stored", "last_updated")
    )


def _create_warehouse_with_subcategories(
    spark: SparkSession, folder: str
) -> tuple[Tables, Warehouse]:
    source = ParquetFolder(spark, folder)
    warehouse = Warehouse.scratch(spark)
    dimensions.load_categories(source, warehouse)
    dimensions.load_subcategories(source, warehouse)
    return source, warehouse
