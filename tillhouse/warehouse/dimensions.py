"""The category, subcategory, product, status and calendar dimensions.

Categories and subcategories are matched by exact name, products by id. Every load is idempotent: it inserts
only missing rows, and a surrogate key never changes once it is stored.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import (
    Period,
    date_key,
    day_name,
    day_number,
    month_name,
)
from tillhouse.functions.categories import category_group
from tillhouse.functions.statuses import STATUSES
from tillhouse.model.store import CATEGORY, PRODUCT, SALE, SUBCATEGORY
from tillhouse.model.warehouse import (
    DIM_CATEGORY,
    DIM_PRODUCT,
    DIM_STATUS,
    DIM_SUBCATEGORY,
    DIM_TIME,
)
from tillhouse.operators.conform import conform
from tillhouse.operators.merge import upsert
from tillhouse.session import materialise
from tillhouse.sources.tables import Tables
from tillhouse.warehouse.stored import Warehouse


def build_category_rows(source: Tables) -> DataFrame:
    names = source.read(CATEGORY).select("category_name").distinct()
    return names.withColumn("category_group", category_group("category_name"))


def build_subcategory_rows(source: Tables, warehouse: Tables) -> DataFrame:
    """Return one row per subcategory name whose category exists in the warehouse."""
    return (
        source.read(SUBCATEGORY)
        .join(source.read(CATEGORY), "category_id")
        .join(warehouse.read(DIM_CATEGORY), "category_name")
        .groupBy("subcategory_name")
        .agg(F.expr("min_by(category_key, subcategory_id) AS category_key"))
    )


def build_product_rows(source: Tables, warehouse: Tables) -> DataFrame:
    """Return one row per product whose subcategory exists in the warehouse."""
    return (
        source.read(PRODUCT)
        .join(source.read(SUBCATEGORY), "subcategory_id")
        .join(warehouse.read(DIM_SUBCATEGORY), "subcategory_name")
        .select("product_id", "product_name", "subcategory_key", "price")
    )


def build_status_rows(spark: SparkSession) -> DataFrame:
    rows = (
        f"({key}L, '{code}', '{group}', {is_final})"
        for key, (code, group, is_final) in enumerate(STATUSES, 1)
    )
    return spark.sql(f"VALUES {', '.join(rows)}").toDF(*DIM_STATUS.columns)


def build_calendar_rows(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row per day. Weeks are ISO weeks, so the first days of a year can fall in week 52 or 53."""
    date_column = "full_date"
    return period.days(spark).withColumns(
        {
            "date_key": date_key(date_column),
            "year": F.year(date_column),
            "quarter": F.quarter(date_column),
            "month": F.month(date_column),
            "month_name": month_name(date_column),
            "day": F.dayofmonth(date_column),
            "day_of_week": day_number(date_column),
            "day_name": day_name(date_column),
            "week_number": F.weekofyear(date_column),
            "is_weekend": F.weekday(date_column) >= 5,
        }
    )


def load_categories(source: Tables, warehouse: Warehouse) -> None:
    warehouse.add_missing(DIM_CATEGORY, build_category_rows(source))


def load_subcategories(source: Tables, warehouse: Warehouse) -> None:
    warehouse.add_missing(DIM_SUBCATEGORY, build_subcategory_rows(source, warehouse))


def load_products(source: Tables, warehouse: Warehouse, run_date: date) -> None:
    """Insert new products. Changes to existing products are ignored; use :func:`upsert_products` to apply them."""
    warehouse.add_missing(DIM_PRODUCT, build_product_rows(source, warehouse), run_date)


def load_product_hierarchy(
    source: Tables, warehouse: Warehouse, run_date: date
) -> None:
    load_categories(source, warehouse)
    load_subcategories(source, warehouse)
    load_products(source, warehouse, run_date)


def upsert_products(source: Tables, warehouse: Warehouse, run_date: date) -> None:
    """Insert new products and update those whose name, price or subcategory changed, preserving surrogate keys.

    Products deleted from the source are retained. If products move between categories, call
    :func:`~tillhouse.warehouse.facts.rebuild_daily_fact` afterwards.
    """
    existing = warehouse.read(DIM_PRODUCT)
    tracked = F.struct("product_name", "price", "subcategory_key")
    lookup = existing.select(
        "product_id",
        "product_key",
        "added_on",
        "change_count",
        tracked.alias("_tracked"),
    )
    changes = materialise(
        build_product_rows(source, warehouse)
        .join(lookup, "product_id", "left")
        .filter(~tracked.eqNullSafe(F.col("_tracked")))
        .withColumns(
            {
                "added_on": F.coalesce("added_on", F.lit(run_date)),
                "change_count": F.expr("coalesce(change_count + 1, 0)"),
            }
        )
    )
    if not changes.isEmpty():
        warehouse.replace(
            DIM_PRODUCT,
            upsert(existing, conform(changes, DIM_PRODUCT, run_date), ["product_id"]),
        )


def load_statuses(warehouse: Warehouse) -> None:
    warehouse.add_missing(DIM_STATUS, build_status_rows(warehouse.spark))


def load_calendar(warehouse: Warehouse, period: Period) -> None:
    warehouse.add_missing(DIM_TIME, build_calendar_rows(warehouse.spark, period))


def extend_calendar_to_orders(source: Tables, warehouse: Warehouse) -> None:
    """Extend the calendar to cover the full order date range, so no dated order is dropped from the fact table."""
    min_date, max_date = (
        source.read(SALE).agg(F.min("ordered_at"), F.max("ordered_at")).first()
    )
    if min_date is not None:
        load_calendar(warehouse, Period(min_date, max_date))
