"""Warehouse schema: six dimensions, a bridge table, an order line fact table and a daily fact table.

Length limits are audited but not enforced. Longer values, such as two maximum-length names concatenated, are stored
without truncation.
"""

from datetime import date

from tillhouse.functions.calendar import DATE_FROM_KEY_SQL
from tillhouse.functions.money import LINE_VALUE
from tillhouse.model.spec import (
    MEAN,
    MONEY,
    TOTAL,
    Field,
    Table,
    id_field,
    foreign_key,
    month_partition_field,
    run_date_field,
    text,
)

# Sentinel ``end_date`` for the current version of a record.
OPEN_END_DATE = date(9999, 12, 31)


def _surrogate_key_table(
    name: str, key: str, fields: tuple[Field, ...], **options
) -> Table:
    return Table(name, (id_field(key), *fields), key=key, surrogate=True, **options)


DIM_CATEGORY = _surrogate_key_table(
    "dim_category",
    "category_key",
    (text("category_name", 50), text("category_group", 50)),
    unique=("category_name",),
)

DIM_SUBCATEGORY = _surrogate_key_table(
    "dim_subcategory",
    "subcategory_key",
    (text("subcategory_name", 50), foreign_key(DIM_CATEGORY)),
    unique=("subcategory_name",),
)

DIM_PRODUCT = _surrogate_key_table(
    "dim_product",
    "product_key",
    (
        id_field("product_id"),
        text("product_name", 100),
        foreign_key(DIM_SUBCATEGORY),
        Field("price", MONEY),
        run_date_field("added_on"),
        Field("change_count", "bigint", default=0),
        run_date_field("last_updated"),
    ),
    unique=("product_id",),
)

# SCD Type 2: one row per customer version, valid from ``start_date`` (inclusive) to ``end_date`` (exclusive).
DIM_CUSTOMER = _surrogate_key_table(
    "dim_customer",
    "customer_key",
    (
        id_field("customer_id"),
        text("full_name", 100),
        text("email", 320),
        text("phone", 30, required=False),
        text("city", 50),
        text("state", 50),
        text("country", 50),
        run_date_field("start_date"),
        Field("end_date", "date", default=OPEN_END_DATE),
        Field("is_current", "boolean", default=True),
    ),
)

DIM_STATUS = Table(
    "dim_status",
    (
        id_field("status_key"),
        text("status_code", 30),
        text("status_group", 50),
        Field("is_final", "boolean", default=False),
    ),
    key="status_key",
    unique=("status_code",),
)

# ``date_key`` is the date encoded as a yyyymmdd integer.
DIM_TIME = Table(
    "dim_time",
    (
        id_field("date_key"),
        Field("full_date", "date", required=True),
        Field("year", "int"),
        Field("quarter", "int"),
        Field("month", "int"),
        text("month_name", 20, required=False),
        Field("day", "int"),
        Field("day_of_week", "int"),
        text("day_name", 20, required=False),
        Field("week_number", "int"),
        Field("is_weekend", "boolean"),
    ),
    key="date_key",
    unique=("full_date",),
)

_ORDER_LINE_KEYS = (
    id_field("sale_id"),
    foreign_key(DIM_PRODUCT),
    foreign_key(DIM_CUSTOMER),
)

LINE_MEASURES = (
    Field("amount", "int"),
    Field("price_per_piece", MONEY),
    Field("total_amount", TOTAL, formula=LINE_VALUE),
)

BRIDGE_ORDER_PRODUCT = _surrogate_key_table(
    "bridge_order_product",
    "bridge_key",
    (*_ORDER_LINE_KEYS, *LINE_MEASURES),
    unique=("sale_id", "product_key"),
    sorted_by=("sale_id",),
)

FACT_SALES = _surrogate_key_table(
    "fact_sales",
    "sales_key",
    (
        *_ORDER_LINE_KEYS,
        foreign_key(DIM_TIME),
        foreign_key(DIM_STATUS),
        *LINE_MEASURES,
        Field("is_paid", "boolean"),
        run_date_field("last_updated"),
    ),
    unique=("sale_id", "product_key"),
    partition=month_partition_field("order_month", DATE_FROM_KEY_SQL),
    sorted_by=("sale_id",),
)

FACT_DAILY_SALES = _surrogate_key_table(
    "fact_daily_sales",
    "daily_sales_key",
    (
        foreign_key(DIM_TIME),
        foreign_key(DIM_CATEGORY),
        Field("total_orders", "bigint", default=0),
        Field("total_items_sold", "bigint", default=0),
        Field("total_revenue", TOTAL, default=0),
        Field("average_order_value", MEAN, default=0),
        Field("unique_customers", "bigint", default=0),
        Field("paid_revenue", TOTAL, default=0),
        run_date_field("last_updated"),
    ),
    unique=("date_key", "category_key"),
)

# Dates with new order lines that have not yet been aggregated into the daily fact table.
STALE_DAYS = Table("stale_days", (id_field("date_key"), Field("order_month", "date")))

# Suppression list of erased customers, whose personal data must never be reloaded.
ERASED_CUSTOMERS = Table(
    "erased_customers",
    (id_field("customer_id"), run_date_field("erased_on")),
    key="customer_id",
)

DIMENSIONS = (
    DIM_CATEGORY,
    DIM_SUBCATEGORY,
    DIM_PRODUCT,
    DIM_STATUS,
    DIM_TIME,
    DIM_CUSTOMER,
)
WAREHOUSE_TABLES = (*DIMENSIONS, BRIDGE_ORDER_PRODUCT, FACT_SALES, FACT_DAILY_SALES)
