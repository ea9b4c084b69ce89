"""Schemas for the shop's normalised order database, periodic extracts and CSV deliveries."""

from tillhouse.functions.statuses import DEFAULT_STATUS
from tillhouse.model.spec import (
    MONEY,
    RuntimeDefault,
    Field,
    Table,
    id_field,
    foreign_key,
    run_date_field,
    text,
)

CATEGORY = Table(
    "store_category",
    (
        id_field("category_id"),
        text("category_name", 50),
        text("logo", 50, required=False),
    ),
    key="category_id",
    unique=("category_name",),
)

SUBCATEGORY = Table(
    "store_subcategory",
    (id_field("subcategory_id"), foreign_key(CATEGORY), text("subcategory_name", 50)),
    key="subcategory_id",
    unique=("subcategory_name",),
)

PRODUCT = Table(
    "store_product",
    (
        id_field("product_id"),
        text("public_id", 12, required=False),
        text("product_name", 100),
        text("description", 5000),
        Field("price", MONEY, required=True),
        Field("stock", "int", required=True),
        foreign_key(SUBCATEGORY),
    ),
    key="product_id",
    unique=("public_id",),
)

ADDRESS = Table(
    "store_address",
    (
        id_field("address_id"),
        text("address_type", 50),
        text("country", 50),
        text("state", 50),
        text("town", 50),
        text("zip", 20),
        text("address_line", 100),
    ),
    key="address_id",
)

CUSTOMER = Table(
    "store_customer",
    (
        id_field("customer_id"),
        text("first_name", 50),
        text("last_name", 50),
        text("email", 320),
        text("telephone", 30),
        foreign_key(ADDRESS, "default_address_id", required=False),
        text("password_hash", 50, secret=True),
    ),
    key="customer_id",
    unique=("email",),
)

CUSTOMER_ADDRESSES = Table(
    "store_customer_addresses",
    (foreign_key(CUSTOMER), foreign_key(ADDRESS)),
    unique=("customer_id", "address_id"),
)

SALE = Table(
    "store_sale",
    (
        id_field("sale_id"),
        Field("ordered_at", "date", default=RuntimeDefault.RUN_DATE),
        text("shipping_status", 30, default=DEFAULT_STATUS),
        foreign_key(CUSTOMER),
        foreign_key(ADDRESS),
        Field("is_paid", "boolean", required=True, default=False),
        run_date_field("loaded_on"),
    ),
    key="sale_id",
)

# ``amount`` is a quantity. The line total is ``amount * price_per_piece``, regardless of the catalogue price.
SALE_PRODUCTS = Table(
    "store_sale_products",
    (
        foreign_key(SALE),
        foreign_key(PRODUCT),
        Field("amount", "int", required=True),
        Field("price_per_piece", MONEY, required=True),
    ),
    unique=("sale_id", "product_id"),
)

STATUS_UPDATE = Table(
    "store_status_update",
    (
        id_field("status_update_id"),
        foreign_key(SALE),
        text("status_change", 500),
        Field("update_date", "date", default=RuntimeDefault.RUN_DATE),
        run_date_field("loaded_on"),
    ),
    key="status_update_id",
)

STORE_TABLES = (
    CATEGORY,
    SUBCATEGORY,
    PRODUCT,
    ADDRESS,
    CUSTOMER,
    CUSTOMER_ADDRESSES,
    SALE,
    SALE_PRODUCTS,
    STATUS_UPDATE,
)

# An extract is a full snapshot of a table as of ``extract_date``. It may contain duplicate rows.
PRODUCT_EXTRACTS = Table(
    "product_extracts",
    (
        Field("product_id", "bigint"),
        Field("extract_date", "date"),
        Field("product_name", "string"),
        Field("price", MONEY),
        Field("subcategory_id", "bigint"),
    ),
    unique=("product_id", "extract_date"),
)

# The export can convert an empty ``telephone`` to null, so the audit checks that column for nulls.
CUSTOMER_EXTRACTS = Table(
    "customer_extracts",
    (
        Field("customer_id", "bigint"),
        Field("extract_date", "date"),
        Field("first_name", "string"),
        Field("last_name", "string"),
        Field("email", "string"),
        Field("telephone", "string", required=True),
        Field("default_address_id", "bigint"),
    ),
    unique=("customer_id", "extract_date"),
)

# Raw archive of a CSV delivery, with one row per physical line of each file.
CSV_LINES = Table(
    "csv_lines",
    (
        id_field("line_id"),
        text("entity"),
        text("file_name"),
        id_field("line_no"),
        text("line_text"),
    ),
    key="line_id",
    unique=("file_name", "line_no"),
)

QUARANTINE = Table(
    "quarantine",
    (
        text("entity"),
        text("file_name"),
        id_field("line_no"),
        text("line_text", secret=True),
        text("verdict"),
        run_date_field("loaded_on"),
    ),
)
