"""Table-maintenance queries on the export in ``folder``: appends, surrogate keys and audits, using scratch tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import PREVIOUS_RUN_DATE
from tillhouse.model.spec import Field, Table, id_field, month_partition_field
from tillhouse.model.store import (
    CUSTOMER_EXTRACTS,
    PRODUCT_EXTRACTS,
    SALE,
    SALE_PRODUCTS,
    STATUS_UPDATE,
    STORE_TABLES,
)
from tillhouse.operators.keys import with_consecutive_keys
from tillhouse.operators.merge import anti_join
from tillhouse.session import materialise
from tillhouse.sources.database import Database
from tillhouse.sources.sink import WorkTables
from tillhouse.sources.tables import ParquetFolder
from tillhouse.store.orphans import copy_without_orphans

ORDERS_BY_MONTH = replace(
    SALE,
    name="orders_by_month",
    partition=month_partition_field("order_month", "ordered_at"),
    sorted_by=("sale_id",),
)

KEYED_LINES = Table(
    "keyed_lines",
    (
        id_field("sale_id"),
        id_field("product_id"),
        Field("batch_no", "int"),
        id_field("line_key"),
    ),
    key="line_key",
)

# Expected by the audit although the store does not record refunds yet.
REFUND = Table("store_refund", (id_field("refund_id"),))

_LOADED_BY_PREVIOUS_RUN = f"loaded_on <= DATE '{PREVIOUS_RUN_DATE}'"


def table_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Load orders into a table partitioned by month, truncate it, reload it in two appends and summarise each month."""
    orders = ParquetFolder(spark, folder).read(SALE)
    tables = WorkTables(spark)
    tables.replace(ORDERS_BY_MONTH, orders)
    tables.reset(ORDERS_BY_MONTH)
    tables.append(ORDERS_BY_MONTH, orders.filter(_LOADED_BY_PREVIOUS_RUN))
    tables.append(ORDERS_BY_MONTH, orders.filter(f"NOT {_LOADED_BY_PREVIOUS_RUN}"))
    return (
        tables.read(ORDERS_BY_MONTH)
        .groupBy("order_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_paid").alias("paid_orders"),
            F.count_if(F.expr(f"NOT {_LOADED_BY_PREVIOUS_RUN}")).alias(
                "second_append_rows"
            ),
            F.min("sale_id").alias("min_sale_id"),
            F.max("sale_id").alias("max_sale_id"),
        )
    )


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Insert and return the status updates from a full re-extract that were not stored as of the previous run.

    Updates with a null date are always inserted, because null join keys never match.
    """
    updates = ParquetFolder(spark, folder).read(STATUS_UPDATE)
    tables = WorkTables(spark)
    tables.append(STATUS_UPDATE, updates.filter(_LOADED_BY_PREVIOUS_RUN))
    business_key = ["sale_id", "status_change", "update_date"]
    new_updates = materialise(
        anti_join(updates, tables.read(STATUS_UPDATE), business_key)
    )
    tables.append(STATUS_UPDATE, new_updates)
    return new_updates


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive surrogate keys to all order lines, starting with those loaded as of the previous run."""
    source = ParquetFolder(spark, folder)
    lines = source.read(SALE_PRODUCTS).select(*SALE_PRODUCTS.unique)
    earlier_orders = source.read(SALE).filter(_LOADED_BY_PREVIOUS_RUN)
    tables = WorkTables(spark)
    tables.reset(KEYED_LINES)
    for batch_no, join_type in enumerate(("left_semi", "left_anti"), 1):
        batch = lines.join(earlier_orders, "sale_id", join_type)
        keyed_lines = with_consecutive_keys(
            batch, tables.read(KEYED_LINES), KEYED_LINES.key, SALE_PRODUCTS.unique
        )
        tables.append(KEYED_LINES, keyed_lines.withColumn("batch_no", F.lit(batch_no)))
    return tables.read(KEYED_LINES)


def store_orphan_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the store tables, quarantine rows with unresolved foreign keys and return a per-table report."""
    return copy_without_orphans(ParquetFolder(spark, folder), Database.scratch(spark))
