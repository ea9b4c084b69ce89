"""The stored warehouse and the star schema interface used by reports and analyses."""

from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.calendar import DATE_FROM_KEY_SQL
from tillhouse.model.spec import Table
from tillhouse.model.warehouse import (
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SUBCATEGORY,
    FACT_SALES,
    WAREHOUSE_TABLES,
)
from tillhouse.operators.conform import conform
from tillhouse.operators.merge import anti_join
from tillhouse.sources.catalog import CatalogedDatabase
from tillhouse.sources.tables import Tables

SALES_LINES_SQL = f"""
    SELECT fact.*, {DATE_FROM_KEY_SQL} AS full_date,
           product_id, product_name, subcategory_key, subcategory_name, category_key, category_name
    FROM {{fact_sales}} AS fact
    JOIN {{dim_product}} USING (product_key)
    JOIN {{dim_subcategory}} USING (subcategory_key)
    JOIN {{dim_category}} USING (category_key)
"""

KEYED_LINES_SQL = f"SELECT *, {DATE_FROM_KEY_SQL} AS full_date FROM {{fact_sales}}"

CATALOGUE_SQL = """
    SELECT product_key, product_id, product_name, category_name
    FROM {dim_product}
    JOIN {dim_subcategory} USING (subcategory_key)
    JOIN {dim_category} USING (category_key)
"""

# Stored lines already include their order's keys, so Spark can partially aggregate them before any shuffle.
ORDER_TOTALS_SQL = "SELECT *, 1L AS line_count FROM {fact_sales}"


class StarSchema(Tables, Protocol):
    """Read interface for the warehouse tables, whether stored or computed on demand."""

    def sales_lines(self) -> DataFrame:
        """Return the line fact with ``full_date`` and the product's ID, name, subcategory and category."""

    def customer_lines(self) -> DataFrame:
        """Return :meth:`sales_lines` with ``customer_id``, the business key shared by all versions of a customer."""

    def order_totals(self) -> DataFrame:
        """Return sales for queries that need no product detail. Each row covers ``line_count`` lines of one order."""

    def keyed_lines(self) -> DataFrame:
        """Return lines with ``full_date`` to aggregate by ``product_key``. Only keys in :meth:`catalogue` are valid."""

    def catalogue(self) -> DataFrame:
        """Return the ``product_id``, ``product_name`` and ``category_name`` for each ``product_key``."""


class Warehouse(CatalogedDatabase):
    """The warehouse stored under ``location``.

    If ``schema`` is set, every load also updates that schema's tables in the SQL catalog, which keeps the views
    published over them up to date.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str | None = None):
        super().__init__(spark, location, schema, WAREHOUSE_TABLES)

    def add_missing(
        self, table: Table, df: DataFrame, run_date: date | None = None
    ) -> None:
        """Append rows whose business key is not yet in ``table``. Existing rows are never updated."""
        new_rows = anti_join(df, self.read(table), table.unique, unique=True)
        self.append(table, conform(new_rows, table, run_date))

    def sales_lines(self) -> DataFrame:
        tables = (FACT_SALES, DIM_PRODUCT, DIM_SUBCATEGORY, DIM_CATEGORY)
        return self.spark.sql(
            SALES_LINES_SQL, **{table.name: self.read(table) for table in tables}
        )

    def customer_lines(self) -> DataFrame:
        return self.sales_lines().join(
            self.read(DIM_CUSTOMER).select("customer_key", "customer_id"),
            "customer_key",
        )

    def order_totals(self) -> DataFrame:
        return self.spark.sql(ORDER_TOTALS_SQL, fact_sales=self.read(FACT_SALES))

    def keyed_lines(self) -> DataFrame:
        return self.spark.sql(KEYED_LINES_SQL, fact_sales=self.read(FACT_SALES))

    def catalogue(self) -> DataFrame:
        tables = (DIM_PRODUCT, DIM_SUBCATEGORY, DIM_CATEGORY)
        return self.spark.sql(
            CATALOGUE_SQL, **{table.name: self.read(table) for table in tables}
        )
