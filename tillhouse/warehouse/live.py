"""A virtual warehouse, equivalent to an initial load, computed on demand from the source tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import Period, date_key
from tillhouse.functions.money import LINE_VALUE
from tillhouse.model import warehouse as model
from tillhouse.model.spec import Table
from tillhouse.model.store import (
    ADDRESS,
    CATEGORY,
    CUSTOMER,
    PRODUCT,
    SALE,
    SALE_PRODUCTS,
    STATUS_UPDATE,
    SUBCATEGORY,
)
from tillhouse.operators.conform import conform
from tillhouse.operators.skew import repartition_by_row_count
from tillhouse.sources.tables import Tables
from tillhouse.store.catalogue import with_category
from tillhouse.store.orders import aggregate_lines_by_order
from tillhouse.store.status import with_status
from tillhouse.warehouse.customers import build_customer_rows
from tillhouse.warehouse.dimensions import (
    build_calendar_rows,
    build_category_rows,
    build_status_rows,
)
from tillhouse.warehouse.facts import compute_daily_totals

# Nothing is persisted, so surrogate keys are derived from source columns rather than assigned at load time.
_CATEGORY_KEY = "xxhash64(category_name) AS category_key"
_SUBCATEGORY_KEY = "subcategory_id AS subcategory_key"
_PRODUCT_KEY = "product_id AS product_key"
_CUSTOMER_KEY = "customer_id AS customer_key"


class LiveWarehouse:
    """A :class:`~tillhouse.warehouse.stored.StarSchema` for ad hoc queries that requires no load.

    Spark prunes whatever the query does not need. Each customer has a single version, and bridge and fact
    rows have no surrogate key of their own. For repeated queries, load a stored warehouse instead.
    """

    def __init__(self, source: Tables, run_date: date, calendar: Period):
        self.spark = source.spark
        self._source = source
        self._run_date = run_date
        self._calendar = calendar
        self._builders = {
            model.DIM_CATEGORY: lambda: build_category_rows(source).selectExpr(
                "*", _CATEGORY_KEY
            ),
            model.DIM_SUBCATEGORY: self._subcategories,
            model.DIM_PRODUCT: self._products,
            model.DIM_STATUS: lambda: build_status_rows(self.spark),
            model.DIM_TIME: lambda: build_calendar_rows(self.spark, calendar),
            model.DIM_CUSTOMER: self._customers,
            model.BRIDGE_ORDER_PRODUCT: lambda: self._lines_of(self._orders()),
            model.FACT_SALES: lambda: self._lines_of(self._orders_with_status()),
            model.FACT_DAILY_SALES: self._daily_totals,
        }

    def read(self, table: Table) -> DataFrame:
        return conform(self._builders[table](), table, self._run_date)

    def keyed_lines(self) -> DataFrame:
        valid_lines = self._source.read(SALE_PRODUCTS).join(
            self._source.read(PRODUCT), "product_id", "left_semi"
        )
        # A shuffle hash join avoids sorting the lines, and the build side needs only a key and a date per order.
        lines = valid_lines.join(self._dated_orders().hint("shuffle_hash"), "sale_id")
        return lines.selectExpr("*", _PRODUCT_KEY, f"{LINE_VALUE} AS total_amount")

    def catalogue(self) -> DataFrame:
        return self._products().select(
            "product_key", "product_id", "product_name", "category_name"
        )

    def sales_lines(self) -> DataFrame:
        return self._lines_of(self._dated_orders())

    def customer_lines(self) -> DataFrame:
        return self.sales_lines()

    def order_totals(self) -> DataFrame:
        totals = aggregate_lines_by_order(self._catalogued_lines()).join(
            self._orders_with_status(), "sale_id"
        )
        # Repartition so distinct order counts run in a separate stage: the join tasks already hold totals, orders and updates.
        return repartition_by_row_count(
            totals, ["sale_id"], self._source.read(SALE).count()
        )

    def _subcategories(self) -> DataFrame:
        subcategories = self._source.read(SUBCATEGORY).join(
            self._source.read(CATEGORY), "category_id"
        )
        return subcategories.selectExpr("*", _SUBCATEGORY_KEY, _CATEGORY_KEY)

    def _products(self) -> DataFrame:
        return with_category(self._source.read(PRODUCT), self._source).selectExpr(
            "*", _PRODUCT_KEY, _SUBCATEGORY_KEY
        )

    def _customers(self) -> DataFrame:
        return build_customer_rows(
            self._source.read(CUSTOMER), self._source.read(ADDRESS), _CUSTOMER_KEY
        )

    def _daily_totals(self) -> DataFrame:
        order_category_totals = aggregate_lines_by_order(
            self._catalogued_lines(), "category_key"
        ).join(self._dated_orders(), "sale_id")
        return compute_daily_totals(
            order_category_totals, orders="count(*)", lines="sum(line_count)"
        )

    def _orders(self) -> DataFrame:
        orders = self._source.read(SALE).join(
            self._source.read(CUSTOMER), "customer_id", "left_semi"
        )
        return orders.selectExpr(
            "*", _CUSTOMER_KEY, f"DATE '{self._run_date}' AS last_updated"
        )

    def _dated_orders(self) -> DataFrame:
        orders = self._orders().filter(self._calendar.covers("ordered_at"))
        return orders.withColumn("date_key", date_key("ordered_at")).withColumnRenamed(
            "ordered_at", "full_date"
        )

    def _orders_with_status(self) -> DataFrame:
        return with_status(self._dated_orders(), self._source.read(STATUS_UPDATE))

    def _catalogued_lines(self) -> DataFrame:
        products = self._source.read(PRODUCT).selectExpr(
            "product_id", "product_name", "subcategory_id"
        )
        lines = with_category(
            self._source.read(SALE_PRODUCTS).join(products, "product_id"), self._source
        )
        return lines.selectExpr("*", _CATEGORY_KEY, _SUBCATEGORY_KEY, _PRODUCT_KEY)

    def _lines_of(self, orders: DataFrame) -> DataFrame:
        return (
            self._catalogued_lines()
            .join(orders, "sale_id")
            .withColumn("total_amount", F.expr(LINE_VALUE))
        )
