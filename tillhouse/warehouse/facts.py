"""Load the order-product bridge, the line fact table and the daily fact table.

Each order line is inserted once, with the customer version and order status that are current at load time.
Incremental loads append missing (order, product) pairs and leave existing rows unchanged.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import quotient, total
from tillhouse.model.spec import Table
from tillhouse.model.store import SALE, STATUS_UPDATE
from tillhouse.model.warehouse import (
    BRIDGE_ORDER_PRODUCT,
    FACT_DAILY_SALES,
    FACT_SALES,
    STALE_DAYS,
)
from tillhouse.operators.conform import conform
from tillhouse.operators.merge import in_values_of, upsert
from tillhouse.operators.skew import read_in_small_partitions, repartition_by_row_count
from tillhouse.session import materialise, run_concurrently
from tillhouse.sources.tables import Tables
from tillhouse.store.status import with_status
from tillhouse.warehouse.lines import all_lines, due_in, missing_lines
from tillhouse.warehouse.stored import Warehouse


def load_bridge(source: Tables, warehouse: Warehouse) -> None:
    """Append new lines whose order exists and whose product and customer are in the warehouse, regardless of date."""
    _append_new_lines([BRIDGE_ORDER_PRODUCT], source, warehouse)


def load_line_fact(source: Tables, warehouse: Warehouse, run_date: date) -> None:
    """Append new lines that qualify for the bridge and whose order date is in the time dimension."""
    _append_new_lines([FACT_SALES], source, warehouse, run_date)


def load_bridge_and_line_fact(
    source: Tables, warehouse: Warehouse, run_date: date
) -> None:
    """Load the bridge and the line fact, running change detection and key lookups once for both."""
    _append_new_lines([BRIDGE_ORDER_PRODUCT, FACT_SALES], source, warehouse, run_date)


def _append_new_lines(
    tables: list[Table],
    source: Tables,
    warehouse: Warehouse,
    run_date: date | None = None,
) -> None:
    is_initial_load = all(warehouse.read(table).isEmpty() for table in tables)
    lines = (all_lines if is_initial_load else missing_lines)(source, warehouse, tables)
    if lines is None:
        return
    tables = [table for table in tables if due_in(table) in lines.columns]
    if len(tables) > 1:
        required_columns = {
            name for table in tables for name in (*table.columns, due_in(table))
        }
        lines = read_in_small_partitions(
            materialise(
                lines.select(
                    *(name for name in lines.columns if name in required_columns)
                )
            )
        )

    def append_to_table(table: Table) -> None:
        with warehouse.load() as load:
            inserted = load.append(
                table, conform(lines.filter(due_in(table)), table, run_date)
            )
            if table is FACT_SALES and not warehouse.read(FACT_DAILY_SALES).isEmpty():
                load.append(STALE_DAYS, inserted.select(*STALE_DAYS.columns).distinct())

    run_concurrently(
        warehouse.spark, [partial(append_to_table, table) for table in tables]
    )


def merge_statuses(source: Tables, warehouse: Warehouse, run_date: date) -> None:
    """Update stored lines to their order's current status, rewriting only the affected month partitions."""
    facts = warehouse.read(FACT_SALES)
    order_status_columns = ["order_month", "sale_id", "status_key"]
    current_orders = with_status(source.read(SALE), source.read(STATUS_UPDATE))
    status_changes = materialise(
        facts.select(*order_status_columns)
        .distinct()
        .join(
            current_orders.selectExpr("sale_id", "status_key AS new_status_key"),
            "sale_id",
        )
        .filter("status_key != new_status_key")
    )
    if status_changes.isEmpty():
        return
    merged = (
        facts.filter(in_values_of(status_changes, "order_month"))
        .join(status_changes, order_status_columns, "left")
        .withColumns(
            {
                "status_key": F.coalesce("new_status_key", "status_key"),
                "last_updated": F.when(
                    F.isnull("new_status_key"), F.col("last_updated")
                ).otherwise(run_date),
            }
        )
    )
    with warehouse.load() as load:
        load.replace_partitions(FACT_SALES, merged.drop("new_status_key"))


def compute_daily_totals(
    sales: DataFrame,
    orders: str = "count(DISTINCT sale_id)",
    lines: str = "count(*)",
    customers: str = "count(DISTINCT customer_key)",
) -> DataFrame:
    """Aggregate ``sales`` by day and category into the daily fact measures.

    An order is counted once per category it includes, ``average_order_value`` is the mean line value,
    ``unique_customers`` counts customer versions, and ``last_updated`` is the latest value in the group.
    If ``sales`` is pre-aggregated, override the counts with the SQL aggregates ``orders``, ``lines`` and ``customers``.
    """
    return sales.groupBy(*FACT_DAILY_SALES.unique).agg(
        F.expr(orders).alias("total_orders"),
        F.sum("amount").alias("total_items_sold"),
        F.sum("total_amount").alias("total_revenue"),
        quotient("sum(total_amount)", lines).alias("average_order_value"),
        F.expr(customers).alias("unique_customers"),
        total("total_amount", where="is_paid").alias("paid_revenue"),
        F.max("last_updated").alias("last_updated"),
    )


def _compute_daily_totals_from_fact(
    warehouse: Warehouse, date_filter: Column
) -> DataFrame:
    """Apply :func:`compute_daily_totals` to the stored lines that match ``date_filter``.

    Most orders and customers have only one line per day and category, so map-side aggregation would hold a task's
    entire input in memory without reducing the shuffle. Instead, each line is expanded into two rows, one keyed by
    order (with the amounts) and one keyed by customer, and these are aggregated after the shuffle.
    """
    stack_expr = (
        "stack(2, true, sale_id, amount, total_amount, false, customer_key, NULL, NULL)"
    )
    partition_columns = [*FACT_DAILY_SALES.unique, "is_order", "counted"]
    lines = warehouse.sales_lines().filter(date_filter)
    stacked = lines.selectExpr(
        *FACT_DAILY_SALES.unique,
        "is_paid",
        "last_updated",
        f"{stack_expr} AS (is_order, counted, amount, total_amount)",
    )
    repartitioned = repartition_by_row_count(
        stacked,
        partition_columns,
        2 * warehouse.read(FACT_SALES).filter(date_filter).count(),
    )
    is_first = (
        F.row_number().over(
            Window.partitionBy(*reversed(partition_columns)).orderBy("counted")
        )
        == 1
    )
    return compute_daily_totals(
        repartitioned.withColumn("is_first", is_first),
        orders="count(counted) FILTER (WHERE is_first AND is_order)",
        lines="count_if(is_order)",
        customers="count(counted) FILTER (WHERE is_first AND NOT is_order)",
    )


def rebuild_daily_fact(warehouse: Warehouse) -> None:
    """Recompute the entire daily fact, preserving surrogate keys. Required after products change category."""
    daily_totals = _compute_daily_totals_from_fact(warehouse, F.lit(True))
    existing_keys = warehouse.read(FACT_DAILY_SALES).select(
        FACT_DAILY_SALES.key, *FACT_DAILY_SALES.unique
    )
    totals_with_keys = daily_totals.join(
        existing_keys, list(FACT_DAILY_SALES.unique), "left"
    )
    _write_daily_fact(conform(totals_with_keys, FACT_DAILY_SALES), warehouse)


def refresh_daily_fact(warehouse: Warehouse) -> None:
    """Recompute the days with new lines since the daily fact was last written, preserving surrogate keys.

    Distinct counts are not additive, so stale days are recomputed from their month partitions. They are recorded
    in the same load as their lines, so the next refresh recovers from a run that failed between the two fact loads.
    """
    existing = warehouse.read(FACT_DAILY_SALES)
    if existing.isEmpty():
        rebuild_daily_fact(warehouse)
        return
    stale_days = warehouse.read(STALE_DAYS)
    if stale_days.isEmpty():
        return
    daily_totals = _compute_daily_totals_from_fact(
        warehouse, in_values_of(stale_days, "order_month", "date_key")
    )
    recomputed = materialise(conform(daily_totals, FACT_DAILY_SALES))
    _write_daily_fact(
        upsert(
            existing, recomputed, FACT_DAILY_SALES.unique, keep=[FACT_DAILY_SALES.key]
        ),
        warehouse,
    )


def _write_daily_fact(df: DataFrame, warehouse: Warehouse) -> None:
    with warehouse.load() as load:
        load.replace(FACT_DAILY_SALES, df)
        load.clear(STALE_DAYS)
