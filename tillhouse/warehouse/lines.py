"""Find order lines missing from the bridge or the line fact and resolve their dimension keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.spec import Table
from tillhouse.model.store import SALE, SALE_PRODUCTS, STATUS_UPDATE
from tillhouse.model.warehouse import DIM_CUSTOMER, DIM_PRODUCT, DIM_TIME, FACT_SALES
from tillhouse.operators.merge import in_range_of, union_all
from tillhouse.operators.skew import (
    salted_join,
    repartition_by_row_count,
    repartition_unless_skewed,
)
from tillhouse.session import is_broadcastable, materialise
from tillhouse.sources.tables import Tables
from tillhouse.store.status import with_status

_LINE_KEY_COLUMNS = ["sale_id", "product_key"]


def due_in(table: Table) -> str:
    """Return the name of the flag column that marks a line for insertion into ``table``."""
    return f"due_in_{table.name}"


def all_lines(source: Tables, warehouse: Tables, tables: list[Table]) -> DataFrame:
    """Return all lines whose order, customer and product exist, with keys and insert flags for an initial load.

    Lookups run at order grain because there are fewer orders than lines. Orders, status updates and lines are
    co-partitioned on the join key, so they are joined in the same bounded-size tasks.
    """
    orders = source.read(SALE)
    lines = source.read(SALE_PRODUCTS)
    row_count = lines.count()
    if FACT_SALES in tables:
        updates = source.read(STATUS_UPDATE)
        row_count = max(row_count, updates.count())
        orders = with_status(
            repartition_by_row_count(orders, ["sale_id"], row_count),
            repartition_unless_skewed(updates, "sale_id", row_count),
        )
    orders_with_keys = _resolve_order_keys(
        orders, warehouse, dict.fromkeys(tables, "true")
    )
    return salted_join(
        _read_lines_with_product_key(source, warehouse),
        orders_with_keys,
        "sale_id",
        row_count,
        sized_by=lines,
    )


def missing_lines(
    source: Tables, warehouse: Tables, tables: list[Table]
) -> DataFrame | None:
    """Like :func:`all_lines`, but flag only lines not yet stored, of any age. Return None if no order needs loading.

    The full history is compared in one pass, using one hash per order and table. Keys are resolved only for orders
    whose hashes differ, and individual lines are compared only for partially loaded orders. Tables with no orders
    to load get no flag column.
    """
    sale_id_filter = in_range_of(source.read(SALE), "sale_id")
    lines_by_side = {"source": _read_lines_with_product_key(source, warehouse)} | {
        table.name: warehouse.read(table) for table in tables
    }
    mismatch_conditions = {table: f"{table.name} IS NOT TRUE" for table in tables}
    order_hashes = _hash_product_sets(
        {name: lines.filter(sale_id_filter) for name, lines in lines_by_side.items()}
    )
    # Per table: true if the order's product set matches the source, false if it differs, null if the order is absent.
    match_flags = order_hashes.filter("source IS NOT NULL").selectExpr(
        "sale_id", *(f"{table.name} = source AS {table.name}" for table in tables)
    )
    mismatched_orders = materialise(
        match_flags.filter(" OR ".join(mismatch_conditions.values()))
    )
    orders = materialise(
        _resolve_order_keys(
            source.read(SALE).join(mismatched_orders, "sale_id"),
            warehouse,
            mismatch_conditions,
        )
    )
    up_to_date_tables = [
        table for table in tables if orders.filter(due_in(table)).isEmpty()
    ]
    orders, tables = orders.drop(*map(due_in, up_to_date_tables)), [
        table for table in tables if table not in up_to_date_tables
    ]
    if not tables:
        return None

    sale_id_filter = in_range_of(orders, "sale_id")

    def filter_by_orders(df: DataFrame, selected_orders: DataFrame) -> DataFrame:
        return df.filter(sale_id_filter).join(selected_orders, "sale_id", "left_semi")

    partially_loaded_ids = {
        table.name: orders.filter(f"{due_in(table)} AND NOT {table.name}").select(
            "sale_id"
        )
        for table in tables
    }
    existing_line_keys = [
        filter_by_orders(lines_by_side[name], materialise(sale_ids)).select(
            *_LINE_KEY_COLUMNS, F.lit(name).alias("side")
        )
        for name, sale_ids in partially_loaded_ids.items()
        if not sale_ids.isEmpty()
    ]
    if FACT_SALES in tables:
        orders = materialise(
            with_status(orders, filter_by_orders(source.read(STATUS_UPDATE), orders))
        )
    lines = (
        lines_by_side["source"]
        .filter(sale_id_filter)
        .join(orders.drop(*lines_by_side), "sale_id")
    )
    if not existing_line_keys:
        return lines
    exists_flags = (
        F.bool_or(F.col("side") == table.name).alias(table.name) for table in tables
    )
    insert_flags = {
        due_in(table): F.expr(f"{due_in(table)} AND {table.name} IS NOT TRUE")
        for table in tables
    }
    return lines.join(
        materialise(
            union_all(existing_line_keys).groupBy(*_LINE_KEY_COLUMNS).agg(*exists_flags)
        ),
        _LINE_KEY_COLUMNS,
        "left",
    ).withColumns(insert_flags)


def _with_join_hint(dimension_keys: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if the keys are too large to broadcast, to avoid sorting the much larger side."""
    return (
        dimension_keys
        if is_broadcastable(dimension_keys)
        else dimension_keys.hint("shuffle_hash")
    )


def _read_lines_with_product_key(source: Tables, warehouse: Tables) -> DataFrame:
    products = warehouse.read(DIM_PRODUCT).select("product_id", "product_key")
    return (
        source.read(SALE_PRODUCTS)
        .join(_with_join_hint(products), "product_id")
        .drop("product_id")
    )


def _resolve_order_keys(
    orders: DataFrame, warehouse: Tables, load_conditions: Mapping[Table, str]
) -> DataFrame:
    """Add customer keys, date keys and insert flags, keeping orders that match at least one table's SQL condition.

    The line fact also requires the order date to be in the time dimension.
    """
    customers = (
        warehouse.read(DIM_CUSTOMER)
        .filter("is_current")
        .select("customer_id", "customer_key")
    )
    dates = warehouse.read(DIM_TIME).selectExpr("full_date AS ordered_at", "date_key")
    insert_flags = [
        f"{condition} AND {'date_key IS NOT NULL' if table is FACT_SALES else 'true'} AS {due_in(table)}"
        for table, condition in load_conditions.items()
    ]
    return (
        orders.join(dates, "ordered_at", "left")
        .join(_with_join_hint(customers), "customer_id")
        .selectExpr("*", *insert_flags)
        .filter(" OR ".join(map(due_in, load_conditions)))
    )


def _hash_product_sets(lines_by_side: Mapping[str, DataFrame]) -> DataFrame:
    """Hash each order's product set on each side of the comparison. The hash is null where the order has no lines."""
    line_hashes = union_all(
        lines.selectExpr(
            "sale_id", "xxhash64(sale_id, product_key) AS line", f"{index} AS side"
        )
        for index, lines in enumerate(lines_by_side.values())
    )
    hash_exprs = (
        F.expr(f"bit_xor(line) FILTER (WHERE side = {index}) AS {name}")
        for index, name in enumerate(lines_by_side)
    )
    return line_hashes.groupBy("sale_id").agg(*hash_exprs)
