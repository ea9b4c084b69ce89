"""Update fact tables incrementally between batch loads. The referenced dimension rows must already exist."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.spec import Table
from tillhouse.model.store import SALE, SALE_PRODUCTS, STATUS_UPDATE
from tillhouse.operators.merge import in_range_of
from tillhouse.operators.skew import repartition_by_row_count
from tillhouse.session import materialise
from tillhouse.sources.tables import Overlay, Tables
from tillhouse.streaming.runner import StreamRunner
from tillhouse.warehouse.facts import load_line_fact, refresh_daily_fact
from tillhouse.warehouse.stored import Warehouse


def maintain_line_fact(
    orders: DataFrame,
    source: Tables,
    warehouse: Warehouse,
    runner: StreamRunner,
    run_date: date | None = None,
) -> StreamingQuery:
    """Load the lines of each streamed order into the line fact table. Duplicate orders add no rows."""

    def load_batch(batch: DataFrame) -> None:
        load_line_fact(
            _scope_source_to_batch(batch, SALE, source),
            warehouse,
            run_date or date.today(),
        )

    return runner.for_each_batch(orders, load_batch)


def maintain_daily_sales(
    lines: DataFrame,
    source: Tables,
    warehouse: Warehouse,
    runner: StreamRunner,
    run_date: date | None = None,
) -> StreamingQuery:
    """Load streamed order lines into the line fact table and re-aggregate the affected days and categories.

    Re-aggregating keeps distinct counts exact even when an order's lines arrive in different micro-batches.
    """

    def load_batch(batch: DataFrame) -> None:
        load_line_fact(
            _scope_source_to_batch(batch, SALE_PRODUCTS, source),
            warehouse,
            run_date or date.today(),
        )
        refresh_daily_fact(warehouse)

    return runner.for_each_batch(lines, load_batch)


def _scope_source_to_batch(batch: DataFrame, table: Table, source: Tables) -> Tables:
    """Return ``source`` with ``table`` replaced by ``batch`` and the other order tables filtered to its ``sale_id`` range.

    Duplicates are rare, so deduplicating before the shuffle would hold a task's whole input in memory for no benefit.
    The batch is deduplicated once, in tasks of bounded size, regardless of how often the load reads it.
    """
    in_batch_range = in_range_of(batch, "sale_id")
    filtered_tables = {
        order_table: source.read(order_table).filter(in_batch_range)
        for order_table in (SALE, SALE_PRODUCTS, STATUS_UPDATE)
    }
    deduplicated_batch = materialise(
        repartition_by_row_count(batch, batch.columns, batch.count()).distinct()
    )
    return Overlay(source, {**filtered_tables, table: deduplicated_batch})
