"""Streaming job entry points. Each processes all available export files in ``folder`` and then stops.

A job stores its tables and checkpoint in ``workspace``, which defaults to a new scratch folder. Rerunning with
the same workspace, after an interruption or when new files arrive, resumes from the checkpoint.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import RUN_DATE
from tillhouse.model.store import (
    ADDRESS,
    CSV_LINES,
    CUSTOMER_EXTRACTS,
    SALE,
    SALE_PRODUCTS,
    STATUS_UPDATE,
)
from tillhouse.session import scratch_folder
from tillhouse.sources.database import Database
from tillhouse.sources.tables import ParquetFolder
from tillhouse.streaming.customers import CUSTOMER_HISTORY, maintain_customer_history
from tillhouse.streaming.facts import maintain_daily_sales, maintain_line_fact
from tillhouse.streaming.ingest import SALE_RECEIPTS, ingest_sales
from tillhouse.streaming.overdue import alert_overdue_orders, get_overdue_orders_as_of
from tillhouse.streaming.runner import StreamRunner
from tillhouse.streaming.statuses import (
    ORDER_STATUS,
    STATUS_HISTORY,
    deduplicate_updates,
    maintain_order_status,
)
from tillhouse.streaming.top_products import count_products, get_most_ordered_products
from tillhouse.warehouse.queries import (
    denormalise_daily_fact,
    denormalise_line_fact,
    open_export_excluding,
    create_warehouse_with_dimensions,
)

# Cap the micro-batch size so that a failure during a large backlog only requires reprocessing one batch.
_BATCH_BYTES = 256 << 30


def stream_sale_ingest(
    spark: SparkSession, folder: str, workspace: str | None = None
) -> DataFrame:
    """Ingest streamed order records and return each validation result, with the stored order if it was accepted."""
    source, location, runner = _prepare_job(spark, folder, workspace)
    store = Database(spark, location)
    if not store.exists(SALE):
        store.copy_from(source, [SALE])
    ingest_sales(
        source.stream(CSV_LINES, _BATCH_BYTES), source, store, runner, RUN_DATE
    ).awaitTermination()
    orders = store.read(SALE).drop("loaded_on")
    return (
        store.read(SALE_RECEIPTS)
        .join(orders, "sale_id", "left")
        .select("line_id", "verdict", *orders.columns)
    )


def stream_fact_sales(
    spark: SparkSession, folder: str, workspace: str | None = None
) -> DataFrame:
    """Append the lines of incoming orders to the line fact table and return it denormalised."""
    export, location, runner = _prepare_job(spark, folder, workspace)
    source = open_export_excluding(spark, folder, workspace, ADDRESS)
    warehouse = create_warehouse_with_dimensions(source, location)
    maintain_line_fact(
        export.stream(SALE, _BATCH_BYTES), source, warehouse, runner, RUN_DATE
    ).awaitTermination()
    return denormalise_line_fact(warehouse).drop("last_updated")


def stream_daily_sales(
    spark: SparkSession, folder: str, workspace: str | None = None
) -> DataFrame:
    """Maintain exact daily aggregates from a stream of order lines and return the denormalised daily fact table."""
    export, location, runner = _prepare_job(spark, folder, workspace)
    source = open_export_excluding(spark, folder, workspace, ADDRESS, STATUS_UPDATE)
    warehouse = create_warehouse_with_dimensions(source, location)
    lines = export.stream(SALE_PRODUCTS, _BATCH_BYTES)
    maintain_daily_sales(lines, source, warehouse, runner, RUN_DATE).awaitTermination()
    return denormalise_daily_fact(warehouse).drop("daily_sales_key", "last_updated")


def stream_order_status(
    spark: SparkSession, folder: str, workspace: str | None = None
) -> DataFrame:
    """Maintain and return each order's current status, handling late and out-of-order updates."""
    source, location, runner = _prepare_job(spark, folder, workspace)
    database = Database(spark, location)
    maintain_order_status(
        source.stream(STATUS_UPDATE, _BATCH_BYTES), source, database, runner
    ).awaitTermination()
    return database.read(ORDER_STATUS).drop("order_loaded_on", "arrival_month")


def stream_customer_history(
    spark: SparkSession, folder: str, workspace: str | None = None
) -> DataFrame:
    """Maintain and return SCD Type 2 customer history from extracts that may arrive out of order."""
    source, location, runner = _prepare_job(spark, folder, workspace)
    database = Database(spark, location)
    extracts = source.stream(CUSTOMER_EXTRACTS, _BATCH_BYTES)
    maintain_customer_history(extracts, source, database, runner).awaitTermination()
    return database.read(CUSTOMER_HISTORY).select(*CUSTOMER_HISTORY.columns)


def stream_status_dedup(
    spark: SparkSession, folder: str, workspace: str | None = None
) -> DataFrame:
    """Deduplicate updates that were resent under new ids and return the status history."""
    source, location, runner = _prepare_job(spark, folder, workspace)
    database = Database(spark, location)
    deduplicate_updates(
        source.stream(STATUS_UPDATE, _BATCH_BYTES), database, runner
    ).awaitTermination()
    history = database.read(STATUS_HISTORY)
    return history.select(
        "sale_id", "status_change", "update_date", "status_update_id", "loaded_on"
    )


def approx_most_ordered_products(
    spark: SparkSession, folder: str, workspace: str | None = None
) -> DataFrame:
    """Estimate which products appear on at least 0.1% of streamed order lines, using bounded state."""
    source, location, runner = _prepare_job(spark, folder, workspace)
    database = Database(spark, location)
    count_products(
        source.stream(SALE_PRODUCTS, _BATCH_BYTES), database, runner
    ).awaitTermination()
    return get_most_ordered_products(database)


def stream_overdue_shipments(
    spark: SparkSession,
    folder: str,
    workspace: str | None = None,
    today: date = RUN_DATE,
    max_batch_bytes: int = _BATCH_BYTES,
) -> DataFrame:
    """Return orders that missed their seven-day dispatch deadline before ``today``, based on the available data.

    Without a workspace the job cannot be resumed, so its feeds are treated as complete and all alerts are persisted.
    """
    source, location, runner = _prepare_job(spark, folder, workspace)
    alert_overdue_orders(
        source,
        location,
        runner.checkpoint,
        max_batch_bytes,
        None if workspace else today,
    )
    return get_overdue_orders_as_of(source, location, today)


def _prepare_job(
    spark: SparkSession, folder: str, workspace: str | None
) -> tuple[ParquetFolder, str, StreamRunner]:
    """Return a job's source, table location and runner."""
    workspace = workspace or scratch_folder(spark, "stream")
    return (
        ParquetFolder(spark, folder),
        f"{workspace}/tables",
        StreamRunner(f"{workspace}/checkpoint"),
    )
