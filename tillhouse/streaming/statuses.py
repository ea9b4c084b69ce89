"""Status history and current status from a stream of late, duplicate and out-of-order updates."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.statuses import FINAL_CODES, effective_status
from tillhouse.model.spec import Field, Table, id_field, month_partition_field, text
from tillhouse.model.store import SALE, STATUS_UPDATE
from tillhouse.operators.merge import in_range_of, find_affected_partitions
from tillhouse.session import materialise
from tillhouse.sources.database import Database, Load
from tillhouse.sources.tables import Tables
from tillhouse.store.status import UPDATE_SORT_KEY, get_latest_updates
from tillhouse.streaming.runner import StreamRunner

STATUS_HISTORY = replace(
    STATUS_UPDATE,
    name="status_history",
    partition=month_partition_field("update_month", "update_date"),
    sorted_by=("sale_id",),
)

# Partitioned by the order's arrival month, since most updates affect recent orders.
ORDER_STATUS = Table(
    "order_status",
    (
        id_field("sale_id"),
        text("status_code"),
        Field("is_final", "boolean"),
        id_field("status_update_id"),
        Field("update_date", "date"),
        Field("update_count", "bigint"),
        Field("order_loaded_on", "date"),
    ),
    key="sale_id",
    partition=month_partition_field("arrival_month", "order_loaded_on"),
    sorted_by=("sale_id",),
)


def deduplicate_updates(
    updates: DataFrame, database: Database, runner: StreamRunner
) -> StreamingQuery:
    """Append updates to the status history, deduplicating by order, status text and date.

    Duplicates share a date, so each batch is checked only against its own month partitions and ``sale_id`` range.
    """
    dedup_keys = ("sale_id", "status_change", "update_date")

    def append_batch(batch: DataFrame, transaction: Load) -> None:
        deduplicated = batch.groupBy(*dedup_keys).agg(
            F.min("status_update_id").alias("status_update_id"),
            F.min_by("loaded_on", "status_update_id").alias("loaded_on"),
        )
        existing = find_affected_partitions(batch, STATUS_HISTORY, database).filter(
            in_range_of(batch, "sale_id")
        )
        join_conditions = [
            deduplicated[column].eqNullSafe(existing[column]) for column in dedup_keys
        ]
        transaction.append(
            STATUS_HISTORY, deduplicated.join(existing, join_conditions, "left_anti")
        )

    return runner.once_per_batch(updates, database, append_batch)


def maintain_order_status(
    updates: DataFrame, source: Tables, database: Database, runner: StreamRunner
) -> StreamingQuery:
    """Upsert one row per updated order with its current status, latest update and update count."""

    def merge_batch(batch: DataFrame, transaction: Load) -> None:
        orders = source.read(SALE).filter(in_range_of(batch, "sale_id"))
        incoming = materialise(
            get_latest_updates(batch)
            .join(orders, "sale_id")
            .select(
                "sale_id",
                effective_status("latest.code", "shipping_status").alias("status_code"),
                "latest.status_update_id",
                "latest.update_date",
                "update_count",
                F.col("loaded_on").alias("order_loaded_on"),
            )
        )
        merged = (
            incoming.unionByName(
                find_affected_partitions(incoming, ORDER_STATUS, database).select(
                    *incoming.columns
                )
            )
            .groupBy("sale_id", "order_loaded_on")
            .agg(
                F.expr(f"max(struct({UPDATE_SORT_KEY}, status_code)) AS latest"),
                F.sum("update_count").alias("update_count"),
            )
            .select("*", "latest.*")
            .withColumn("is_final", F.col("status_code").isin(FINAL_CODES))
        )
        transaction.replace_partitions(
            ORDER_STATUS, merged.select(*ORDER_STATUS.columns)
        )

    return runner.once_per_batch(updates, database, merge_batch)
