"""Streaming alerts for orders that miss their dispatch deadline, based on the order and status update streams."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.model.spec import Field, Table, id_field
from tillhouse.model.store import SALE, STATUS_UPDATE
from tillhouse.sources.files import Folder
from tillhouse.sources.tables import ParquetFolder, Tables
from tillhouse.streaming.runner import StreamRunner

OVERDUE_ALERTS = Table(
    "overdue_alerts",
    (
        id_field("sale_id"),
        id_field("customer_id"),
        Field("loaded_on", "date"),
        Field("deadline", "date"),
    ),
    key="sale_id",
)

DAYS_TO_DISPATCH = 7

_DISPATCH_CODES = ["Shipped", "Delivered", "Cancelled"]


class FeedArrivalStats(NamedTuple):
    """A feed's latest arrival date, if any, and the maximum lateness in days of a file relative to earlier files."""

    last_day: date | None
    disorder: int


class HeartbeatSource:
    """A file-based heartbeat stream. A heartbeat is emitted once all data that arrived before its date is processed."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._folder.make_folder()

    def advance_to(self, day: date) -> None:
        self._spark.sql("SELECT :day AS loaded_on", {"day": day}).write.mode(
            "append"
        ).parquet(self._folder.location)

    def ticks(self) -> DataFrame:
        return self._spark.readStream.schema("loaded_on date").parquet(
            self._folder.location
        )


def detect_overdue_orders(
    orders: DataFrame,
    updates: DataFrame,
    heartbeats: DataFrame,
    days: int = DAYS_TO_DISPATCH,
    disorder: int = 0,
) -> DataFrame:
    """Return a stream of orders with no dispatch update between their arrival date and ``days`` later, inclusive.

    Each feed must be ordered by ``loaded_on``, with at most ``disorder`` days of lateness. An order opens a session
    window that lasts until its deadline and collects any dispatches in that period. The session is evicted once *both*
    feeds' watermarks pass it, so state holds about ``days`` of orders and the feeds can progress at different rates.
    ``heartbeats`` advance the watermark of an idle feed. Unlike a stream-stream join, this pre-aggregates an order's
    updates before the shuffle.
    """

    def add_watermark(events: DataFrame) -> DataFrame:
        # Event times are midnight UTC. The extra hour of delay accepts a day's rows until the next day's rows arrive.
        return (
            events.unionByName(
                heartbeats.withColumn("loaded_on", F.col("loaded_on") + disorder),
                allowMissingColumns=True,
            )
            .withColumn(
                "event_time", F.expr("timestamp_seconds(unix_date(loaded_on) * 86400L)")
            )
            .withWatermark("event_time", f"{disorder * 24 + 1} hours")
        )

    # Non-dispatch updates still advance the watermark, but their sale_id is nulled to avoid per-order state.
    dispatched_id = F.when(
        F.col("status_change").isin(_DISPATCH_CODES), F.col("sale_id")
    )
    events = add_watermark(
        orders.selectExpr("sale_id", "customer_id", "loaded_on", "true AS is_order")
    ).unionByName(
        add_watermark(
            updates.select(
                dispatched_id.alias("sale_id"),
                "loaded_on",
                F.lit(False).alias("is_order"),
            )
        ),
        allowMissingColumns=True,
    )
    session = F.session_window(
        "event_time", F.expr(f"IF(is_order, '{days * 24 + 1} hours', '1 hour')")
    )
    return (
        events.groupBy("sale_id", session)
        .agg(
            F.max("customer_id").alias("customer_id"),
            F.min("loaded_on").alias("loaded_on"),
            F.bool_and("is_order").alias("only_the_order"),
        )
        .filter("only_the_order")
        .select(
            "sale_id",
            "customer_id",
            "loaded_on",
            F.date_add("loaded_on", days).alias("deadline"),
        )
    )


def alert_overdue_orders(
    export: ParquetFolder,
    location: str,
    checkpoint: str,
    max_batch_bytes: int,
    complete_before: date | None = None,
) -> None:
    """Process available files in bounded micro-batches, writing each :func:`detect_overdue_orders` alert exactly once.

    Existing files may be in any order, but files added later must not contain earlier dates. A heartbeat is emitted
    only after all files are processed. It uses the latest date of the slower feed, or ``complete_before`` if the
    caller knows that no earlier data will arrive.
    """
    arrival_stats = [
        _compute_arrival_stats(export.read(feed)) for feed in (SALE, STATUS_UPDATE)
    ]
    heartbeat = HeartbeatSource(export.spark, f"{location}/clock")

    def process_available_files() -> None:
        orders, updates = (
            export.stream(feed, max_batch_bytes) for feed in (SALE, STATUS_UPDATE)
        )
        alerts = detect_overdue_orders(
            orders,
            updates,
            heartbeat.ticks(),
            disorder=max(stats.disorder for stats in arrival_stats),
        )
        StreamRunner(checkpoint).to_parquet(
            alerts, f"{location}/{OVERDUE_ALERTS.name}"
        ).awaitTermination()

    process_available_files()
    latest_dates = [stats.last_day for stats in arrival_stats]
    if complete_before or all(latest_dates):
        heartbeat.advance_to(complete_before or min(latest_dates))
        process_available_files()


def get_overdue_orders_as_of(source: Tables, location: str, today: date) -> DataFrame:
    """Return overdue orders with a deadline before ``today``: stored alerts plus those still pending in stream state.

    Pending alerts are computed from the latest rows of ``source``. They are not persisted, so a late-arriving
    dispatch can still clear them.
    """
    stored_alerts = source.spark.read.schema(OVERDUE_ALERTS.schema).parquet(
        f"{location}/{OVERDUE_ALERTS.name}"
    )
    (high_water_mark,) = stored_alerts.agg(F.max("loaded_on")).first()
    is_pending = (
        F.col("loaded_on") > high_water_mark if high_water_mark else F.lit(True)
    )
    orders = (
        source.read(SALE)
        .filter(is_pending)
        .withColumn("deadline", F.date_add("loaded_on", DAYS_TO_DISPATCH))
    )
    dispatches = source.read(STATUS_UPDATE).filter(
        is_pending & F.col("status_change").isin(_DISPATCH_CODES)
    )
    dispatch_dates = dispatches.selectExpr(
        "sale_id AS dispatched_id", "loaded_on AS dispatched_on"
    ).distinct()
    dispatched_on_time = F.expr(
        "sale_id = dispatched_id AND dispatched_on BETWEEN loaded_on AND deadline"
    )
    pending_alerts = orders.join(
        dispatch_dates, dispatched_on_time, "left_anti"
    ).select(*OVERDUE_ALERTS.columns)
    return stored_alerts.unionByName(pending_alerts).filter(F.col("deadline") < today)


def _compute_arrival_stats(feed: DataFrame) -> FeedArrivalStats:
    """Compute a feed's arrival stats in Spark's read order: by file modification time, with ties in any order."""
    file_stats = feed.groupBy(
        "_metadata.file_path", "_metadata.file_modification_time"
    ).agg(F.min("loaded_on").alias("first_day"), F.max("loaded_on").alias("last_day"))
    mtime_window = Window.orderBy("file_modification_time")
    has_mtime_tie = F.count("*").over(mtime_window.rangeBetween(0, 0)) > 1
    max_date_seen = F.when(
        has_mtime_tie, F.max("last_day").over(mtime_window)
    ).otherwise(
        F.max("last_day").over(mtime_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    file_lateness = file_stats.withColumn(
        "days", F.datediff(max_date_seen, "first_day")
    )
    return FeedArrivalStats(
        *file_lateness.agg(
            F.max("last_day"), F.greatest(F.max("days"), F.lit(0))
        ).first()
    )
