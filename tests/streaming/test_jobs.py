"""Tests for streaming jobs across multiple micro-batches, restarting between batches and replaying the last one."""

import time
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.shops import make_edge_case_shop
from tests.support import (
    assert_matches_sql,
    append_export_file,
    rows,
    run_sql,
    write_export,
)
from tillhouse.model.store import (
    CSV_LINES,
    CUSTOMER_EXTRACTS,
    SALE,
    SALE_PRODUCTS,
    STATUS_UPDATE,
)
from tillhouse.sources.database import Database
from tillhouse.sources.tables import ParquetFolder
from tillhouse.streaming import duckdb_sql, queries
from tillhouse.streaming.overdue import OVERDUE_ALERTS
from tillhouse.streaming.runner import StreamRunner
from tillhouse.streaming.statuses import STATUS_HISTORY, deduplicate_updates
from tillhouse.streaming.top_products import (
    PRODUCT_COUNTERS,
    count_products,
    get_most_ordered_products,
)
from tillhouse.warehouse.duckdb_sql import CUSTOMER_VERSIONS

SHOP = make_edge_case_shop()


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


@pytest.fixture
def in_two_batches(spark, tmp_path):
    """Run a job on one table's shuffled rows in two batches, replay the last, and return the final result."""

    def run(job, table):
        export_dir = write_export(
            tmp_path / "export", {**SHOP, table: SHOP[table][::2]}
        )
        workspace = tmp_path / "job"
        job(spark, export_dir, str(workspace))
        append_export_file(export_dir, table, SHOP[table][1::2])
        job(spark, export_dir, str(workspace))
        delete_last_commit(workspace / "checkpoint")
        return job(spark, export_dir, str(workspace))

    return run


def test_sale_ingest(in_two_batches, awkward):
    verdicts = in_two_batches(queries.stream_sale_ingest, CSV_LINES)
    assert_matches_sql(
        verdicts, duckdb_sql.STREAMED_SALE_VERDICTS, awkward, free=["sale_id"]
    )
    new_ids = rows(verdicts.filter("verdict = 'accepted'"), "sale_id")
    assert len(set(new_ids)) == len(new_ids) and min(new_ids) > max(SHOP[SALE])[:1]


def test_line_fact(in_two_batches, awkward):
    facts = in_two_batches(queries.stream_fact_sales, SALE)
    assert_matches_sql(
        facts, duckdb_sql.STREAMED_LINE_FACT, awkward, free=["sales_key"]
    )
    assert facts.select("sales_key").distinct().count() == facts.count()


def test_daily_sales_count_order_once_when_lines_span_batches(in_two_batches, awkward):
    daily_sales = in_two_batches(queries.stream_daily_sales, SALE_PRODUCTS)
    assert_matches_sql(daily_sales, duckdb_sql.STREAMED_DAILY_FACT, awkward)


def test_order_status(in_two_batches, awkward):
    assert_matches_sql(
        in_two_batches(queries.stream_order_status, STATUS_UPDATE),
        duckdb_sql.CURRENT_STATUSES,
        awkward,
    )


def test_late_extracts_correct_scd2_validity_periods(in_two_batches, awkward):
    versions = in_two_batches(queries.stream_customer_history, CUSTOMER_EXTRACTS)
    assert_matches_sql(versions, CUSTOMER_VERSIONS, awkward, free=["customer_key"])
    assert versions.select("customer_key").distinct().count() == versions.count()


def test_deduplication_keeps_one_intact_row_per_update(in_two_batches, awkward):
    history = in_two_batches(queries.stream_status_dedup, STATUS_UPDATE)
    assert_matches_sql(
        history,
        duckdb_sql.DISTINCT_UPDATES,
        awkward,
        free=["status_update_id", "loaded_on"],
    )
    assert set(rows(history, *STATUS_UPDATE.columns)) <= set(SHOP[STATUS_UPDATE])


@pytest.fixture(scope="module")
def thirds(samples) -> dict:
    """Split a sample export's orders and status updates into three chunks each, in arrival order."""
    feeds = {
        table: run_sql(
            f"FROM {table.name} ORDER BY loaded_on", samples / "sf0.01"
        ).fetchall()
        for table in (SALE, STATUS_UPDATE)
    }
    return {
        (table, chunk_index): feed[
            chunk_index * len(feed) // 3 : (chunk_index + 1) * len(feed) // 3
        ]
        for table, feed in feeds.items()
        for chunk_index in range(3)
    }


# Indices of the (order chunks, status update chunks) that arrive before each run.
ARRIVAL_SCENARIOS = {
    "in_one_run": [([0, 1, 2], [0, 1, 2])],
    "orders_ahead": [([0, 1, 2], [0]), ([], [1, 2])],
    "updates_ahead": [([], [0]), ([0], [1, 2]), ([1, 2], [])],
    "files_out_of_order": [([2, 0, 1], [2, 1, 0])],
}


@pytest.mark.parametrize("arrivals", ARRIVAL_SCENARIOS)
def test_overdue_alerts_are_independent_of_batching_restarts_and_lag(
    spark, samples, thirds, tmp_path, arrivals
):
    export_dir = write_export(tmp_path / "export", {})
    workspace = tmp_path / "job"
    for run_chunks in ARRIVAL_SCENARIOS[arrivals]:
        if workspace.exists():
            delete_last_commit(workspace / "checkpoint")
        for table, chunk_indices in zip((SALE, STATUS_UPDATE), run_chunks):
            for chunk_index in chunk_indices:
                # The file source orders files by modification time, so keep the timestamps distinct.
                time.sleep(0.02)
                append_export_file(export_dir, table, thirds[table, chunk_index])
        alerts = queries.stream_overdue_shipments(
            spark, export_dir, str(workspace), max_batch_bytes=1
        )
    assert_matches_sql(alerts, duckdb_sql.OVERDUE_ORDERS, samples / "sf0.01")

    min_high_watermark = min(
        thirds[table, 2][-1][-1] for table in (SALE, STATUS_UPDATE)
    )
    stored_alerts = spark.read.parquet(str(workspace / "tables" / OVERDUE_ALERTS.name))
    assert sorted(rows(stored_alerts)) == sorted(
        alert for alert in rows(alerts) if alert[-1] < min_high_watermark
    )


def test_customer_change_rewrites_one_partition_and_duplicate_extract_is_noop(
    spark, tmp_path
):
    extract = [
        (customer_id, date(2026, 6, 30), "Ada", "Lo", "ada@shop.example", "", None)
        for customer_id in (1, 2000, 4000)
    ]
    export_dir = write_export(tmp_path / "export", {CUSTOMER_EXTRACTS: extract})
    workspace = tmp_path / "job"

    def run_and_list_written_partitions() -> list[str]:
        existing_files = set(workspace.glob("tables/**/*.parquet"))
        queries.stream_customer_history(spark, export_dir, str(workspace))
        return [
            file.parent.name
            for file in set(workspace.glob("tables/**/*.parquet")) - existing_files
        ]

    assert len(set(run_and_list_written_partitions())) == 3
    append_export_file(export_dir, CUSTOMER_EXTRACTS, extract)
    assert run_and_list_written_partitions() == []
    append_export_file(
        export_dir,
        CUSTOMER_EXTRACTS,
        [(2000, date(2026, 12, 31), "Ada", "Mar", "ada@shop.example", "", None)],
    )
    assert run_and_list_written_partitions() == ["customer_part=1"] * 2
    assert (
        queries.stream_customer_history(spark, export_dir, str(workspace)).count() == 4
    )


def test_product_counters_stay_bounded_and_retain_all_heavy_hitters(spark, tmp_path):
    """Each batch adds 900 products that occur only once. Product 2 starts out rare and product 3 stops appearing."""
    window_size = 100
    batch_counts = [{1: 50, 2: 5, 3: 45}, {1: 50, 2: 5, 3: 45}, {1: 50, 2: 50}]
    export_dir = write_export(tmp_path / "export", {})
    database = Database.scratch(spark)

    def process_available_files() -> None:
        stream = ParquetFolder(spark, export_dir).stream(
            SALE_PRODUCTS, max_batch_bytes=1
        )
        count_products(
            stream, database, StreamRunner(str(tmp_path / "checkpoint")), window_size
        ).awaitTermination()

    exact_counts = Counter()
    for batch_no, counts in enumerate(batch_counts, 1):
        product_ids = [
            *Counter(counts).elements(),
            *range(1000 * batch_no, 1000 * batch_no + 900),
        ]
        append_export_file(
            export_dir,
            SALE_PRODUCTS,
            [
                (sale_id, product_id, 1, Decimal(1))
                for sale_id, product_id in enumerate(product_ids)
            ],
        )
        exact_counts.update(product_ids)
    process_available_files()
    delete_last_commit(tmp_path / "checkpoint")
    process_available_files()

    top_products = sorted(rows(get_most_ordered_products(database, one_in=50)))
    assert database.read(PRODUCT_COUNTERS).count() == 3 and [
        row[0] for row in top_products
    ] == [1, 2, 3]
    for product_id, estimate, total_lines in top_products:
        assert (
            total_lines == 3000
            and 0 <= estimate - exact_counts[product_id] <= total_lines / window_size
        )


def test_processing_time_trigger_keeps_ingesting_new_files(spark, awkward, tmp_path):
    export_dir = write_export(tmp_path / "export", {})
    database = Database.scratch(spark)
    runner = StreamRunner(str(tmp_path / "checkpoint"), interval="1 second")
    query = deduplicate_updates(
        ParquetFolder(spark, export_dir).stream(STATUS_UPDATE), database, runner
    )
    try:
        for updates in (SHOP[STATUS_UPDATE][::2], SHOP[STATUS_UPDATE]):
            append_export_file(export_dir, STATUS_UPDATE, updates)
            query.processAllAvailable()
    finally:
        query.stop()
    history = database.read(STATUS_HISTORY).select(
        "sale_id", "status_change", "update_date"
    )
    assert_matches_sql(history, duckdb_sql.DISTINCT_UPDATES, awkward)
