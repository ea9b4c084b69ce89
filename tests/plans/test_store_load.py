"""Tests for loading dirty, interrupted and resubmitted deliveries. All records are synthetic."""

import pytest

from tests.shops import nine_order_delivery
from tests.support import row_multiset, rows, write_csv_files
from tillhouse.defaults import RUN_DATE
from tillhouse.model.store import (
    CATEGORY,
    QUARANTINE,
    SALE,
    SALE_PRODUCTS,
    STORE_TABLES,
    SUBCATEGORY,
)
from tillhouse.plans.store_load import (
    FATAL_RECORDS,
    load_delivery,
    load_delivery_atomically,
)
from tillhouse.sources.database import Database
from tillhouse.sources.delivery import write_delivery

FATAL_REJECTS = {
    ("sale.csv", 2, "malformed"): 1,
    ("sale_products.csv", 19, "repeated"): 1,
}
SKIPPED_REJECTS = {("sale_products.csv", 20, "no_parent"): 1}


@pytest.fixture
def dirty_delivery(tmp_path) -> str:
    """Write the nine orders plus three invalid records. The first precedes the orders and must not consume an ID."""
    records = nine_order_delivery()
    records["sale"].insert(0, "2/30/2026,Shipped,1,1,TRUE")
    records["sale_products"] += ["1,3,5,1.00", "99,3,5,1.00"]
    return write_csv_files(tmp_path / "delivery", records)


def snapshot_store(store: Database) -> dict:
    return {table.name: row_multiset(store.read(table)) for table in STORE_TABLES}


def verdict_counts(store: Database, table) -> dict:
    return row_multiset(store.read(table), "file_name", "line_no", "verdict")


def test_ids_follow_file_order_and_skip_rejected_records(spark, tmp_path):
    records = {
        "category-2": ["Toys,", "Books,again"],
        "category-1": ["Books,", '"",'],
        "subcategory": ["2,Kites"],
    }
    store = Database.scratch(spark)
    report = load_delivery(
        write_csv_files(tmp_path / "delivery", records), store, RUN_DATE
    )
    assert sorted(rows(store.read(CATEGORY))) == [(1, "Books", None), (2, "Toys", None)]
    assert rows(store.read(SUBCATEGORY)) == [(1, 2, "Kites")]
    assert sorted(rows(store.read(QUARANTINE))) == [
        ("category", "category-1.csv", 3, '"",', "blank_key", RUN_DATE),
        ("category", "category-2.csv", 3, "Books,again", "repeated", RUN_DATE),
    ]
    assert {("category", 0, 2, 2, 2, 2), ("sale", 0, 0, 0, 0, None)} < set(rows(report))


def test_rejects_file_for_unknown_entity(spark, tmp_path):
    store = Database.scratch(spark)
    with pytest.raises(ValueError, match="sales"):
        load_delivery(
            write_csv_files(
                tmp_path / "delivery", {"category": ["Toys,"], "sales": []}
            ),
            store,
            RUN_DATE,
        )
    assert store.read(CATEGORY).isEmpty()


def test_interrupted_load_resumes_and_resubmission_is_idempotent(
    spark, nine_orders, dirty_delivery, dying_while_writing
):
    store = Database.scratch(spark)
    with dying_while_writing(SALE_PRODUCTS):
        load_delivery(dirty_delivery, store, RUN_DATE)
    assert (store.read(SALE).count(), store.read(SALE_PRODUCTS).count()) == (9, 0)

    load_delivery(dirty_delivery, store, RUN_DATE)
    rerun_report = load_delivery(dirty_delivery, store, RUN_DATE)
    assert row_multiset(rerun_report, "accepted", "rejected") == {(0, 0): 9}
    assert snapshot_store(store) == snapshot_store(nine_orders)
    assert verdict_counts(store, QUARANTINE) == FATAL_REJECTS | SKIPPED_REJECTS


def test_resubmission_with_additional_files_creates_no_duplicates(
    spark, nine_orders, tmp_path, many_tasks
):
    records = nine_order_delivery()
    store = Database.scratch(spark)
    lines = records.pop("sale_products")
    updates = records.pop("status_update")
    load_delivery(
        write_csv_files(tmp_path / "first", records | {"sale_products-1": lines[:5]}),
        store,
        RUN_DATE,
    )
    records |= {
        "sale_products-1": lines[:5],
        "sale_products-2": lines[5:],
        "status_update": updates,
    }
    load_delivery(write_csv_files(tmp_path / "second", records), store, RUN_DATE)
    assert (
        snapshot_store(store) == snapshot_store(nine_orders)
        and store.read(QUARANTINE).isEmpty()
    )


def test_atomic_load_commits_only_without_fatal_records(
    spark, nine_orders, dirty_delivery, tmp_path
):
    store = Database.scratch(spark)
    failed_load = load_delivery_atomically(dirty_delivery, store, RUN_DATE)
    assert not failed_load.committed and not any(snapshot_store(store).values())
    assert verdict_counts(store, FATAL_RECORDS) == FATAL_REJECTS

    cleaned_dir = str(tmp_path / "cleaned")
    write_delivery(failed_load.loadable_lines, cleaned_dir)
    assert load_delivery_atomically(cleaned_dir, store, RUN_DATE).committed
    assert load_delivery_atomically(cleaned_dir, store, RUN_DATE).committed
    assert snapshot_store(store) == snapshot_store(nine_orders)
    assert row_multiset(store.read(QUARANTINE), "verdict") == {("no_parent",): 1}
    assert not verdict_counts(store, FATAL_RECORDS)
