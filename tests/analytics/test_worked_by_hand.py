"""Test queries against hand-computed results on minimal datasets. All rows are synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import rows, write_export
from tillhouse.defaults import RUN_DATE
from tillhouse.model import store
from tillhouse.model.warehouse import DIM_CUSTOMER, OPEN_END_DATE
from tillhouse.queries import discover_queries
from tillhouse.sources.tables import without

day = date.fromisoformat

ADA_CUSTOMER = ("Ada", "Lo", "ada@shop.example", "555", 1)

# Three products in the Toys category and one customer.
BASE_TABLES = {
    store.CATEGORY: [(1, "Toys", None)],
    store.SUBCATEGORY: [(1, 1, "Kites")],
    store.PRODUCT: [
        (product_id, None, f"Kite {product_id}", "", Decimal(1), 0, 1)
        for product_id in (1, 2, 3)
    ],
    store.ADDRESS: [(1, "home", "Norland", "Coast", "Town", "01", "1 Main Street")],
    store.CUSTOMER: [(1, *ADA_CUSTOMER, "hash")],
}


def order(
    sale_id: int,
    ordered_at: str | None,
    loaded_at: str | None = None,
    customer: int = 1,
    status: str = "Shipped",
):
    return (
        sale_id,
        ordered_at and day(ordered_at),
        status,
        customer,
        1,
        True,
        day(loaded_at or ordered_at),
    )


def line(sale_id: int, price: int = 10, product: int = 1, amount: int = 1):
    return sale_id, product, amount, Decimal(price)


@pytest.fixture
def shop(tmp_path):
    def write(**tables: list[tuple]) -> str:
        return write_export(
            tmp_path,
            BASE_TABLES
            | {getattr(store, name.upper()): data for name, data in tables.items()},
        )

    return write


@pytest.fixture
def answer(spark, shop):
    """Return a function that runs a named query on ``BASE_TABLES`` plus the given tables and collects its rows."""
    return lambda name, **tables: set(
        rows(discover_queries()[name](spark, shop(**tables)))
    )


def test_lifecycle_includes_prior_years_and_omits_churn_for_incomplete_month(answer):
    history = {
        1: ["2024-12-05", "2025-01-10", "2026-12-01"],
        2: ["2025-01-20", "2027-01-02"],
    }
    orders = [
        (ordered_at, customer)
        for customer, order_dates in history.items()
        for ordered_at in order_dates
    ]
    sale = [
        order(sale_id, ordered_at, customer=customer)
        for sale_id, (ordered_at, customer) in enumerate(orders)
    ]
    assert answer("customer_lifecycle", sale=sale) == {
        (day("2024-12-01"), 1, 0, 0, 0),
        (day("2025-01-01"), 1, 1, 0, 0),
        (day("2025-02-01"), 0, 0, 0, 2),
        (day("2026-12-01"), 0, 0, 1, 0),
        (day("2027-01-01"), 0, 0, 1, None),
    }


def test_restatement_covers_all_months_and_is_null_for_future_cutoffs(answer):
    load_dates = ["2024-12-31", "2025-01-30", "2025-03-31", "2025-04-01"]
    sale = [
        order(sale_id, "2024-12-10", loaded_at)
        for sale_id, loaded_at in enumerate(load_dates)
    ]
    sale += [
        order(4, "2026-11-10", "2026-12-01"),
        order(5, "2027-01-02"),
        order(6, None, "2026-01-01"),
    ]
    assert answer(
        "revenue_restatement",
        sale=sale,
        sale_products=[line(sale_id) for sale_id in range(7)],
    ) == {
        (day("2024-12-01"), 4, 3, 10, 20, 30, 40, 75),
        (day("2026-11-01"), 1, 1, 0, 10, None, 10, 100),
        (day("2027-01-01"), 1, None, None, None, None, 10, None),
        (None, 1, None, None, None, None, 10, None),
    }


def test_return_rates_include_all_order_lines(answer):
    lines = [
        line(1, amount=4),
        line(2, amount=-1),
        line(3, product=2, amount=6),
        line(3, product=9, amount=-2),
    ]
    assert answer(
        "product_return_rates", sale=[order(1, "2024-12-10")], sale_products=lines
    ) == {
        (1, "Toys", 4, 1, 10, 25, 10),
        (2, "Toys", 6, 0, 0, 0, 10),
        (9, None, 0, 2, 20, None, None),
    }


def test_price_and_volume_split(answer):
    lines = [
        line(1, 10, amount=2),
        line(2, 12, amount=3),
        line(1, 5, product=2),
        line(2, 7, product=3),
    ]
    sale = [order(1, "2025-05-05"), order(2, "2026-05-05")]
    assert answer("revenue_price_volume_split", sale=sale, sale_products=lines) == {
        ("Toys", 25, 10, 6, 7, -5, 43)
    }


def test_price_history(answer):
    prices = {"2025-06-30": 8, "2025-12-31": 8, "2026-06-30": 10}
    extracts = [
        (1, day(extract_date), "Kite", Decimal(price), 1)
        for extract_date, price in prices.items()
    ]
    assert answer("product_price_history", product_extracts=extracts * 2) == {
        (1, day("2025-06-30"), day("2026-06-30"), False, 8, None, None),
        (1, day("2026-06-30"), OPEN_END_DATE, True, 10, 8, 25),
    }


def test_date_corrections(answer):
    loaded_at = "2026-01-03"
    sale = [
        order(n, ordered_at, loaded_at)
        for n, ordered_at in enumerate(["2026-01-01", "2035-12-30", None, None])
    ]
    updates = [
        (1, 2, "Shipped", day("2026-01-02"), day(loaded_at)),
        (2, 3, "Shipped", day("2016-01-02"), day(loaded_at)),
    ]
    assert {
        (row[0], *row[3:])
        for row in answer("order_date_corrections", sale=sale, status_update=updates)
    } == {
        (1, day("2025-12-30"), "other_year"),
        (2, day("2026-01-02"), "history"),
        (3, day(loaded_at), "arrival"),
    }


def test_status_suggestions(answer):
    sale = [order(1, "2026-01-01", status="Canceled"), order(2, "2026-01-01")]
    updates = [
        (n, 1, text, None, RUN_DATE)
        for n, text in enumerate(["Canceled", " shipped", "On hold", "Delivered"])
    ]
    assert answer("status_code_suggestions", sale=sale, status_update=updates) == {
        ("Canceled", 1, 1, "Cancelled"),
        (" shipped", 0, 1, "Shipped"),
        ("On hold", 0, 1, None),
    }


def test_orders_per_status(answer):
    sale = [
        order(1, "2026-01-01"),
        order(2, "2026-01-01"),
        order(3, "2026-01-01", status="Lost"),
    ]
    actual = answer(
        "dim_status", sale=sale, status_update=[(1, 1, "Delivered", None, RUN_DATE)]
    )
    expected = {
        "Not sent": 1,
        "Processing": 0,
        "Shipped": 1,
        "Delivered": 1,
        "Cancelled": 0,
    }
    assert {row[1]: row[-1] for row in actual} == expected


def test_spike_after_weeks_without_sales_is_an_anomaly(answer):
    spike_date = day("2026-03-02")
    sale = [
        order(sale_id, str(spike_date + timedelta(sale_id // 5)))
        for sale_id in range(9)
    ]
    actual = answer(
        "daily_sales_anomalies",
        sale=sale,
        sale_products=[line(sale_id) for sale_id in range(9)],
    )
    assert actual == {("Toys", spike_date, 5, 0, 5)}


def test_recovery_restores_lines_of_deleted_customer_and_product(answer):
    actual = answer(
        "fact_sales_recovery",
        sale=[order(n, "2026-01-01", customer=n) for n in (1, 2, 3)],
        sale_products=[line(1), line(1, product=9), line(2), line(3)],
        customer_extracts=[(2, day("2025-12-31"), *ADA_CUSTOMER)],
        product_extracts=[(9, day("2025-12-31"), "Old kite", Decimal(1), 1)],
    )
    assert {row[:3] for row in actual} == {(1, 9, 1), (2, 1, 2)}
