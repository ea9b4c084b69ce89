"""Target leakage tests: changing only the held-out outcomes must not change any prediction."""

from datetime import date, timedelta

import pytest

from tests.shops import make_edge_case_shop
from tests.support import rows, write_export
from tillhouse.defaults import FORECAST_HISTORY, SCORING_START
from tillhouse.learning import queries
from tillhouse.model.store import (
    PRODUCT,
    PRODUCT_EXTRACTS,
    SALE,
    SALE_PRODUCTS,
    STATUS_UPDATE,
)

SHOP = make_edge_case_shop()


def sale_ids_since(start_date: date) -> set[int]:
    return {
        sale_id
        for sale_id, ordered_at, *_ in SHOP[SALE]
        if ordered_at and ordered_at >= start_date
    }


def update_rows(table, key_column: str, ids: set[int], **updates) -> dict:
    """Return ``{table: rows}``, applying the per-column ``updates`` to rows whose ``key_column`` is in ``ids``."""

    def update_row(row: tuple) -> tuple:
        return tuple(
            updates[name](value) if name in updates else value
            for name, value in zip(table.columns, row)
        )

    return {
        table: [
            update_row(row) if row[table.columns.index(key_column)] in ids else row
            for row in SHOP[table]
        ]
    }


@pytest.fixture
def assert_unmoved(spark, tmp_path):
    def check(
        query, keys: list[str], prediction_col: str, overrides: dict, shop: dict = SHOP
    ) -> None:
        before, after = (
            {
                row[:-1]: row[-1]
                for row in rows(
                    query(spark, write_export(tmp_path / name, tables)),
                    *keys,
                    prediction_col
                )
            }
            for name, tables in (("before", shop), ("after", shop | overrides))
        )
        assert before and None not in before.values()
        assert after == pytest.approx(before)

    return check


def test_payment_risk(assert_unmoved):
    overrides = update_rows(
        SALE,
        "sale_id",
        sale_ids_since(SCORING_START),
        is_paid=lambda paid: not paid,
        shipping_status=repr,
    )
    assert_unmoved(
        queries.unpaid_order_risk, ["sale_id"], "unpaid_probability", overrides
    )


def test_delivery_time(assert_unmoved):
    def make_deliveries(holdout_delay_days: int) -> dict:
        orders = [(sale_id, day) for sale_id, day, *_ in SHOP[SALE] if day]
        delays = {
            sale_id: holdout_delay_days if day >= SCORING_START else sale_id % 9
            for sale_id, day in orders
        }
        return {
            STATUS_UPDATE: [
                (sale, sale, "Delivered", day + timedelta(delays[sale]), day)
                for sale, day in orders
            ]
        }

    shop = SHOP | make_deliveries(1)
    assert_unmoved(
        queries.delivery_days_estimate,
        ["sale_id"],
        "predicted_days",
        make_deliveries(50),
        shop,
    )


def test_demand(assert_unmoved):
    holdout_ids = sale_ids_since(FORECAST_HISTORY.last + timedelta(1))
    overrides = update_rows(
        SALE_PRODUCTS, "sale_id", holdout_ids, amount=lambda amount: amount + 500
    )
    assert_unmoved(
        queries.category_demand_forecast,
        ["category_name", "full_date"],
        "forecast_items",
        overrides,
    )


def test_recommendations(assert_unmoved):
    overrides = update_rows(
        SALE_PRODUCTS,
        "sale_id",
        sale_ids_since(SCORING_START),
        product_id=lambda product: product + 1,
    )
    assert_unmoved(
        queries.product_recommendations,
        ["customer_id", "product_id"],
        "score",
        overrides,
    )


def test_categories(assert_unmoved):
    shop = SHOP | {
        PRODUCT_EXTRACTS: [row for row in SHOP[PRODUCT_EXTRACTS] if row[0] <= 20]
    }
    overrides = update_rows(
        PRODUCT,
        "product_id",
        set(range(21, 31)),
        subcategory_id=lambda subcategory: subcategory + 1,
    )
    assert_unmoved(
        queries.product_category_suggestion,
        ["product_id"],
        "predicted_category",
        overrides,
        shop,
    )
