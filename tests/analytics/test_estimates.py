"""Compare approximate queries with exact results, on a sample large enough to make the sketches lossy."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from tests.support import rows, run_sql
from tillhouse.analytics import queries
from tillhouse.store.duckdb_sql import ORDER_LINES
from tillhouse.streaming.queries import approx_most_ordered_products
from tillhouse.warehouse.duckdb_sql import FACT_LINES


@pytest.fixture(params=["awkward", "sample"])
def export(request, awkward, samples) -> str:
    return awkward if request.param == "awkward" else str(samples / "sf0.1")


def test_unique_customers(spark, export):
    sql = f"""SELECT order_month, category_name, count(*), count(DISTINCT customer_id)
              FROM (SELECT *, date_trunc('month', ordered_at)::DATE AS order_month FROM {FACT_LINES})
              GROUP BY CUBE (order_month, category_name)"""
    exact = {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05, abs=2))
        for row in run_sql(sql, export).fetchall()
    }
    assert {
        row[:2]: row[2:] for row in rows(queries.approx_unique_customers(spark, export))
    } == exact


def test_category_overlap(spark, export):
    sql = f"SELECT category_name, list(customer_id) FROM {FACT_LINES} GROUP BY 1"
    customers = dict(run_sql(sql, export).fetchall())
    actual = sorted(rows(queries.approx_category_overlap(spark, export)))
    assert [row[:2] for row in actual] == list(combinations(sorted(customers), 2))
    for a, b, union, overlap in actual:
        exact = len({*customers[a], *customers[b]}), len(
            set(customers[a]) & set(customers[b])
        )
        assert (union, overlap) == pytest.approx(
            exact, abs=max(2, 0.05 * exact[0])
        ) and 0 <= overlap <= union


def test_order_value_quantiles(spark, export):
    sql = f"""SELECT date_trunc('month', ordered_at)::DATE, list(value ORDER BY value)
              FROM (SELECT ordered_at, sum(value) AS value FROM {ORDER_LINES} GROUP BY sale_id, ordered_at)
              WHERE ordered_at IS NOT NULL GROUP BY 1"""
    order_values = dict(run_sql(sql, export).fetchall())
    actual = rows(queries.approx_order_value_quantiles(spark, export))
    assert {row[0]: row[1] for row in actual} == {
        month: len(values) for month, values in order_values.items()
    }
    for month, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(order_values[month], estimate)
            max_rank = bisect_right(order_values[month], estimate)
            assert (
                min_rank < max_rank
                and min_rank / count <= quantile + 0.002
                and max_rank / count >= quantile - 0.002
            )


def test_most_ordered_products(spark, export):
    exact = dict(
        run_sql(
            "SELECT product_id, count(*) FROM store_sale_products GROUP BY 1", export
        ).fetchall()
    )
    total = sum(exact.values())
    actual = {
        row[0]: row[1:] for row in rows(approx_most_ordered_products(spark, export))
    }
    assert {
        product for product, count in exact.items() if count >= total / 1000
    } <= actual.keys()
    for product, counts in actual.items():
        assert exact[product] >= 0.0008 * total and counts == (
            pytest.approx(exact[product], abs=total / 5000),
            total,
        )
