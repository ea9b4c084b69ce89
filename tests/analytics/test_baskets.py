from decimal import Decimal

import pytest

from tests.support import rows, write_export
from tillhouse.analytics import queries
from tillhouse.model.store import SALE_PRODUCTS


@pytest.fixture(scope="module")
def export(tmp_path_factory) -> str:
    """Thirty orders of products 2, 9 and 10, each with a return of product 5 and a zero quantity of product 6."""
    amounts = {10: 1, 9: 3, 2: 1, 5: -1, 6: 0}
    lines = [
        (sale_id, product, amount, Decimal(1))
        for sale_id in range(30)
        for product, amount in amounts.items()
    ]
    return write_export(
        tmp_path_factory.mktemp("baskets"),
        {SALE_PRODUCTS: [*lines, (99, 7, 1, Decimal(1))]},
    )


def test_frequent_itemsets_list_products_in_numeric_order(spark, export):
    expected = {("2,9", 2, 30), ("2,10", 2, 30), ("9,10", 2, 30), ("2,9,10", 3, 30)}
    assert set(rows(queries.frequent_product_sets(spark, export))) == expected


def test_only_copurchased_products_are_ranked(spark, export):
    expected = [(product, 2, pytest.approx(1 / 3)) for product in (2, 9, 10)]
    assert sorted(rows(queries.product_copurchase_rank(spark, export))) == expected
