"""Market basket analysis. A basket contains the products in an order that have a positive amount."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.baskets import (
    frequent_pairs,
    frequent_itemsets,
    item_support,
    neighbour_counts,
)
from tillhouse.operators.centrality import page_rank
from tillhouse.session import run_concurrently


def products_bought_together(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` baskets, with confidence and lift."""
    items = _basket_items(lines)
    support = item_support(items)
    basket_count = items.select(F.countDistinct("basket")).scalar()
    return (
        frequent_pairs(items, min_orders)
        .toDF("product_a", "product_b", "pair_orders")
        .join(support.toDF("product_a", "orders_a"), "product_a")
        .join(support.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "pair_orders",
            "orders_a",
            "orders_b",
            F.expr("pair_orders / orders_a AS confidence_a"),
            F.expr("pair_orders / orders_b AS confidence_b"),
            (
                F.expr("double(pair_orders)")
                * basket_count
                / F.expr("double(orders_a) * orders_b")
            ).alias("lift"),
        )
    )


def frequent_product_sets(lines: DataFrame, min_orders: int = 30) -> DataFrame:
    """Return itemsets of two or more products that occur in at least ``min_orders`` baskets."""
    return frequent_itemsets(_basket_items(lines), min_orders).selectExpr(
        "array_join(items, ',') AS product_ids",
        "size(items) AS set_size",
        "support AS order_count",
    )


def copurchase_rank(lines: DataFrame) -> DataFrame:
    """Return each product's degree and weighted PageRank in the co-purchase graph."""
    items = _basket_items(lines)
    degrees, ranks = run_concurrently(
        lines.sparkSession,
        [partial(neighbour_counts, items), partial(page_rank, items)],
    )
    return degrees.join(ranks, "item").toDF("product_id", "linked_products", "score")


def _basket_items(lines: DataFrame) -> DataFrame:
    return lines.filter("amount > 0").selectExpr(
        "sale_id AS basket", "product_id AS item"
    )
