"""Test the basket operators against brute force. A tile size of 4 exercises the large-basket code paths on small baskets."""

import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest

from tests.support import rows
from tillhouse.operators.baskets import (
    frequent_pairs,
    frequent_itemsets,
    neighbour_counts,
)
from tillhouse.operators.centrality import page_rank
from tillhouse.session import materialise


@pytest.fixture(scope="module")
def baskets() -> list[set[int]]:
    rng = random.Random(3)
    small_baskets = [
        set(rng.sample(range(30), rng.randint(1, 5))) | rng.choice([set(), {7}])
        for _ in range(60)
    ]
    large_baskets = [set(range(30)), set(range(5, 35))]
    repeated_baskets = [{40, 41, 42, 43, 7}] * 4
    return [*small_baskets, *large_baskets, *repeated_baskets, {-1, 2**40}, {99}]


@pytest.fixture(scope="module")
def items(spark, baskets):
    pairs = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return materialise(spark.createDataFrame(pairs, "basket bigint, item bigint"))


def brute_force_itemsets(baskets, size: int, min_support: int) -> dict[tuple, int]:
    counts = Counter(
        itemset for basket in baskets for itemset in combinations(sorted(basket), size)
    )
    return {
        itemset: support
        for itemset, support in counts.items()
        if support >= min_support
    }


@pytest.mark.parametrize(
    ("tile_size", "min_support"), [(512, 3), (4, 1), (4, 2), (4, 3)]
)
def test_frequent_pairs(items, baskets, tile_size, min_support):
    expected = [
        (*pair, support)
        for pair, support in brute_force_itemsets(baskets, 2, min_support).items()
    ]
    assert sorted(rows(frequent_pairs(items, min_support, tile_size))) == sorted(
        expected
    )


@pytest.mark.parametrize("tile_size", [512, 4])
def test_frequent_itemsets(items, baskets, tile_size):
    expected = [
        (list(itemset), support)
        for size in range(2, 7)
        for itemset, support in brute_force_itemsets(baskets, size, 4).items()
    ]
    assert max(len(itemset) for itemset, _ in expected) == 5
    assert sorted(rows(frequent_itemsets(items, 4, tile_size))) == sorted(expected)


@pytest.mark.parametrize("tile_size", [512, 4])
def test_neighbour_counts(items, baskets, tile_size):
    expected = Counter(
        item for pair in brute_force_itemsets(baskets, 2, 1) for item in pair
    )
    assert dict(rows(neighbour_counts(items, tile_size))) == expected


def test_page_rank_matches_exact_solution_within_tolerance(items, baskets):
    vertices = sorted(
        {item for basket in baskets if len(basket) > 1 for item in basket}
    )
    weights = np.zeros((len(vertices), len(vertices)))
    for basket in baskets:
        for a, b in permutations(basket, 2):
            weights[vertices.index(a), vertices.index(b)] += 1
    coefficients = np.eye(len(vertices)) - 0.85 * weights / weights.sum(axis=0)
    exact_ranks = np.linalg.solve(
        coefficients, np.full(len(vertices), 0.15 / len(vertices))
    )
    assert dict(rows(page_rank(items))) == pytest.approx(
        dict(zip(vertices, exact_ranks)), rel=1e-3
    )


def test_skewed_basket_is_not_self_joined(spark):
    """One basket holds a third of all rows; self-joining its 200,000 items would produce twenty billion pairs."""
    skewed_basket_df = spark.range(200_000).selectExpr("-1L AS basket", "id AS item")
    two_item_baskets_df = spark.range(400_000).selectExpr(
        "id div 2 AS basket", "id % 200000 AS item"
    )
    items = materialise(skewed_basket_df.unionByName(two_item_baskets_df))
    assert rows(frequent_pairs(items, 3), "count(*)", "max(b - a)", "max(support)") == [
        (100_000, 1, 3)
    ]
    assert rows(neighbour_counts(items).groupBy("neighbours").count()) == [
        (199_999, 200_000)
    ]
