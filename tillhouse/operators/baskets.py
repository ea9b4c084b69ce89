"""Exact co-occurrence analysis over distinct ``basket, item`` rows.

A basket of n items has about n * n / 2 pairs, so one oversized basket can dominate the cost. Instead of being capped
or dropped, baskets are handled by size:

* An *ordinary* basket has at most ``TILE_SIZE`` items, and its pairs are enumerated directly.
* A *large* basket is split into tiles of that size, which are distributed across tasks.
* A *huge* basket has more pairs than the input has rows. Its pairs are not enumerated: it is only probed for
  candidate pairs, which still gives an exact result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.merge import union_all
from tillhouse.operators.skew import (
    distinct_keys,
    repartition_by_row_count,
    aggregate_for_skew_join,
)
from tillhouse.session import materialise

# Baskets with more items than this are large. Limits the work per join key without affecting the result.
TILE_SIZE = 512


def item_support(items: DataFrame) -> DataFrame:
    """Return the ``support`` of each ``item``: the number of baskets that contain it."""
    return aggregate_for_skew_join(items, ["item"], F.count("*").alias("support"))


def frequent_pairs(
    items: DataFrame, min_support: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the pairs ``a < b`` that co-occur in at least ``min_support`` baskets, with their ``support``."""
    return _filter_by_support(
        _pair_occurrences(items, min_support, tile_size), ["a", "b"], min_support
    )


def frequent_itemsets(
    items: DataFrame, min_support: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return itemsets of two or more items found in at least ``min_support`` baskets, as sorted ``items`` arrays.

    Itemsets grow by one item per pass, by joining frequent itemsets within a basket that differ only in their last
    item. Each itemset starts with the item that is in the fewest frequent pairs, so a very popular item only extends
    itemsets and its neighbours never have to be combined pairwise.
    """
    frequent_items = materialise(
        items.join(
            item_support(items).filter(F.col("support") >= min_support),
            "item",
            "left_semi",
        )
    )
    occurrences = _pair_occurrences(frequent_items, min_support, tile_size)
    pairs = materialise(_filter_by_support(occurrences, ["a", "b"], min_support))
    itemsets_by_size = [pairs.selectExpr("array(a, b) AS items", "support")]

    degrees = aggregate_for_skew_join(
        pairs.selectExpr("explode(array(a, b)) AS item"), ["item"], F.count("*")
    )
    oriented_pairs = materialise(
        pairs.join(degrees.toDF("a", "partners_a"), "a")
        .join(degrees.toDF("b", "partners_b"), "b")
        .selectExpr(
            "a",
            "b",
            "IF(partners_a <= partners_b, a, b) AS head",
            "IF(head = a, b, a) AS item",
        )
    )
    basket_itemsets = occurrences.join(oriented_pairs, ["a", "b"]).selectExpr(
        "basket", "array(head) AS prefix", "item"
    )
    while not itemsets_by_size[-1].isEmpty():
        prefix_groups = materialise(
            basket_itemsets.selectExpr("struct(basket, prefix) AS basket", "item")
        )
        candidates = _generate_pairs(
            prefix_groups, _large_baskets(prefix_groups, tile_size)
        ).selectExpr(
            "basket.basket", "array_append(basket.prefix, a) AS prefix", "b AS item"
        )
        itemsets = materialise(
            _filter_by_support(candidates, ["prefix", "item"], min_support)
        )
        itemsets_by_size.append(
            itemsets.selectExpr(
                "array_sort(array_append(prefix, item)) AS items", "support"
            )
        )
        basket_itemsets = candidates.join(itemsets, ["prefix", "item"], "left_semi")
    return union_all(itemsets_by_size)


def neighbour_counts(items: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Count the distinct ``neighbours`` that share a basket with each ``item``, omitting items that have none.

    Items in the same set of huge baskets reach the same items through them. Reachable items are computed once
    per such equivalence class, so the cost of a single huge basket is linear in its size rather than quadratic.
    """

    def build_edges(df: DataFrame) -> DataFrame:
        return (
            _generate_pairs(df, large_baskets)
            .select("a", "b")
            .distinct()
            .selectExpr("stack(2, a, b, b, a) AS (item, b)")
        )

    large_baskets = _large_baskets(items, tile_size)
    huge_baskets = _huge_baskets(items, large_baskets)
    if huge_baskets is None:
        return build_edges(items).groupBy("item").agg(F.count("*").alias("neighbours"))

    huge_basket_items = materialise(items.join(huge_baskets, "basket", "left_semi"))
    basket_set_hash = F.expr(
        "struct(bit_xor(xxhash64(1, basket)), bit_xor(xxhash64(2, basket))) AS a"
    )
    item_classes = materialise(huge_basket_items.groupBy("item").agg(basket_set_hash))
    class_baskets = materialise(
        huge_basket_items.join(item_classes, "item").select("basket", "a").distinct()
    )
    class_tiles = class_baskets.groupBy("basket").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles_a")
    )
    tile_counts = materialise(
        class_tiles.join(
            huge_baskets.selectExpr("basket", "tiles AS tiles_b"), "basket"
        )
    )
    reachable_items = materialise(
        _tiled_join(
            class_baskets, huge_basket_items.withColumnRenamed("item", "b"), tile_counts
        )
        .drop("basket")
        .distinct()
    )

    huge_basket_degrees = item_classes.join(
        aggregate_for_skew_join(
            reachable_items, ["a"], F.expr("count(*) - 1 AS neighbours")
        ),
        "a",
    )
    other_edges = build_edges(items.join(huge_baskets, "basket", "left_anti"))
    uncounted_edges = other_edges.join(item_classes, "item", "left").join(
        reachable_items, ["a", "b"], "left_anti"
    )
    return (
        huge_basket_degrees.select("item", "neighbours")
        .unionByName(uncounted_edges.selectExpr("item", "1L AS neighbours"))
        .groupBy("item")
        .agg(F.sum("neighbours").alias("neighbours"))
    )


def _filter_by_support(
    occurrences: DataFrame, columns: list[str], min_support: int
) -> DataFrame:
    return (
        occurrences.groupBy(*columns)
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") >= min_support)
    )


def _pair_occurrences(items: DataFrame, min_support: int, tile_size: int) -> DataFrame:
    """Return ``basket, a, b`` rows that include every occurrence of each pair meeting ``min_support``.

    For each item, up to ``min_support - 1`` of its largest huge baskets are deferred. A frequent pair is still
    generated from the smallest basket it shares, and only these candidates are looked up in the deferred baskets.
    """
    large_baskets = _large_baskets(items, tile_size)
    huge_baskets = _huge_baskets(items, large_baskets)
    if huge_baskets is None:
        return _generate_pairs(items, large_baskets)

    huge_basket_items = items.join(huge_baskets, "basket")
    largest_first = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    ranked = huge_basket_items.withColumn("place", F.row_number().over(largest_first))
    deferred_items = materialise(
        ranked.filter(F.col("place") < min_support).select("basket", "item")
    )
    remaining_items = materialise(
        items.join(deferred_items, ["basket", "item"], "left_anti")
    )
    generated_pairs = materialise(
        _generate_pairs(remaining_items, _large_baskets(remaining_items, tile_size))
    )
    candidates = distinct_keys(generated_pairs, ["a", "b"])

    def probe_deferred(side: str, other_side: str, other_items: DataFrame) -> DataFrame:
        probes = candidates.join(deferred_items.withColumnRenamed("item", side), side)
        return probes.join(
            other_items.withColumnRenamed("item", other_side),
            ["basket", other_side],
            "left_semi",
        )

    return union_all(
        [
            generated_pairs,
            probe_deferred("a", "b", huge_basket_items),
            probe_deferred("b", "a", remaining_items),
        ]
    )


def _large_baskets(items: DataFrame, tile_size: int) -> DataFrame | None:
    """Return the ``size`` and number of ``tiles`` of each large ``basket``, or None if there are none."""
    sizes = (
        items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > tile_size)
    )
    large_baskets = materialise(
        sizes.withColumn("tiles", F.ceil(F.col("size") / tile_size))
    )
    return None if large_baskets.isEmpty() else large_baskets


def _huge_baskets(
    items: DataFrame, large_baskets: DataFrame | None
) -> DataFrame | None:
    """Return the large baskets with more pairs than ``items`` has rows, or None if there are none."""
    if large_baskets is None:
        return None
    huge_baskets = large_baskets.filter(F.col("size") ** 2 / 2 > items.count())
    return None if huge_baskets.isEmpty() else huge_baskets


def _generate_pairs(items: DataFrame, large_baskets: DataFrame | None) -> DataFrame:
    tile_counts = (
        None
        if large_baskets is None
        else large_baskets.selectExpr("basket", "tiles AS tiles_a", "tiles AS tiles_b")
    )
    return _tiled_join(
        items.withColumnRenamed("item", "a"),
        items.withColumnRenamed("item", "b"),
        tile_counts,
    ).filter("a < b")


def _tiled_join(
    left: DataFrame, right: DataFrame, tile_counts: DataFrame | None
) -> DataFrame:
    """Join ``basket, a`` with ``basket, b``, salting each basket in ``tile_counts`` over ``tiles_a * tiles_b`` keys.

    Each task also counts the pairs it generates, so the number of input rows per task is bounded.
    """
    row_count = right.count()
    if tile_counts is None:
        return repartition_by_row_count(left, ["basket"], row_count).join(
            repartition_by_row_count(right, ["basket"], row_count), "basket"
        )
    join_keys = ["basket", "tile_a", "tile_b"]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        replicated = df.join(tile_counts, "basket", "left").selectExpr(
            "basket",
            side,
            f"pmod(xxhash64({side}), coalesce(tiles_{side}, 1)) AS tile_{side}",
            f"explode(sequence(0, coalesce(tiles_{other_side}, 1) - 1)) AS tile_{other_side}",
        )
        return repartition_by_row_count(replicated, join_keys, row_count)

    return (
        assign_tiles(left, "a", "b")
        .join(assign_tiles(right, "b", "a"), join_keys)
        .select("basket", "a", "b")
    )
