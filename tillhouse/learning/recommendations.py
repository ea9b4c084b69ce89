"""Recommend products to each customer using association rules and popularity."""

from datetime import date
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.baskets import products_bought_together
from tillhouse.model.store import SALE, SALE_PRODUCTS
from tillhouse.operators.merge import union_all
from tillhouse.operators.ordering import with_row_numbers
from tillhouse.operators.skew import (
    block_count,
    repartition_by_row_count,
    aggregate_for_skew_join,
)
from tillhouse.session import materialise
from tillhouse.sources.tables import Tables

_RANKS_PER_BLOCK = 10_000

# Approximate rows per tile on each side (owned products and rules). Bounds task memory without affecting results.
_TILE_ROWS = 1_000_000


def recommend_products(
    source: Tables,
    cutoff_date: date,
    count: int = 10,
    min_orders: int = 10,
    min_lift: float = 2.0,
) -> DataFrame:
    """Return the top ``count`` products each customer has not bought, based on orders before ``cutoff_date``.

    A product's ``score`` estimates the probability that it is in the customer's next order: its share of all orders
    (support), plus the mean excess over that share in orders containing one of the customer's products. Products
    with no matching association rule score only their share, so only the most popular need to be considered. The
    result is therefore the exact top-k over the whole catalogue, although most products are never scored.

    To filter out chance co-occurrences, a rule requires a product pair with at least ``min_orders`` shared orders
    and a lift of at least ``min_lift``. To tune both, backtest with an earlier ``cutoff_date``.
    """
    orders = source.read(SALE).filter(F.col("ordered_at") < cutoff_date)
    purchases = materialise(
        source.read(SALE_PRODUCTS)
        .filter("amount > 0")
        .join(orders, "sale_id")
        .select("sale_id", "customer_id", "product_id", "amount")
    )
    owned = materialise(purchases.select("customer_id", "product_id").distinct())
    customers = materialise(
        aggregate_for_skew_join(
            owned, ["customer_id"], F.count("*").alias("products_owned")
        )
    )
    popularity = _popularity(purchases)

    shares = popularity.selectExpr("product_id AS suggested", "share")
    rules = materialise(
        _association_rules(purchases, min_orders, min_lift).join(shares, "suggested")
    )
    rule_candidates = _top_rule_candidates(owned, rules, count)
    popular_candidates = _candidate_popularity_ranks(customers, count).join(
        popularity, "popularity_rank"
    )
    candidates = [
        rule_candidates,
        popular_candidates.selectExpr(
            "customer_id", "product_id", "share", "0D AS excess"
        ),
    ]
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        union_all(candidates)
        .groupBy("customer_id", "product_id")
        .agg((F.max("share") + F.sum("excess")).alias("score"))
        .join(owned, ["customer_id", "product_id"], "left_anti")
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("product_rank"),
            "product_id",
            "score",
        )
        .filter(F.col("product_rank") <= count)
    )


def _popularity(purchases: DataFrame) -> DataFrame:
    """Compute each product's ``share`` of all orders and its ``popularity_rank``."""
    order_count = purchases.select(F.countDistinct("sale_id")).scalar()
    shares = (
        purchases.groupBy("product_id")
        .count()
        .select("product_id", (F.col("count") / order_count).alias("share"))
    )
    return with_row_numbers(shares, [F.desc("share"), "product_id"], "popularity_rank")


def _association_rules(
    purchases: DataFrame, min_orders: int, min_lift: float
) -> DataFrame:
    """Return ``product_id`` -> ``suggested`` rules, where ``excess`` is confidence minus the consequent's support."""
    return (
        products_bought_together(purchases, min_orders)
        .selectExpr(
            "stack(2, product_a, product_b, confidence_a, product_b, product_a, confidence_b)"
            " AS (product_id, suggested, confidence)",
            "lift",
        )
        .filter(F.col("lift") >= min_lift)
        .selectExpr("product_id", "suggested", "confidence * (1 - 1 / lift) AS excess")
    )


def _top_rule_candidates(owned: DataFrame, rules: DataFrame, count: int) -> DataFrame:
    """Return ``share`` and mean ``excess`` for the rule-based candidates for each customer's top ``count``.

    A best seller has many buyers and many rules, so a direct join would far outgrow the purchases. Scores are instead
    aggregated locally, in tiles partitioned by customer and suggested product. A tile has every rule contributing
    to a score, so a product outside the tile's top ``count`` cannot be in the customer's overall top ``count``.
    """
    num_blocks = block_count(owned, _TILE_ROWS)
    num_parts = 1 + rules.count() // _TILE_ROWS
    tiled_owned = owned.filter("customer_id IS NOT NULL").selectExpr(
        "*",
        f"int(pmod(xxhash64(customer_id), {num_blocks})) AS block",
        f"explode(sequence(0, {num_parts - 1})) AS part",
    )
    tiled_rules = rules.selectExpr(
        "*",
        f"explode(sequence(0, {num_blocks - 1})) AS block",
        f"int(pmod(xxhash64(suggested), {num_parts})) AS part",
    )
    keys = ["block", "part"]
    left, right = (
        df.repartition(num_blocks * num_parts, *keys).groupBy(*keys)
        for df in (tiled_owned, tiled_rules)
    )
    return left.cogroup(right).applyInArrow(
        lambda owned, rules: _top_candidates_in_tile(owned, rules, count),
        "customer_id bigint, product_id bigint, share double, excess double",
    )


def _top_candidates_in_tile(owned: pa.Table, rules: pa.Table, count: int) -> pa.Table:
    owned = owned.sort_by([("customer_id", "ascending"), ("product_id", "ascending")])
    rules = rules.sort_by("product_id")
    customers, customer_offsets = np.unique(
        owned["customer_id"].to_numpy(), return_index=True
    )
    antecedents, rule_offsets = np.unique(
        rules["product_id"].to_numpy(), return_index=True
    )
    products, first_rows, consequents = np.unique(
        rules["suggested"].to_numpy(), return_index=True, return_inverse=True
    )
    shares = rules["share"].to_numpy()[first_rows]
    consequents, excesses = (
        np.split(values, rule_offsets[1:])
        for values in (consequents, rules["excess"].to_numpy())
    )
    antecedent_indices, consequent_indices = (
        pc.index_in(owned["product_id"], pa.array(ids)).fill_null(-1).to_numpy()
        for ids in (antecedents, products)
    )

    # The extra last slot is a sentinel (index -1) for owned products that no rule suggests.
    excess_sums = np.zeros(len(products))
    last_position = np.zeros(len(products) + 1, np.int64)
    row_counts = np.zeros(len(customers), np.int64)
    selected = [last_position[:0]]
    selected_excesses = [excess_sums[:0]]
    for customer_index, (start, stop) in enumerate(
        pairwise([*customer_offsets, len(owned)])
    ):
        matched = [
            index for index in antecedent_indices[start:stop].tolist() if index >= 0
        ]
        if not matched:
            continue
        suggested = np.concatenate([consequents[index] for index in matched])
        np.add.at(
            excess_sums,
            suggested,
            np.concatenate([excesses[index] for index in matched]) / (stop - start),
        )
        last_position[suggested] = positions = np.arange(len(suggested))
        last_position[consequent_indices[start:stop]] = -1
        candidates = suggested[last_position[suggested] == positions]
        if len(candidates) > count:
            scores = shares[candidates] + excess_sums[candidates]
            # Also keep products with a negative excess, or the popularity fallback would score their full share.
            candidates = candidates[
                (scores >= np.partition(scores, -count)[-count])
                | (excess_sums[candidates] < 0)
            ]
        row_counts[customer_index] = len(candidates)
        selected.append(candidates)
        selected_excesses.append(excess_sums[candidates])
        excess_sums[suggested] = 0
    selected = np.concatenate(selected)
    columns = [
        customers.repeat(row_counts),
        products[selected],
        shares[selected],
        np.concatenate(selected_excesses),
    ]
    return pa.table(columns, names=["customer_id", "product_id", "share", "excess"])


def _candidate_popularity_ranks(customers: DataFrame, count: int) -> DataFrame:
    """Generate enough top popularity ranks per customer to cover ``count`` products they have not bought.

    Ranks are split into blocks to avoid skew, so a customer who owns most of the catalogue is spread over many tasks.
    """
    max_rank = f"products_owned + {count}"
    blocks = customers.selectExpr(
        "*", f"explode(sequence(1, {max_rank}, {_RANKS_PER_BLOCK})) AS first_rank"
    )
    ranks = (
        f"sequence(first_rank, least(first_rank + {_RANKS_PER_BLOCK - 1}, {max_rank}))"
    )
    row_count = customers.selectExpr(f"coalesce(sum({max_rank}), 0)").first()[0]
    return repartition_by_row_count(
        blocks, ["customer_id", "first_rank"], row_count
    ).selectExpr("customer_id", f"explode({ranks}) AS popularity_rank")
