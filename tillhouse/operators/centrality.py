"""PageRank on the item co-occurrence graph of ``basket, item`` rows, with one edge per basket two items share.

Let ``share`` be an item's score divided by its weighted degree, ``weight``. The scores solve the linear system::

    weight * share - damping * (sum of the neighbours' shares, once per edge) = (1 - damping) / node_count

The graph is undirected, so the system is symmetric and can be solved by the conjugate gradient method. This converges
in a few iterations, even when disconnected components would make power iteration take a hundred.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import block_count, aggregate_for_skew_join
from tillhouse.session import materialise

# Approximate number of rows per block. Limits task memory without affecting the result.
BLOCK_ROWS = 4_000_000

_BASKETS_PER_PACK = 16_384


def page_rank(
    items: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute the PageRank ``score`` of each non-isolated ``item``, with a relative error of at most ``tolerance``."""
    basket_sizes = aggregate_for_skew_join(
        items, ["basket"], F.expr("count(*) - 1 AS others")
    ).filter("others > 0")
    n_blocks = block_count(items, block_rows)
    block_id = F.expr(
        f"IF(others < {block_rows // 16}, int(pmod(xxhash64(basket), {n_blocks})), NULL)"
    )
    members = materialise(items.join(basket_sizes, "basket")).withColumn(
        "block", block_id
    )
    block_totals = members.groupBy("item", "block").agg(
        F.sum("others").alias("weight"), F.count("*").alias("baskets")
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("weight", "baskets"))
    nodes = materialise(
        block_totals.groupBy("item").agg(
            *sum_exprs, F.collect_list("block").alias("blocks")
        )
    )
    node_count, total_weight = nodes.agg(F.count("*"), F.sum("weight")).first()
    if not node_count:
        return nodes.selectExpr("item", "0D AS score")

    propagate = _build_basket_propagator(members, n_blocks)
    teleport_prob = (1 - damping) / node_count
    weight = F.col("weight")
    residual = F.col("residual")
    direction = F.col("direction")
    nodes = nodes.withColumns(
        {
            "share": F.lit(1 / total_weight),
            "residual": teleport_prob - (1 - damping) * weight / total_weight,
            "direction": F.lit(0.0),
        }
    )
    # Either condition bounds the relative error of every score. The second is met sooner around high-degree items.
    error_bound = tolerance / (1 + tolerance)
    residual_converged = F.max(F.abs(residual)) <= error_bound * teleport_prob
    scaled_residual_converged = F.max(F.abs(residual) / weight) <= error_bound * (
        1 - damping
    ) * F.min("share")
    prev_norm = float("inf")
    while True:
        converged, norm = nodes.agg(
            residual_converged | scaled_residual_converged, F.sum(residual**2 / weight)
        ).first()
        if converged:
            return nodes.selectExpr("item", "share * weight AS score")
        nodes = nodes.withColumn(
            "direction", residual / weight + norm / prev_norm * direction
        )
        nodes = materialise(_with_matvec_product(nodes, propagate(nodes), damping))
        step_size = norm / nodes.selectExpr("sum(direction * effect)").first()[0]
        updates = {
            "share": F.col("share") + step_size * direction,
            "residual": residual - step_size * F.col("effect"),
        }
        nodes = nodes.withColumns(updates)
        prev_norm = norm


def _with_matvec_product(
    nodes: DataFrame, basket_sums: DataFrame, damping: float
) -> DataFrame:
    """Add ``effect``, the product of the system matrix and the ``direction`` vector."""
    item_sums = basket_sums.groupBy("item").agg(F.sum("pot").alias("received"))
    product = F.expr("weight * direction") - damping * F.expr(
        "received - baskets * direction"
    )
    return nodes.join(item_sums, "item").withColumn("effect", product).drop("received")


def _build_basket_propagator(
    members: DataFrame, n_blocks: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a function mapping nodes to ``item, pot`` rows: partial sums of ``direction`` over each item's baskets.

    Edges are never materialised. Values are summed per basket and sent back to its items, so the cost is linear in
    the row count regardless of basket size. Baskets are packed into blocks once, so each iteration shuffles one
    value per item and block. Baskets too large for a block use a row-level join distributed across tasks.
    """

    def group_by_block(df: DataFrame):
        return df.repartition(n_blocks, "block").groupBy("block")

    grouped_members = group_by_block(members.select("block", "basket", "item").dropna())
    packs = materialise(
        grouped_members.applyInArrow(
            _pack_baskets, "block int, sizes binary, places binary"
        )
    )
    oversized_members = members.filter("block IS NULL")
    has_oversized = not oversized_members.isEmpty()

    def propagate(nodes: DataFrame) -> DataFrame:
        values = nodes.selectExpr("explode(blocks) AS block", "item", "direction")
        output_schema = nodes.selectExpr("item", "direction AS pot").schema
        basket_sums = (
            group_by_block(packs)
            .cogroup(group_by_block(values))
            .applyInArrow(_sum_baskets_in_block, output_schema)
        )
        if not has_oversized:
            return basket_sums
        oversized_sums = aggregate_for_skew_join(
            oversized_members.join(nodes, "item"),
            ["basket"],
            F.sum("direction").alias("pot"),
        )
        return basket_sums.unionByName(
            oversized_members.join(oversized_sums, "basket").select("item", "pot")
        )

    return propagate


def _pack_baskets(members: pa.Table) -> pa.Table:
    """Encode a block's baskets as binary arrays of ``sizes`` and ``places`` (indices into its sorted distinct items)."""
    members = members.sort_by("basket")
    item_indices = (
        pc.index_in(members["item"], pc.unique(members["item"]).sort())
        .to_numpy()
        .astype(np.int32)
    )
    sizes = (
        pc.value_counts(members["basket"]).field("counts").to_numpy().astype(np.int32)
    )
    split_points = np.arange(_BASKETS_PER_PACK, len(sizes), _BASKETS_PER_PACK)
    return pa.table(
        {
            "block": members["block"][: len(split_points) + 1],
            "sizes": [pack.tobytes() for pack in np.split(sizes, split_points)],
            "places": [
                pack.tobytes()
                for pack in np.split(item_indices, np.cumsum(sizes)[split_points - 1])
            ],
        }
    )


def _sum_baskets_in_block(packs: pa.Table, values: pa.Table) -> pa.Table:
    values = values.sort_by("item")
    sizes, item_indices = (
        np.frombuffer(b"".join(packs[name].to_pylist()), np.int32)
        for name in ("sizes", "places")
    )
    basket_sums = np.add.reduceat(
        values["direction"].to_numpy()[item_indices], np.cumsum(sizes) - sizes
    )
    return pa.table(
        {
            "item": values["item"],
            "pot": np.bincount(item_indices, basket_sums.repeat(sizes), len(values)),
        }
    )
