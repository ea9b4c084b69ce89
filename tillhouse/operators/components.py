"""Connected components for grouping records linked by shared values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import aggregate_for_skew_join
from tillhouse.session import materialise


def group_by_shared_values(
    members: DataFrame, links: DataFrame, member_col: str, value_col: str
) -> DataFrame:
    """Group ``members`` that share a ``value_col`` value in ``links``, directly or transitively.

    Adds ``group_id`` (the group's minimum ``member_col``) and ``group_size``. Members with no shared value
    form singleton groups. Each member is linked only to the minimum member with the same value, so the
    edge count is linear rather than quadratic. ``links`` is read twice.
    """
    min_members = aggregate_for_skew_join(
        links, [value_col], F.min(member_col).alias("a")
    )
    edges = links.join(min_members, value_col).selectExpr("a", f"{member_col} AS b")
    components = connected_components(edges).withColumnRenamed("node", member_col)
    return members.join(components, member_col, "left").withColumns(
        {
            "group_id": F.coalesce("group_id", member_col),
            "group_size": F.expr("coalesce(group_size, 1)"),
        }
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``group_id`` (minimum node) and ``group_size`` per ``node`` in edges ``a, b``, ignoring self-loops."""
    roots = materialise(_find_roots(edges))
    groups = aggregate_for_skew_join(
        roots,
        ["root"],
        F.min("node").alias("group_id"),
        F.count("*").alias("group_size"),
    )
    return roots.join(groups, "root").select("node", "group_id", "group_size")


def _find_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in edges ``a, b`` to a ``root`` that uniquely identifies its component.

    Each iteration contracts every node into the lowest-ranked of itself and its neighbours. Ranking by hash
    removes a constant fraction of the nodes for any graph shape, so a chain of n nodes takes about log n
    iterations over a shrinking edge set (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). The first two iterations rank by id, which immediately collapses a star centred on its
    minimum node.
    """
    mappings = []
    edges = _canonicalise_edges(edges)
    while not edges.isEmpty():
        adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        rank = (
            "{}" if len(mappings) < 2 else f"xxhash64({len(mappings)}, {{}})"
        ).format
        candidates = adjacency.selectExpr(
            "node", f"IF({rank('node')} < {rank('neighbour')}, node, neighbour) AS root"
        )
        mapping = aggregate_for_skew_join(
            candidates, ["node"], F.expr(f"min_by(root, {rank('root')}) AS root")
        )
        mappings.append(mapping)
        edges = _canonicalise_edges(
            edges.join(mapping.toDF("a", "root_a"), "a")
            .join(mapping.toDF("b", "root_b"), "b")
            .selectExpr("root_a AS a", "root_b AS b")
        )

    roots = mappings.pop() if mappings else edges.toDF("node", "root")
    for mapping in reversed(mappings):
        joined = mapping.join(roots.toDF("root", "final_root"), "root", "left")
        roots = joined.selectExpr("node", "coalesce(final_root, root) AS root")
    return roots


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    return materialise(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
