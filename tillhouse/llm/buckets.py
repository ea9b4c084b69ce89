"""Cluster near-duplicate documents from candidate buckets without an all-pairs comparison per bucket.

Each member is first compared only with its bucket's pivot, the lowest id. This links most near-duplicates to a single
*leader*, however many there are. Comparing members that share a leader cannot change the clusters, so only members
outside a bucket's largest leader group (the majority) still need to be compared with the rest.

Pages generated from one template can create oversized buckets without being near-duplicates. Counting each page's
exclusive elements prunes most of them, and the rest are compared with a second pivot.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import distinct_keys, aggregate_for_skew_join
from tillhouse.session import materialise


def with_representatives(docs: DataFrame) -> DataFrame:
    """Add ``representative``: the lowest ``doc_id`` with the same non-null ``digest``, defaulting to the row's own id."""
    id_ranges = aggregate_for_skew_join(
        docs,
        ["digest"],
        F.min("doc_id").alias("lowest"),
        F.max("doc_id").alias("highest"),
    )
    duplicate_digests = id_ranges.filter("lowest < highest").drop("highest")
    representative = F.when(F.col("doc_id").isNotNull(), F.coalesce("lowest", "doc_id"))
    return (
        docs.join(duplicate_digests, "digest", "left")
        .withColumn("representative", representative)
        .drop("lowest")
    )


def colliding_buckets(members: DataFrame, *order_cols: str) -> DataFrame:
    """Return the ``bucket, doc_id`` rows of multi-member buckets, with each bucket's ``pivot`` and ``size``.

    The pivot is the first member when ordered by ``order_cols``, with ties broken by ``doc_id``.
    """
    pivot = (
        F.min_by("doc_id", F.struct(*order_cols, "doc_id"))
        if order_cols
        else F.min("doc_id")
    )
    buckets = aggregate_for_skew_join(
        members, ["bucket"], pivot.alias("pivot"), F.count("*").alias("size")
    )
    return materialise(
        members.select("bucket", "doc_id").join(buckets.filter("size > 1"), "bucket")
    )


def pivot_links(
    collisions: DataFrame,
    contents: DataFrame,
    is_similar: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return the pivot-member pairs ``a, b`` whose ``content`` values satisfy ``is_similar``."""
    pairs = (
        collisions.filter("doc_id != pivot")
        .selectExpr("pivot AS a", "doc_id AS b")
        .distinct()
    )
    for side in ("b", "a"):
        pairs = pairs.join(
            contents.selectExpr(f"doc_id AS {side}", f"content AS content_{side}"), side
        )
    # Wrapping the predicate in explode prevents pushdown into the join, where Spark cannot evaluate a Python UDF.
    compared_pairs = pairs.select(
        "a",
        "b",
        F.explode(F.array(is_similar(F.col("content_a"), F.col("content_b")))).alias(
            "ok"
        ),
    )
    return materialise(compared_pairs.filter("ok").drop("ok"))


def unresolved_members(collisions: DataFrame, links: DataFrame) -> DataFrame:
    """Return the members of buckets where another link could still merge two clusters.

    Each row includes its ``leader`` and ``in_majority``, which flags the bucket's largest leader group.
    """
    leaders = aggregate_for_skew_join(
        links, ["b"], F.min("a").alias("leader")
    ).withColumnRenamed("b", "doc_id")
    with_leaders = collisions.filter("size > 2 AND doc_id != pivot").join(
        leaders, "doc_id", "left"
    )
    members = with_leaders.select(
        "bucket", "doc_id", F.coalesce("leader", "doc_id").alias("leader")
    ).distinct()
    group_sizes = members.groupBy("bucket", "leader").count()
    majority_leader = F.max(F.struct("count", "leader"))["leader"].alias("largest")
    multi_leader_buckets = aggregate_for_skew_join(
        group_sizes, ["bucket"], majority_leader, F.count("*").alias("leaders")
    ).filter("leaders > 1")
    return members.join(multi_leader_buckets, "bucket").selectExpr(
        "bucket", "doc_id", "leader", "leader = largest AS in_majority"
    )


def oversized_buckets(unsettled: DataFrame, max_minority: int) -> DataFrame:
    """Return each ``bucket`` with more than ``max_minority`` members outside its largest leader group."""
    minority_counts = aggregate_for_skew_join(
        unsettled.filter("NOT in_majority"), ["bucket"], F.count("*").alias("minority")
    )
    return materialise(
        minority_counts.filter(F.col("minority") > max_minority).select("bucket")
    )


def with_exclusive_count(
    members: DataFrame, contents: DataFrame, get_elements: Callable[[Column], Column]
) -> DataFrame:
    """Add ``exclusive``: the number of ``content`` elements found in every member of a leader group and no other group.

    Counts are partially aggregated before the shuffle, so an element common to all members yields one row per task.
    """
    member_contents = contents.join(
        distinct_keys(members, ["doc_id", "leader"]), "doc_id"
    )
    element_stats = (
        member_contents.select(
            "leader", F.explode(get_elements(F.col("content"))).alias("element")
        )
        .groupBy("element")
        .agg(
            F.min("leader").alias("leader"),
            F.max("leader").alias("last_leader"),
            F.count("*").alias("count"),
        )
    )
    by_frequency = (
        element_stats.filter("leader = last_leader")
        .groupBy("leader", "count")
        .agg(F.count("*").alias("exclusive"))
    )
    exclusive_counts = materialise(
        by_frequency.join(
            member_contents.groupBy("leader").count(), ["leader", "count"]
        ).drop("count")
    )
    return members.join(exclusive_counts, "leader", "left").fillna({"exclusive": 0})


def flatten_links(links: DataFrame) -> DataFrame:
    """Return equivalent links that connect each node directly to the lowest id in its connected component."""
    return materialise(
        connected_components(links).selectExpr("group_id AS a", "node AS b")
    )


def in_tiles(unsettled: DataFrame, block_share: Column) -> DataFrame:
    """Assign :func:`unresolved_members` to bounded ``tile``s that pair each minority member with its whole bucket.

    A bucket's minority and majority are each hash-partitioned into blocks, with a member taking up ``block_share`` of
    a block. Minority blocks are numbered first, and each tile pairs one of them with a higher-numbered block.
    """
    share = F.least(block_share, F.lit(1)).cast("decimal(10,9)")
    conditions = {"minor": ~F.col("in_majority"), "major": F.col("in_majority")}
    block_counts = (
        F.ceil(F.sum(F.when(condition, share))).cast("bigint").alias(name)
        for name, condition in conditions.items()
    )
    with_blocks = unsettled.join(
        aggregate_for_skew_join(unsettled, ["bucket"], *block_counts), "bucket"
    ).selectExpr(
        "*",
        "IF(in_majority, minor + pmod(xxhash64(doc_id), major), pmod(xxhash64(doc_id), minor)) AS block",
    )
    tile_expr = "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile"
    return (
        with_blocks.selectExpr(
            "*",
            "explode(sequence(0L, IF(in_majority, minor, minor + major) - 1)) AS other",
        )
        .filter("other != block")
        .selectExpr(tile_expr, "doc_id", "leader", "in_majority")
    )


def with_components(docs: DataFrame, links: DataFrame) -> DataFrame:
    """Replace ``representative`` with ``component_id``, the lowest id reachable through ``links``, and a ``kept`` flag."""
    components = connected_components(links).selectExpr(
        "node AS representative", "group_id"
    )
    component_id = F.coalesce("group_id", "representative")
    return (
        docs.join(components, "representative", "left")
        .withColumns(
            {
                "component_id": component_id,
                "kept": F.col("doc_id").eqNullSafe(component_id),
            }
        )
        .drop("representative", "group_id")
    )
