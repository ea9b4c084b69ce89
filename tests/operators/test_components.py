import random

from tests.support import row_multiset, rows
from tillhouse.operators.components import group_by_shared_values


def test_connected_components_match_brute_force(spark):
    rng = random.Random(5)
    edges = [
        (rng.randrange(-50, 150), rng.choice([None, *range(120)])) for _ in range(220)
    ]
    groups = [{member} for member in range(-50, 150)]
    for shared_value in range(120):
        connected_ids = {member for member, value in edges if value == shared_value}
        merged = set().union(*(group for group in groups if group & connected_ids))
        groups = [*(group for group in groups if not group & connected_ids), merged]

    result_df = group_by_shared_values(
        spark.range(-50, 150),
        spark.createDataFrame(edges, "id bigint, value int"),
        "id",
        "value",
    )
    assert sorted(rows(result_df)) == sorted(
        (member, min(group), len(group)) for group in groups for member in group
    )


def test_handles_long_chain_and_hot_key(spark):
    chain_df = spark.range(3000).selectExpr("id", "explode(array(id, id + 1)) AS value")
    hot_key_df = spark.range(3000, 20_000).selectExpr("id", "-1L AS value")
    result_df = group_by_shared_values(
        spark.range(20_001), chain_df.unionByName(hot_key_df), "id", "value"
    )
    assert row_multiset(result_df, "group_id", "group_size") == {
        (0, 3000): 3000,
        (3000, 17_000): 17_000,
        (20_000, 1): 1,
    }
