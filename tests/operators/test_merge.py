from datetime import date
from decimal import Decimal

import pytest

from tests.support import row_multiset, rows
from tillhouse.model.store import SALE
from tillhouse.model.warehouse import BRIDGE_ORDER_PRODUCT
from tillhouse.operators.conform import conform
from tillhouse.operators.history import join_as_of
from tillhouse.operators.merge import anti_join, in_range_of, in_values_of, upsert

TODAY = date(2026, 5, 1)


def test_anti_join_keeps_null_keys_and_duplicates_within_batch(spark):
    target_df = spark.sql("VALUES (1), (1), (NULL) AS stored(key)")
    batch_df = spark.sql("VALUES (1), (2), (2), (NULL) AS batch(key)")
    assert row_multiset(anti_join(batch_df, target_df, ["key"])) == {
        (2,): 2,
        (None,): 1,
    }


def test_upsert_overwrites_all_except_preserved_columns(spark):
    target_df = spark.sql(
        "VALUES (1, 'old', 10), (2, 'old', NULL) AS stored(key, value, since)"
    )
    batch_df = spark.sql(
        "VALUES (2, 'new', 30), (3, 'new', 30) AS batch(key, value, since)"
    )
    merged_df = upsert(target_df, batch_df, ["key"], keep=["since"])
    assert rows(merged_df.orderBy("key")) == [
        (1, "old", 10),
        (2, "new", None),
        (3, "new", 30),
    ]


@pytest.mark.parametrize(
    ("narrowing", "batch_filter", "kept"),
    [
        (in_range_of, "key IN (1, 3)", {1, 2, 3}),
        (in_values_of, "key IN (1, 3)", {1, 3}),
        (in_values_of, "key IS NULL OR key = 4", {None, 4}),
        (in_range_of, "false", set()),
        (in_values_of, "false", set()),
    ],
)
def test_pruning_predicates_filter_target_by_batch_keys(
    spark, narrowing, batch_filter, kept
):
    target_df = spark.sql("VALUES (1), (2), (3), (4), (NULL) AS stored(key)")
    assert {
        key
        for (key,) in rows(
            target_df.filter(narrowing(target_df.filter(batch_filter), "key"))
        )
    } == kept


def test_as_of_join_matches_latest_snapshot_on_or_before_event_date(spark):
    events = spark.range(1, 6).selectExpr("1 AS key", "make_date(2026, 1, id) AS day")
    snapshots = spark.sql(
        "VALUES (1, DATE '2026-01-02', 'a'), (1, DATE '2026-01-04', 'b') AS seen(key, seen_on, value)"
    )
    joined_df = join_as_of(events, snapshots, "key", "day", "seen_on", "left").orderBy(
        "day"
    )
    assert [value for (value,) in rows(joined_df, "value")] == [
        None,
        "a",
        "a",
        "b",
        "b",
    ]


def test_conform_applies_defaults_to_missing_columns_and_preserves_nulls(spark):
    batch_df = spark.sql(
        "SELECT 1 AS sale_id, 2 AS customer_id, 3 AS address_id, NULL AS ordered_at"
    )
    assert rows(conform(batch_df, SALE, TODAY)) == [
        (1, None, "Not sent", 2, 3, False, TODAY)
    ]


def test_conform_ignores_input_value_for_computed_column(spark):
    line_df = spark.sql("VALUES (1, 2, 3, -3, 0.3333, 99)")
    batch_df = line_df.toDF(
        "sale_id",
        "product_key",
        "customer_key",
        "amount",
        "price_per_piece",
        "total_amount",
    )
    assert rows(conform(batch_df, BRIDGE_ORDER_PRODUCT), "total_amount") == [
        (Decimal("-0.9999"),)
    ]


def test_conform_rejects_missing_required_column_without_default(spark):
    with pytest.raises(ValueError, match="customer_id is required"):
        conform(spark.sql("SELECT 1 AS sale_id"), SALE, TODAY)
