"""Tests for the shuffle volume and parallelism of jobs."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import permutations
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.shops import make_edge_case_shop
from tests.support import row_multiset, append_export_file, rows, write_export
from tests.test_plans_at_scale import executed_plan_nodes
from tillhouse.defaults import RUN_DATE
from tillhouse.learning import recommendations
from tillhouse.model.store import SALE, SALE_PRODUCTS
from tillhouse.model.warehouse import BRIDGE_ORDER_PRODUCT, FACT_DAILY_SALES, FACT_SALES
from tillhouse.operators import skew
from tillhouse.operators.baskets import frequent_pairs, frequent_itemsets
from tillhouse.operators.centrality import page_rank
from tillhouse.operators.ordering import with_previous
from tillhouse.queries import discover_queries
from tillhouse.sources.tables import ParquetFolder
from tillhouse.warehouse import facts
from tillhouse.warehouse.lines import all_lines
from tillhouse.warehouse.queries import (
    create_live_warehouse,
    create_warehouse_with_dimensions,
)


class ShuffleMetrics(NamedTuple):
    columns: set[str]
    rows: int
    tasks: int


def collect_shuffle_metrics(*dfs: DataFrame) -> list[ShuffleMetrics]:
    return [
        ShuffleMetrics(
            set(node.schema().fieldNames()),
            node.metrics().apply("shuffleRecordsWritten").value(),
            node.numPartitions(),
        )
        for df in dfs
        for node in executed_plan_nodes(df)
        if node.nodeName() == "Exchange"
    ]


def test_recommendations_are_exact_without_shuffling_every_candidate(
    spark, tmp_path, many_tasks, monkeypatch
):
    rng = random.Random(5)
    order_date = date(2026, 1, 1)
    baskets = [
        [sale_id % 5 * 60 + item for item in rng.sample(range(60), 6)]
        for sale_id in range(500)
    ]
    tables = {
        SALE: [
            (sale_id, order_date, "Shipped", sale_id, 1, True, order_date)
            for sale_id in range(500)
        ],
        SALE_PRODUCTS: [
            (sale_id, item, 1, Decimal(1))
            for sale_id, basket in enumerate(baskets)
            for item in basket
        ],
    }
    source = ParquetFolder(spark, write_export(tmp_path, tables))
    support = Counter(item for basket in baskets for item in basket)
    pair_support = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    rules = {
        (a, b): n / support[a] - support[b] / 500
        for (a, b), n in pair_support.items()
        if n * 500 >= 2 * support[a] * support[b]
    }
    expected_scores = []
    for basket in baskets:
        scores = (
            support[b] / 500 + sum(rules.get((a, b), 0) for a in basket) / 6
            for b in support
            if b not in basket
        )
        expected_scores += sorted(scores, reverse=True)[:2]

    recommended = recommendations.recommend_products(
        source, RUN_DATE, count=2, min_orders=1
    )
    assert max(shuffle.rows for shuffle in collect_shuffle_metrics(recommended)) <= len(
        rules
    )
    monkeypatch.setattr(recommendations, "_TILE_ROWS", 8_000)
    for result in (
        recommended,
        recommendations.recommend_products(source, RUN_DATE, count=2, min_orders=1),
    ):
        assert [score for *_, score in sorted(rows(result))] == pytest.approx(
            expected_scores
        )


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames written to Parquet during the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **options):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return written_dfs


def test_page_rank_iteration_does_not_shuffle_basket_rows(spark, many_tasks, written):
    items = (
        spark.range(100_000)
        .selectExpr("id div 5 AS basket", "id % 5 AS item")
        .filter("item <= 1 + basket % 4")
    )
    scores = dict(rows(page_rank(items)))
    assert max(shuffle.rows for shuffle in collect_shuffle_metrics(written[-1])) < 100
    subset = items.filter("basket < 40")
    assert dict(rows(page_rank(subset, block_rows=48))) == pytest.approx(
        scores, rel=2e-3
    )


def test_resumed_load_skips_line_comparison_when_bridge_is_complete(
    spark, awkward, written
):
    source = ParquetFolder(spark, awkward)
    warehouse = create_warehouse_with_dimensions(source)
    facts.load_bridge(source, warehouse)
    written.clear()
    facts.load_bridge_and_line_fact(source, warehouse, RUN_DATE)
    (lines,) = (df for df in written if "product_key" in df.columns)
    assert not any("bridge_order_product" in path for path in lines.inputFiles())
    columns = ["sale_id", "product_id", "amount"]
    assert row_multiset(warehouse.sales_lines(), *columns) == row_multiset(
        create_live_warehouse(spark, awkward).sales_lines(), *columns
    )


@pytest.mark.parametrize("name", ["agg_top_products", "olap_top_products"])
def test_top_products_do_not_shuffle_lines_with_product_name(
    spark, awkward, many_tasks, name
):
    shuffles = collect_shuffle_metrics(discover_queries()[name](spark, awkward))
    assert not any(
        {"product_name", "amount"} <= shuffle.columns for shuffle in shuffles
    )


@pytest.fixture
def more_tasks_than_cores(spark, monkeypatch):
    """Provide a function that lowers ``ROWS_PER_TASK`` so ``row_count`` rows need more tasks than there are cores.

    The function returns that task count, capped at ``row_count``.
    """

    def patch_rows_per_task(row_count: int) -> int:
        num_tasks = spark.sparkContext.defaultParallelism + 5
        monkeypatch.setattr(skew, "ROWS_PER_TASK", max(row_count // num_tasks, 1))
        return min(num_tasks, row_count)

    return patch_rows_per_task


def test_daily_fact_parallelism_scales_with_line_count(
    spark, awkward, written, more_tasks_than_cores
):
    source = ParquetFolder(spark, awkward)
    warehouse = create_warehouse_with_dimensions(source)
    facts.load_line_fact(source, warehouse, RUN_DATE)
    num_tasks = more_tasks_than_cores(2 * warehouse.sales_lines().count())
    facts.refresh_daily_fact(warehouse)
    assert (
        max(shuffle.tasks for shuffle in collect_shuffle_metrics(written[-1]))
        >= num_tasks
    )
    expected = facts.compute_daily_totals(warehouse.sales_lines())
    assert row_multiset(
        warehouse.read(FACT_DAILY_SALES), *expected.columns
    ) == row_multiset(expected)


def test_top_products_per_category_do_not_shuffle_lines_with_product_name(
    spark, awkward, many_tasks, written
):
    discover_queries()["top_products_per_category"](spark, awkward)
    assert not any(
        {"product_name", "amount"} <= shuffle.columns
        for shuffle in collect_shuffle_metrics(*written)
    )


def test_dashboard_groups_by_one_id_at_a_time(spark, awkward, many_tasks):
    for node in executed_plan_nodes(
        discover_queries()["agg_dashboard"](spark, awkward)
    ):
        assert (
            node.nodeName() != "HashAggregate" or node.groupingExpressions().size() <= 2
        )


def test_frequent_pairs_parallelism_scales_with_row_count(spark, more_tasks_than_cores):
    num_tasks = more_tasks_than_cores(600)
    pairs = frequent_pairs(
        spark.range(600).selectExpr("id div 3 AS basket", "id % 3 AS item"), 3
    )
    assert max(shuffle.tasks for shuffle in collect_shuffle_metrics(pairs)) >= num_tasks
    assert sorted(rows(pairs)) == [(0, 1, 200), (0, 2, 200), (1, 2, 200)]


def test_small_frequent_pair_lookup_does_not_shuffle_all_pairs(spark, written):
    itemsets = frequent_itemsets(
        spark.range(600).selectExpr("id div 3 AS basket", "id % 3 AS item"), 3
    )
    assert sorted(rows(itemsets)) == [
        ([0, 1], 200),
        ([0, 1, 2], 200),
        ([0, 2], 200),
        ([1, 2], 200),
    ]
    conditional_baskets = next(
        df for df in written if dict(df.dtypes).get("basket", "").startswith("struct")
    )
    assert not any(
        {"basket", "a", "b"} <= shuffle.columns
        for shuffle in collect_shuffle_metrics(conditional_baskets)
    )


def test_rollup_shuffles_orders_once_for_all_levels(
    spark, awkward, more_tasks_than_cores
):
    expected = row_multiset(discover_queries()["sales_rollup"](spark, awkward))
    more_tasks_than_cores(
        3 * (line_count := create_live_warehouse(spark, awkward).sales_lines().count())
    )
    rollup = discover_queries()["sales_rollup"](spark, awkward)
    assert (
        sum(
            shuffle.rows
            for shuffle in collect_shuffle_metrics(rollup)
            if "sale_id" in shuffle.columns
        )
        == line_count
    )
    assert row_multiset(rollup) == expected


def test_status_statistics_parallelism_scales_with_order_count(
    spark, awkward, more_tasks_than_cores
):
    expected = rows(discover_queries()["olap_status_statistics"](spark, awkward))
    num_tasks = more_tasks_than_cores(ParquetFolder(spark, awkward).read(SALE).count())
    statistics = discover_queries()["olap_status_statistics"](spark, awkward)
    assert (
        max(shuffle.tasks for shuffle in collect_shuffle_metrics(statistics))
        >= num_tasks
    )
    assert rows(statistics) == expected


def test_with_previous_parallelism_scales_with_row_count(spark, more_tasks_than_cores):
    num_tasks = more_tasks_than_cores(600)
    result = with_previous(
        spark.range(600).selectExpr("id", "id div 3 AS key"), "key", ["id"], ["id"]
    )
    assert (
        max(shuffle.tasks for shuffle in collect_shuffle_metrics(result)) >= num_tasks
    )
    assert dict(rows(result, "id", "previous.id")) == {
        n: n - 1 if n % 3 else None for n in range(600)
    }


@pytest.mark.parametrize(
    ("full_tasks", "tasks"), [(202, 200), (1_200, 200), (1_601, 1_601)]
)
def test_repartition_caps_at_bypass_merge_threshold_until_partitions_are_too_large(
    spark, full_tasks, tasks
):
    repartitioned = skew.repartition_by_row_count(
        spark.range(0, 10, 1, 1), ["id"], full_tasks * skew.ROWS_PER_TASK
    )
    assert repartitioned.rdd.getNumPartitions() == max(
        tasks, spark.sparkContext.defaultParallelism
    )


def test_initial_load_join_and_sort_parallelism_scales_with_line_count(
    spark, awkward, written, more_tasks_than_cores
):
    source = ParquetFolder(spark, awkward)
    live = create_live_warehouse(spark, awkward)
    warehouse = create_warehouse_with_dimensions(source)
    num_tasks = more_tasks_than_cores(source.read(SALE_PRODUCTS).count())
    written.clear()
    facts.load_bridge_and_line_fact(source, warehouse, RUN_DATE)
    for column in ("amount", "shipping_status"):
        assert any(
            shuffle.tasks >= num_tasks
            for shuffle in collect_shuffle_metrics(written[0])
            if column in shuffle.columns
        )
    bridge = warehouse.read(BRIDGE_ORDER_PRODUCT)
    assert len(bridge.inputFiles()) > spark.sparkContext.defaultParallelism
    assert set(row_multiset(bridge, "bridge_key").values()) == {1}
    assert row_multiset(bridge, "sale_id", "total_amount") == row_multiset(
        live.read(BRIDGE_ORDER_PRODUCT), "sale_id", "total_amount"
    )
    columns = ["sale_id", "date_key", "status_key", "total_amount"]
    assert row_multiset(warehouse.read(FACT_SALES), *columns) == row_multiset(
        live.read(FACT_SALES), *columns
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_splits_hot_key_and_preserves_rows(
    spark, many_tasks, more_tasks_than_cores, how
):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id END AS key"
    )
    lookup_df = spark.range(20_001).selectExpr(
        "least(id, 19999) AS key", "id AS parent"
    )
    num_tasks = more_tasks_than_cores(30_000)
    joined = skew.salted_join(skewed_df, lookup_df, "key", 30_000, how)
    assert row_multiset(joined) == row_multiset(skewed_df.join(lookup_df, "key", how))
    assert (
        max(row_multiset(joined.select(F.spark_partition_id())).values())
        < 3 * 30_000 / num_tasks
    )


def test_repartition_is_skipped_for_skewed_key(spark, more_tasks_than_cores):
    num_tasks = more_tasks_than_cores(30_000)
    df = spark.range(0, 30_000, 1, 2).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    assert (
        skew.repartition_unless_skewed(df, "id", 30_000).rdd.getNumPartitions()
        >= num_tasks
    )
    assert skew.repartition_unless_skewed(df, "key", 30_000).rdd.getNumPartitions() == 2


def test_key_lookups_too_large_to_broadcast_avoid_sorting(spark, awkward, many_tasks):
    source = ParquetFolder(spark, awkward)
    lines = all_lines(source, create_warehouse_with_dimensions(source), [FACT_SALES])
    sort_orders = [
        node.sortOrder().toString()
        for node in executed_plan_nodes(lines)
        if node.nodeName() == "Sort"
    ]
    assert sort_orders and not any(
        "product_id" in order or "customer_id" in order for order in sort_orders
    )
    columns = ["sale_id", "amount", "price_per_piece"]
    assert row_multiset(lines, *columns) == row_multiset(
        create_live_warehouse(spark, awkward).sales_lines(), *columns
    )


def test_micro_batch_deduplication_parallelism_scales_with_batch_size(
    spark, tmp_path, monkeypatch, more_tasks_than_cores
):
    shop = make_edge_case_shop()
    export = write_export(tmp_path, shop)
    expected = discover_queries()["fact_daily_sales"](spark, export)
    append_export_file(export, SALE_PRODUCTS, shop[SALE_PRODUCTS])
    num_tasks = more_tasks_than_cores(2 * len(shop[SALE_PRODUCTS]))
    partition_counts = []
    original_distinct = type(expected).distinct

    def spy_distinct(df):
        if df.columns == list(SALE_PRODUCTS.columns):
            partition_counts.append(df.rdd.getNumPartitions())
        return original_distinct(df)

    monkeypatch.setattr(type(expected), "distinct", spy_distinct)
    daily_sales = discover_queries()["stream_daily_sales"](spark, export)
    assert min(partition_counts) >= num_tasks
    assert row_multiset(daily_sales) == row_multiset(expected, *daily_sales.columns)
