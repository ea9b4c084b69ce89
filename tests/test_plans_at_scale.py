"""Tests for physical plan properties that determine whether a query scales to large inputs."""

import re
from collections.abc import Iterator
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.shops import make_edge_case_shop
from tests.support import rows, write_export
from tillhouse.ingest import entities
from tillhouse.ingest.records import parse_records
from tillhouse.ingest.verdicts import with_verdict
from tillhouse.model.store import PRODUCT, SALE, SALE_PRODUCTS
from tillhouse.operators.merge import in_range_of, in_values_of
from tillhouse.operators.skew import flag_first, aggregate_for_skew_join
from tillhouse.queries import discover_queries
from tillhouse.sources.database import Database
from tillhouse.sources.tables import ParquetFolder
from tillhouse.store.queries import ORDERS_BY_MONTH

# Scale down the AQE thresholds so kilobytes behave like gigabytes, without forcing skew join optimization.
SMALL_THRESHOLDS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.shuffle.partitions": 16,
}


@pytest.fixture
def plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})

    def get_plan_text(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_plan_text


@pytest.fixture
def skewed(spark, many_tasks, configure) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    configure(SMALL_THRESHOLDS)
    return spark.range(0, 150_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


@pytest.fixture(scope="module")
def hot_order(tmp_path_factory) -> str:
    """Write an export in which order 0 has a third of the 90,000 order lines, and return its path."""
    order_date = date(2026, 5, 5)
    product_ids = range(30_000)
    tables = {
        PRODUCT: [
            (i, None, f"Product {i}", "", Decimal(1), 0, 1 + i % 5) for i in product_ids
        ],
        SALE: [
            (sale_id, order_date, "Shipped", 1 + sale_id % 30, 1, True, order_date)
            for sale_id in range(20_001)
        ],
        SALE_PRODUCTS: [
            (
                1 + line % 20_000 if line < 60_000 else 0,
                line % 30_000,
                1,
                Decimal(line * 7919 % 100_003) / 100,
            )
            for line in range(90_000)
        ],
    }
    return write_export(tmp_path_factory.mktemp("hot"), make_edge_case_shop() | tables)


def executed_plan_nodes(df: DataFrame) -> Iterator:
    """Execute the DataFrame and yield the nodes of its final physical plan."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        yield (node := stack.pop())
        children = node.children()
        is_stage = node.nodeName().endswith("QueryStage")
        stack += (
            [node.plan()] if is_stage else map(children.apply, range(children.size()))
        )


@pytest.mark.parametrize("name", discover_queries(["reports"]))
def test_report_preaggregates_or_splits_skewed_order(
    spark, hot_order, many_tasks, configure, name
):
    configure(SMALL_THRESHOLDS)
    nodes = list(executed_plan_nodes(discover_queries()[name](spark, hot_order)))
    split_ids = {
        node.child().id()
        for node in nodes
        if node.nodeName() == "AQEShuffleRead" and node.hasSkewedPartition()
    }
    for stage in (
        node
        for node in nodes
        if node.nodeName() == "ShuffleQueryStage" and node.id() not in split_ids
    ):
        if "sale_id" in stage.outputPartitioning().toString():
            sizes = sorted(stage.mapStats().get().bytesByPartitionId())
            assert sizes[-1] < max(2 * sizes[len(sizes) // 2], 32_000)


def test_small_delivery_does_not_shuffle_stored_orders_or_lines(
    spark, hot_order, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    csv_lines = ["0,29999,1,1.00", "20000,0,1,1.00", "20001,0,1,1.00"]
    lines = spark.createDataFrame(
        [
            ("sale_products", "sale_products.csv", line_no, text)
            for line_no, text in enumerate(csv_lines, 2)
        ],
        ["entity", "file_name", "line_no", "line_text"],
    )
    records = parse_records(lines, entities.SALE_PRODUCTS)
    validated = with_verdict(
        records, entities.SALE_PRODUCTS, ParquetFolder(spark, hot_order)
    )
    shuffles = (
        node for node in executed_plan_nodes(validated) if node.nodeName() == "Exchange"
    )
    assert max(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    ) <= len(csv_lines)
    assert rows(validated.orderBy("line_no"), "verdict") == [
        ("already_stored",),
        ("accepted",),
        ("no_parent",),
    ]


@pytest.mark.parametrize("name", discover_queries(["reports"]))
def test_report_needs_no_broadcast_cross_join_python_udf_or_window(
    spark, awkward, many_tasks, plan, name
):
    plan_text = plan(discover_queries()[name](spark, awkward))
    assert not re.search("Broadcast|CartesianProduct|Python|Window", plan_text)


def test_report_pushes_down_date_filter_and_prunes_columns_and_tables(
    spark, awkward, plan
):
    plan_text = plan(discover_queries()["agg_dashboard"](spark, awkward))
    assert "GreaterThanOrEqual(ordered_at,2025-01-01)" in plan_text
    assert not re.search(
        "description|email|shipping_status|store_status_update", plan_text
    )


def test_batch_lookup_prunes_month_partitions_and_pushes_down_id_range(
    spark, awkward, plan
):
    database = Database.scratch(spark)
    batch = database.append(
        ORDERS_BY_MONTH, ParquetFolder(spark, awkward).read(SALE)
    ).filter("sale_id IN (400, 402)")
    batch_filter = in_values_of(batch, "order_month") & in_range_of(batch, "sale_id")
    plan_text = plan(database.read(ORDERS_BY_MONTH).filter(batch_filter))
    assert (
        re.search(r"PartitionFilters: \[[^]]*2025-03-01", plan_text)
        and "LessThanOrEqual(sale_id,402)" in plan_text
    )


def test_join_with_aggregate_splits_skewed_partition(skewed, plan):
    joined = skewed.join(
        aggregate_for_skew_join(skewed, ["key"], F.min("id").alias("first")), "key"
    ).agg(F.expr("sum(id - first)"))
    joined.collect()
    assert "skew=true" in plan(joined)


def test_flag_first_redistributes_hot_key_from_single_partition(skewed):
    flagged = flag_first(skewed.repartition("key"), ["key"], ["id"], "is_first")
    per_task = (
        flagged.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), F.max("is_first"))
    )
    assert max(size for _, size, _ in per_task.collect()) < 15_000
