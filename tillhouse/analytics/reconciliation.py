"""Revenue reconciliation between the store tables and the warehouse, and across reporting dates."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import DATE_FROM_KEY_SQL, Period, month_start
from tillhouse.functions.money import LINE_VALUE, percentage, total
from tillhouse.model.spec import TOTAL
from tillhouse.model.store import CUSTOMER, PRODUCT, SALE, SALE_PRODUCTS
from tillhouse.model.warehouse import BRIDGE_ORDER_PRODUCT, FACT_DAILY_SALES, FACT_SALES
from tillhouse.operators.merge import union_all
from tillhouse.operators.skew import salted_join
from tillhouse.sources.tables import Tables
from tillhouse.store.catalogue import with_category
from tillhouse.store.orders import get_orders_with_lines


def revenue_reconciliation(source: Tables, warehouse: Tables) -> DataFrame:
    """Compare line counts and revenue per order month across the source, bridge and fact tables.

    The daily fact contributes revenue only. Lines of undated or missing orders form one row with a null month.
    """

    def aggregate_layer(
        df: DataFrame, layer_name: Column, revenue_col: str
    ) -> DataFrame:
        return df.groupBy("order_month", layer_name.alias("layer")).agg(
            F.count("*").alias("lines"), F.sum(revenue_col).alias("revenue")
        )

    store = source.read(SALE_PRODUCTS)
    bridge = warehouse.read(BRIDGE_ORDER_PRODUCT)
    # The product distinguishes an order's lines, so salting can spread a very large order across partitions.
    lines = union_all(
        [
            store.selectExpr(
                "sale_id",
                "product_id AS product",
                "false AS in_bridge",
                f"{LINE_VALUE} AS total_amount",
            ),
            bridge.selectExpr(
                "sale_id", "product_key AS product", "true AS in_bridge", "total_amount"
            ),
        ]
    )
    order_months = source.read(SALE).select(
        "sale_id", month_start("ordered_at").alias("order_month")
    )
    lines_with_month = salted_join(
        lines, order_months, "sale_id", store.count() + bridge.count(), "left"
    )
    daily = warehouse.read(FACT_DAILY_SALES).selectExpr(
        "*", f"trunc({DATE_FROM_KEY_SQL}, 'month') AS order_month"
    )
    layer_totals = union_all(
        [
            aggregate_layer(
                lines_with_month,
                F.expr("IF(in_bridge, 'bridge', 'store')"),
                "total_amount",
            ),
            aggregate_layer(warehouse.read(FACT_SALES), F.lit("fact"), "total_amount"),
            aggregate_layer(daily, F.lit("daily"), "total_revenue"),
        ]
    )
    metrics = [
        (layer, measure)
        for layer in ("store", "bridge", "fact")
        for measure in ("lines", "revenue")
    ]
    return (
        layer_totals.groupBy("order_month")
        .agg(
            *(
                total(measure, where=f"layer = '{layer}'").alias(f"{layer}_{measure}")
                for layer, measure in metrics
            ),
            total("revenue", where="layer = 'daily'").alias("daily_revenue"),
        )
        .withColumn("unloaded_revenue", F.expr("store_revenue - fact_revenue"))
    )


def unloaded_order_lines(source: Tables, calendar: Period) -> DataFrame:
    """Return the lines that an initial load excludes from the line fact, each with the first matching reason."""
    orders = source.read(SALE).join(
        source.read(CUSTOMER).selectExpr("customer_id", "true AS has_customer"),
        "customer_id",
        "left",
    )
    lines = source.read(SALE_PRODUCTS).join(source.read(PRODUCT), "product_id", "left")
    exclusion_reason = (
        F.when(F.isnull("customer_id"), "no_sale")
        .when(F.isnull("subcategory_id"), "no_product")
        .when(F.expr("NOT has_category"), "no_category")
        .when(F.isnull("has_customer"), "no_customer")
        .when(F.isnull("ordered_at"), "undated")
        .when(~calendar.covers("ordered_at"), "outside_calendar")
    )
    return (
        with_category(lines, source, "left")
        .withColumn("has_category", F.isnotnull("category_name"))
        .join(orders, "sale_id", "left")
        .withColumn("reason", exclusion_reason)
        .filter("reason IS NOT NULL")
        .selectExpr(
            "sale_id",
            "product_id",
            "reason",
            "reason IN ('undated', 'outside_calendar') AS in_bridge",
            f"CAST({LINE_VALUE} AS {TOTAL}) AS total_amount",
        )
    )


def revenue_restatement(source: Tables, as_of: date) -> DataFrame:
    """Return each order month's revenue as known at month end, 30 and 90 days later, and now.

    Shows how long late-arriving orders keep changing a month's totals after close. A metric is null unless
    its cutoff date is before ``as_of``. Undated orders form one row with a null month.
    """

    def null_until_cutoff(days: int, metric: Column) -> Column:
        return F.when(F.date_add(F.last_day("order_month"), days) < as_of, metric)

    def revenue_at_cutoff(days: int) -> Column:
        return null_until_cutoff(
            days, total("order_value", where=f"days_late <= {days}")
        )

    return (
        get_orders_with_lines(source)
        .withColumn("order_month", month_start("ordered_at"))
        .withColumn("days_late", F.datediff("loaded_on", F.last_day("ordered_at")))
        .groupBy("order_month")
        .agg(
            F.count("*").alias("total_orders"),
            null_until_cutoff(0, F.expr("count_if(days_late > 0)")).alias(
                "late_orders"
            ),
            revenue_at_cutoff(0).alias("revenue_at_close"),
            revenue_at_cutoff(30).alias("revenue_after_30_days"),
            revenue_at_cutoff(90).alias("revenue_after_90_days"),
            total("order_value").alias("total_revenue"),
        )
        .withColumn(
            "late_percentage",
            percentage("total_revenue - revenue_at_close", "total_revenue"),
        )
    )
