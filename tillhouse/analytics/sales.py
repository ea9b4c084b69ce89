"""Sales aggregations by product hierarchy, calendar period and region."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import Period, latest_date_as_of, month_start
from tillhouse.functions.money import coalesce_to_zero, percentage, quotient, total
from tillhouse.model.spec import TOTAL
from tillhouse.model.store import ADDRESS, CUSTOMER_EXTRACTS
from tillhouse.operators.history import join_as_of
from tillhouse.operators.skew import repartition_by_row_count
from tillhouse.session import materialise
from tillhouse.sources.tables import Tables
from tillhouse.store.orders import get_orders_with_lines
from tillhouse.store.snapshots import list_extract_dates
from tillhouse.warehouse.customers import UNKNOWN_LOCATION
from tillhouse.warehouse.stored import StarSchema

_CALENDAR_LEVELS = ("year", "quarter", "month")


def sales_rollup(warehouse: StarSchema) -> DataFrame:
    """Aggregate sales at three product levels crossed with four calendar levels, with exact distinct counts.

    Rolled-up columns are null. Twelve grouping sets with two distinct counts would expand every line
    into 36 rows. Instead, all measures are made additive over months and then rolled up.
    """
    category_cols = ["category_name", "subcategory_name"]
    input_cols = [
        *category_cols,
        "customer_id",
        "sale_id",
        "amount",
        "total_amount",
        "is_paid",
    ]
    lines = materialise(
        warehouse.customer_lines().select(
            *input_cols, month_start("full_date").alias("order_month")
        )
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("total_items_sold", "total_revenue", "paid_revenue")
    ]
    monthly_sums = (
        lines.groupBy("order_month", *category_cols)
        .agg(
            F.sum("amount").alias("total_items_sold"),
            F.sum("total_amount").alias("total_revenue"),
            total("total_amount", where="is_paid").alias("paid_revenue"),
        )
        .groupingSets(
            [["order_month", *category_cols[:depth]] for depth in range(3)],
            "order_month",
            *category_cols,
        )
        .agg(*sum_exprs)
    )
    unique_customers = (
        F.when(F.isnotnull("month"), F.sum("new_in_month"))
        .when(F.isnotnull("quarter"), F.sum("new_in_quarter"))
        .when(F.isnotnull("year"), F.sum("new_in_year"))
        .otherwise(F.sum("new_at_all"))
    )
    return (
        monthly_sums.unionByName(
            _monthly_counts(lines, category_cols), allowMissingColumns=True
        )
        .selectExpr(
            "*", *(f"{level}(order_month) AS {level}" for level in _CALENDAR_LEVELS)
        )
        .groupingSets(
            [[*category_cols, *_CALENDAR_LEVELS[:n]] for n in range(4)],
            *category_cols,
            *_CALENDAR_LEVELS,
        )
        .agg(
            F.sum("orders").alias("total_orders"),
            unique_customers.alias("unique_customers"),
            *sum_exprs,
        )
    )


def _monthly_counts(lines: DataFrame, category_cols: list[str]) -> DataFrame:
    """Count orders and first-seen customers for each enclosing period, per month and product level.

    Both counts are additive over months: an order belongs to one month, and a customer counts towards a
    quarter, a year or the overall total only in their first active month of that period.

    Lines are repartitioned by customer and month before being expanded to the three product levels, so they
    can be deduplicated by order and counted without another shuffle.
    """
    partition_cols = ["customer_id", "order_month"]
    stack_sql = "stack(3, 0, NULL, NULL, 1, {0}, NULL, 2, {0}, {1}) AS (depth, {0}, {1})".format(
        *category_cols
    )
    orders_per_customer = (
        repartition_by_row_count(lines, partition_cols, 3 * lines.count())
        .selectExpr(*partition_cols, "sale_id", stack_sql)
        .groupBy(*partition_cols, "sale_id", "depth", *category_cols)
        .count()
        .groupBy(*category_cols, "customer_id", "order_month")
        .agg(F.count("*").alias("orders"))
    )
    last_seen = F.lag("order_month").over(
        Window.partitionBy("customer_id", *category_cols).orderBy("order_month")
    )
    return (
        orders_per_customer.withColumn("last_seen", last_seen)
        .groupBy(*category_cols, "order_month")
        .agg(
            F.sum("orders").alias("orders"),
            F.expr("count_if(last_seen IS NULL) AS new_at_all"),
            *(
                F.expr(
                    f"count_if(last_seen IS NULL OR last_seen < trunc(order_month, '{level}')) AS new_in_{level}"
                )
                for level in _CALENDAR_LEVELS
            ),
        )
    )


def category_monthly_growth(warehouse: StarSchema) -> DataFrame:
    """Return gap-filled monthly revenue per category, with year-to-date totals and growth rates.

    Month-over-month and year-over-year growth are null where the baseline is not positive or predates all sales.
    """
    monthly_revenue = materialise(
        warehouse.sales_lines()
        .groupBy("category_name", month_start("full_date").alias("order_month"))
        .agg(F.sum("total_amount").alias("revenue"))
    )
    months = monthly_revenue.selectExpr(
        "sequence(min(order_month), max(order_month), INTERVAL 1 MONTH)"
    ).scalar()
    category_months = (
        monthly_revenue.select("category_name").distinct().withColumn("months", months)
    )
    window = Window.partitionBy("category_name").orderBy("order_month")
    ytd_window = Window.partitionBy("category_name", F.year("order_month")).orderBy(
        "order_month"
    )
    return (
        category_months.select(
            "category_name", F.explode("months").alias("order_month")
        )
        .join(monthly_revenue, ["category_name", "order_month"], "left")
        .withColumns(coalesce_to_zero("revenue"))
        .withColumns(
            {
                "month_ago": F.lag("revenue").over(window),
                "year_ago": F.lag("revenue", 12).over(window),
            }
        )
        .select(
            "category_name",
            "order_month",
            "revenue",
            F.sum("revenue").over(ytd_window).alias("ytd_revenue"),
            percentage("revenue - month_ago", "greatest(month_ago, 0)").alias(
                "mom_percentage"
            ),
            percentage("revenue - year_ago", "greatest(year_ago, 0)").alias(
                "yoy_percentage"
            ),
        )
    )


def sales_by_region_at_order_time(source: Tables) -> DataFrame:
    """Aggregate yearly sales by the customer's country and state as of the order date.

    Uses the default address in the customer's latest extract as of that date, not the shipping address. Orders
    between two extracts are pre-aggregated before the as-of join to avoid skew from hot keys such as guest accounts.
    """
    extracts = source.read(CUSTOMER_EXTRACTS)
    address_history = extracts.select(
        "customer_id", "extract_date", "default_address_id"
    ).distinct()
    addresses = source.read(ADDRESS).selectExpr(
        "address_id AS default_address_id", "country", "state"
    )
    latest_extract_date = latest_date_as_of(
        list_extract_dates(extracts), by="ordered_at"
    )
    order_totals = (
        get_orders_with_lines(source)
        .filter("ordered_at IS NOT NULL")
        .groupBy(
            "customer_id",
            F.year("ordered_at").alias("year"),
            latest_extract_date.alias("span"),
        )
        .agg(F.count("*").alias("orders"), F.sum("order_value").alias("revenue"))
    )
    region_history = address_history.join(addresses, "default_address_id", "left")
    return (
        join_as_of(
            order_totals, region_history, "customer_id", "span", "extract_date", "left"
        )
        .fillna(UNKNOWN_LOCATION, ["country", "state"])
        .groupBy("year", "country", "state")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.countDistinct("customer_id").alias("unique_customers"),
            F.sum("revenue").alias("total_revenue"),
        )
    )


def price_volume_decomposition(warehouse: StarSchema, base_year: int) -> DataFrame:
    """Decompose each category's revenue change from ``base_year`` to the next year into four additive effects.

    For a product sold in both years, ``volume_effect`` is the quantity change at the base year's average price
    and ``price_effect`` is the residual. Other products count as ``new_products`` or ``lost_products``.
    """
    product_totals = (
        warehouse.sales_lines()
        .filter(
            Period(date(base_year, 1, 1), date(base_year + 1, 12, 31)).covers(
                "full_date"
            )
        )
        .withColumn("in_base", F.year("full_date") == base_year)
        .groupBy("category_name", "product_id")
        .agg(
            total("amount", where="in_base").alias("base_items"),
            total("total_amount", where="in_base").alias("base_revenue"),
            total("amount", where="NOT in_base").alias("items"),
            total("total_amount", where="NOT in_base").alias("revenue"),
        )
        .withColumn("change", F.expr("revenue - base_revenue"))
        .withColumn(
            "by_volume",
            quotient("(items - base_items) * base_revenue", "base_items").cast(TOTAL),
        )
    )
    sold_in_both_years = "base_items > 0 AND items > 0"
    return product_totals.groupBy("category_name").agg(
        total("base_revenue").alias("base_revenue"),
        total("by_volume", where=sold_in_both_years).alias("volume_effect"),
        total("change - by_volume", where=sold_in_both_years).alias("price_effect"),
        total("change", where="base_items <= 0").alias("new_products"),
        total("change", where="base_items > 0 AND items <= 0").alias("lost_products"),
        total("revenue").alias("revenue"),
    )
