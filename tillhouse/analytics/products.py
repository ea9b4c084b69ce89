"""Product analytics: rankings, prices, returns and stock."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import latest_date_as_of
from tillhouse.functions.money import (
    LINE_VALUE,
    coalesce_to_zero,
    percentage,
    quotient,
    total,
)
from tillhouse.model.store import PRODUCT, PRODUCT_EXTRACTS, SALE, SALE_PRODUCTS
from tillhouse.model.warehouse import OPEN_END_DATE
from tillhouse.operators.history import join_as_of, build_scd2_history
from tillhouse.operators.ordering import with_row_numbers
from tillhouse.operators.skew import aggregate_for_skew_join
from tillhouse.session import materialise
from tillhouse.sources.tables import Tables
from tillhouse.store.catalogue import with_category
from tillhouse.store.snapshots import list_extract_dates
from tillhouse.warehouse.stored import StarSchema


def top_products_per_category(warehouse: StarSchema, limit: int = 10) -> DataFrame:
    """Return the top products by revenue for each category and quarter, with their share of its revenue.

    Lines are aggregated by key before the dimension join. Each task keeps only its local top ``limit`` rows per group
    before the ranking shuffle.
    """
    group_columns = ["category_name", "year", "quarter"]
    product_sales = materialise(
        warehouse.keyed_lines()
        .groupBy(
            "product_key",
            F.year("full_date").alias("year"),
            F.quarter("full_date").alias("quarter"),
        )
        .agg(F.sum("amount").alias("items"), F.sum("total_amount").alias("revenue"))
        .join(warehouse.catalogue(), "product_key")
        .groupBy(*group_columns, "product_id", "product_name")
        .agg(
            F.sum("items").alias("total_items_sold"),
            F.sum("revenue").alias("total_revenue"),
        )
    )
    rank_window = Window.partitionBy(*group_columns).orderBy(
        F.desc("total_revenue"), "product_id"
    )
    return (
        product_sales.withColumn("product_rank", F.row_number().over(rank_window))
        .filter(F.col("product_rank") <= limit)
        .join(
            product_sales.groupBy(*group_columns).agg(
                F.sum("total_revenue").alias("shelf_revenue")
            ),
            group_columns,
        )
        .select(
            *group_columns,
            "product_rank",
            "product_id",
            "product_name",
            "total_items_sold",
            "total_revenue",
            percentage("total_revenue", "shelf_revenue").alias("revenue_percentage"),
        )
    )


def abc_classes(
    warehouse: StarSchema, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products with positive revenue and return their cumulative revenue share and ABC class.

    A product is in class A if higher-ranked products account for less than ``a_percent`` of revenue, in class B
    if they account for less than ``b_percent``, and in class C otherwise.
    """
    revenues = (
        warehouse.sales_lines()
        .groupBy("product_id")
        .agg(F.sum("total_amount").alias("total_revenue"))
    )
    ranked = with_row_numbers(
        revenues.filter("total_revenue > 0"),
        [F.desc("total_revenue"), "product_id"],
        "product_rank",
        running_totals={"cumulative": "total_revenue"},
    )
    scaled_preceding_revenue = F.expr("100 * (cumulative - total_revenue)")
    overall_revenue = F.col("overall")
    return ranked.withColumn(
        "overall", ranked.select(F.sum("total_revenue")).scalar()
    ).select(
        "product_id",
        "total_revenue",
        "product_rank",
        percentage("cumulative", "overall").alias("cumulative_percentage"),
        F.when(scaled_preceding_revenue < a_percent * overall_revenue, "A")
        .when(scaled_preceding_revenue < b_percent * overall_revenue, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def price_realisation(source: Tables) -> DataFrame:
    """Compare each product's charged prices with the list price in its latest extract as of the order date.

    List prices are constant between extracts, so lines are pre-aggregated by extract interval and charged price
    before the as-of join. This leaves only a few rows, even for a product that appears on every order.
    """
    extracts = source.read(PRODUCT_EXTRACTS)
    sales_by_price = (
        source.read(SALE_PRODUCTS)
        .join(source.read(SALE), "sale_id")
        .groupBy(
            "product_id",
            "price_per_piece",
            latest_date_as_of(list_extract_dates(extracts), by="ordered_at").alias(
                "span"
            ),
        )
        .agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
    )
    list_prices = extracts.select("product_id", "extract_date", "price").distinct()
    return (
        join_as_of(sales_by_price, list_prices, "product_id", "span", "extract_date")
        .groupBy("product_id")
        .agg(
            F.sum("lines").alias("line_count"),
            total("lines", where="price_per_piece < price").alias("discounted_lines"),
            total("amount * price").alias("list_revenue"),
            total(LINE_VALUE).alias("actual_revenue"),
        )
        .withColumn(
            "discount_percentage",
            percentage("list_revenue - actual_revenue", "list_revenue"),
        )
    )


def stock_cover(source: Tables, as_of: date) -> DataFrame:
    """Return each product's days of stock cover, based on its sales rate in the 90 days before ``as_of``."""
    orders = source.read(SALE).filter(F.col("ordered_at") < as_of)
    demand = (
        source.read(SALE_PRODUCTS)
        .join(orders, "sale_id")
        .groupBy("product_id")
        .agg(
            total(
                "amount", where=f"ordered_at >= DATE '{as_of - timedelta(days=90)}'"
            ).alias("items_sold_90d"),
            F.expr("max(ordered_at) FILTER (WHERE amount > 0) AS last_sold_on"),
        )
    )
    return (
        source.read(PRODUCT)
        .select("product_id", "stock")
        .join(demand, "product_id", "left")
        .withColumns(coalesce_to_zero("items_sold_90d"))
        .withColumn(
            "days_of_cover",
            quotient("90L * greatest(stock, 0)", "greatest(items_sold_90d, 0)"),
        )
    )


def price_history(source: Tables) -> DataFrame:
    """Build an SCD Type 2 history of list prices from the extracts, with the change from each previous price."""
    prices = (
        source.read(PRODUCT_EXTRACTS)
        .select("product_id", "extract_date", "price")
        .distinct()
    )
    history_window = Window.partitionBy("product_id").orderBy("start_date")
    return (
        build_scd2_history(
            prices, "product_id", "extract_date", F.col("price"), OPEN_END_DATE
        )
        .withColumn("previous_price", F.lag("price").over(history_window))
        .withColumn(
            "change_percentage", percentage("price - previous_price", "previous_price")
        )
        .select(
            "product_id",
            "start_date",
            "end_date",
            "is_current",
            "price",
            "previous_price",
            "change_percentage",
        )
    )


def return_rates(source: Tables) -> DataFrame:
    """Compute items sold, items returned (negative amounts) and product and category return rates per ordered product.

    Products that are missing from the catalogue or have no resolvable category are grouped under a null category.
    """
    count_columns = ("items_sold", "items_returned")
    product_totals = (
        source.read(SALE_PRODUCTS)
        .groupBy("product_id")
        .agg(
            total("amount", where="amount > 0").alias("items_sold"),
            (-total("amount", where="amount < 0")).alias("items_returned"),
            (-total(LINE_VALUE, where="amount < 0")).alias("returned_value"),
        )
    )
    categorised = with_category(
        product_totals.join(source.read(PRODUCT), "product_id", "left"), source, "left"
    )
    output_columns = ("product_id", "category_name", *count_columns, "returned_value")
    # Wrap the category name in a struct to make the join null-safe.
    products = materialise(
        categorised.select(*output_columns, F.struct("category_name").alias("category"))
    )
    category_totals = aggregate_for_skew_join(
        products,
        ["category"],
        *(F.sum(name).alias(f"category_{name}") for name in count_columns),
    )
    return products.join(category_totals, "category").select(
        *output_columns,
        percentage("items_returned", "items_sold").alias("return_percentage"),
        percentage("category_items_returned", "category_items_sold").alias(
            "category_return_percentage"
        ),
    )
