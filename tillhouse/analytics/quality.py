"""Data quality checks for issues that pass record-level validation at load time."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import Period, date_key
from tillhouse.functions.money import LINE_VALUE, coalesce_to_zero, total
from tillhouse.functions.statuses import STATUS_CODES
from tillhouse.model.store import SALE, SALE_PRODUCTS, STATUS_UPDATE
from tillhouse.model.warehouse import DIM_CATEGORY, FACT_DAILY_SALES
from tillhouse.operators.skew import aggregate_for_skew_join
from tillhouse.session import materialise
from tillhouse.sources.tables import Tables

# Maximum delay between order date and load date. A gap of a year or more is treated as a typo in the order date.
_MAX_DELAY_DAYS = 364

# Maximum Levenshtein distance for a status match. Any two known codes are more than twice this far apart.
_MAX_EDIT_DISTANCE = 2


def order_date_corrections(source: Tables) -> DataFrame:
    """Return orders with a missing or implausible date, each with a ``proposed_date`` and its ``basis``.

    Such orders are left out of the fact tables or reported in the wrong year. A date after the load date, or a year
    or more before it, keeps its month and day and moves to the only plausible year (``other_year``). A missing date
    is imputed from the earliest plausible status update (``history``), falling back to the load date (``arrival``).
    """

    def is_plausible(date_column: str) -> str:
        return f"datediff(loaded_on, {date_column}) BETWEEN 0 AND {_MAX_DELAY_DAYS}"

    orders = source.read(SALE).select("sale_id", "ordered_at", "loaded_on")
    invalid_orders = materialise(
        orders.filter(f"ordered_at IS NULL OR NOT {is_plausible('ordered_at')}")
    )
    updates = source.read(STATUS_UPDATE).select("sale_id", "update_date").distinct()
    first_updates = (
        updates.join(invalid_orders.filter("ordered_at IS NULL"), "sale_id")
        .filter(is_plausible("update_date"))
        .groupBy("sale_id")
        .agg(F.min("update_date").alias("first_update"))
    )
    month_offset = 12 * (F.year("loaded_on") - F.year("ordered_at"))
    load_year_date = F.add_months("ordered_at", month_offset)
    prior_year_date = F.add_months("ordered_at", month_offset - 12)
    corrected_date = F.when(
        load_year_date <= F.col("loaded_on"), load_year_date
    ).otherwise(prior_year_date)
    basis = F.when(F.isnotnull("ordered_at"), "other_year").when(
        F.isnotnull("first_update"), "history"
    )
    return invalid_orders.join(first_updates, "sale_id", "left").select(
        *orders.columns,
        F.coalesce(corrected_date, "first_update", "loaded_on").alias("proposed_date"),
        basis.otherwise("arrival").alias("basis"),
    )


def status_code_suggestions(source: Tables) -> DataFrame:
    """Return each unrecognised status value with its occurrence counts and a suggested status code.

    ``suggested_code`` is null unless the trimmed value is within two edits of a known code, ignoring case.
    """
    order_statuses = source.read(SALE).selectExpr(
        "shipping_status AS status_text", "true AS on_order"
    )
    update_statuses = source.read(STATUS_UPDATE).selectExpr(
        "status_change AS status_text", "false AS on_order"
    )
    normalised = F.lower(F.trim("status_text"))
    fuzzy_matches = (
        F.when(
            F.levenshtein(normalised, F.lit(code.lower()), _MAX_EDIT_DISTANCE) >= 0,
            code,
        )
        for code in STATUS_CODES
    )
    return (
        order_statuses.unionByName(update_statuses)
        .filter(~F.col("status_text").isin(STATUS_CODES))
        .groupBy("status_text")
        .agg(
            F.expr("count_if(on_order) AS order_count"),
            F.expr("count_if(NOT on_order) AS update_count"),
        )
        .withColumn("suggested_code", F.coalesce(*fuzzy_matches))
    )


def duplicate_orders(source: Tables) -> DataFrame:
    """Return orders that have the same customer, address, date and lines as an order with a lower id.

    Orders have no business key, so resending a file with any change duplicates them. Lines are compared by an
    order-independent 128-bit digest that supports partial aggregation, which avoids collecting each order's lines.
    """
    line_columns = "product_id, amount, price_per_piece"
    order_digests = (
        source.read(SALE_PRODUCTS)
        .groupBy("sale_id")
        .agg(
            total(LINE_VALUE).alias("order_value"),
            F.expr(f"bit_xor(xxhash64(1, {line_columns})) AS digest_high"),
            F.expr(f"bit_xor(xxhash64(2, {line_columns})) AS digest_low"),
        )
    )
    dedup_key = F.struct(
        "customer_id",
        "address_id",
        "ordered_at",
        "order_value",
        "digest_high",
        "digest_low",
    )
    orders = materialise(
        source.read(SALE)
        .join(order_digests, "sale_id")
        .select("sale_id", dedup_key.alias("identity"))
    )
    groups = aggregate_for_skew_join(
        orders,
        ["identity"],
        F.min("sale_id").alias("original_sale_id"),
        F.count("*").alias("copies"),
    )
    return (
        orders.join(groups.filter("copies > 1"), "identity")
        .filter("sale_id != original_sale_id")
        .select(
            "sale_id",
            "original_sale_id",
            "identity.customer_id",
            "identity.ordered_at",
            "identity.order_value",
        )
    )


def daily_sales_anomalies(
    warehouse: Tables, period: Period, lookback_weeks: int = 8, z_threshold: int = 4
) -> DataFrame:
    """Return days when a category's order count is an outlier against that weekday in the prior ``lookback_weeks``.

    A drop often means a missing file, and a spike a duplicate load or a promotion. Days missing from the daily fact
    table count as 0. Variance is floored at the Poisson variance to avoid false positives in low-volume categories.
    """
    dates = F.explode(F.sequence(F.lit(period.first), F.lit(period.last))).alias(
        "full_date"
    )
    category_dates = warehouse.read(DIM_CATEGORY).select(
        "category_key", "category_name", dates
    )
    baseline_window = (
        Window.partitionBy("category_key", F.dayofweek("full_date"))
        .orderBy("full_date")
        .rowsBetween(-lookback_weeks, -1)
    )
    actual = F.col("total_orders")
    expected = F.col("expected_orders")
    variance = F.greatest(
        F.col("mean_square") - expected * expected, expected, F.lit(1)
    )
    return (
        category_dates.withColumn("date_key", date_key("full_date"))
        .join(warehouse.read(FACT_DAILY_SALES), ["date_key", "category_key"], "left")
        .withColumns(coalesce_to_zero("total_orders"))
        .withColumns(
            {
                "expected_orders": F.avg(actual).over(baseline_window),
                "mean_square": F.avg(actual**2).over(baseline_window),
            }
        )
        .filter(F.col("full_date") >= period.first + timedelta(weeks=lookback_weeks))
        .withColumn("deviations", (actual - expected) / F.sqrt(variance))
        .filter(F.abs("deviations") > z_threshold)
        .select(
            "category_name",
            "full_date",
            "total_orders",
            "expected_orders",
            "deviations",
        )
    )
