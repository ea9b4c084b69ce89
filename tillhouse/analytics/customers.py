"""Customer analytics: change tracking, retention and spend."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import Period, month_start
from tillhouse.functions.money import percentage, total
from tillhouse.model.store import CUSTOMER_EXTRACTS, SALE
from tillhouse.model.warehouse import DIM_CUSTOMER, FACT_SALES
from tillhouse.operators.ordering import with_row_numbers
from tillhouse.session import materialise
from tillhouse.sources.tables import Tables
from tillhouse.store.orders import get_orders_with_lines
from tillhouse.store.snapshots import list_extract_dates

_COMPARED_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "telephone",
    "default_address_id",
)

_LIFECYCLE_STAGES = ("new", "retained", "returning", "lapsed")

# Maps each score to the measure it ranks by. Recency is negated so that higher is always better.
_RFM_MEASURES = {
    "recency_score": "-recency_days",
    "frequency_score": "total_orders",
    "monetary_score": "total_spent",
}
_RFM_LEVELS = 5


def diff_extracts(source: Tables) -> DataFrame:
    """Build a change feed of customers added, changed or removed between consecutive full extracts.

    Null and empty telephone values are treated as equal; all other values are compared exactly.
    """
    extracts = source.read(CUSTOMER_EXTRACTS)
    extract_dates = F.lit(list_extract_dates(extracts)).cast("array<date>")
    numbered_extracts = extracts.fillna({"telephone": ""}).select(
        "customer_id",
        F.array_position(extract_dates, F.col("extract_date"))
        .cast("int")
        .alias("extract_no"),
        F.struct(*_COMPARED_COLUMNS).alias("later"),
    )
    later = numbered_extracts.distinct()
    earlier = later.selectExpr(
        "customer_id", "extract_no + 1 AS extract_no", "later AS earlier"
    )
    changed_columns = (
        F.expr(f"IF(earlier.{name} <=> later.{name}, NULL, '{name}')")
        for name in _COMPARED_COLUMNS
    )
    change_type = (
        F.when(F.isnull("earlier"), "added")
        .when(F.isnull("later"), "removed")
        .otherwise("changed")
    )
    return (
        earlier.join(later, ["customer_id", "extract_no"], "full")
        .filter(
            F.col("extract_no").between(2, F.size(extract_dates))
            & F.expr("NOT earlier <=> later")
        )
        .select(
            "customer_id",
            F.element_at(extract_dates, F.col("extract_no")).alias("extract_date"),
            change_type.alias("change_type"),
            F.when(change_type == "changed", F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
        )
    )


def spend_across_versions(warehouse: Tables) -> DataFrame:
    """Return each customer's spend across all SCD versions and the portion included in current-version reports."""
    versions = warehouse.read(DIM_CUSTOMER)
    customers = versions.groupBy("customer_id").agg(
        F.expr("max(full_name) FILTER (WHERE is_current) AS full_name"),
        F.count("*").alias("version_count"),
    )
    spend = (
        warehouse.read(FACT_SALES)
        .groupBy("customer_key", "sale_id")
        .agg(F.sum("total_amount").alias("total_amount"))
        .join(versions, "customer_key")
        .groupBy("customer_id")
        .agg(
            F.countDistinct("sale_id").alias("total_orders"),
            F.sum("total_amount").alias("total_spent"),
            total("total_amount", where="is_current").alias("current_version_spent"),
        )
    )
    return customers.join(spend, "customer_id")


def cohort_retention(source: Tables, period: Period) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by their first order month in ``period``."""
    return (
        _active_months(source.read(SALE).filter(period.covers("ordered_at")))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("order_month", "cohort_month")
            .cast("int")
            .alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn(
            "retention_percentage", percentage("active_customers", "cohort_size")
        )
    )


def lifecycle(source: Tables, as_of: date) -> DataFrame:
    """Count new, retained, returning and lapsed customers per month, across all orders with a date.

    A customer is retained if they also ordered in the previous month, returning if their previous order was
    before that, and lapsed if they ordered in the previous month but not in this one.
    ``lapsed_customers`` is null for a month that has not ended before ``as_of``, as those customers may still order.
    """
    window = Window.partitionBy("customer_id").orderBy("order_month")
    prev_active = F.lag("order_month").over(window)
    next_active = F.lead("order_month").over(window)
    prev_month = F.add_months("order_month", -1)
    next_month = F.add_months("order_month", 1)
    stage = (
        F.when(prev_active.isNull(), "new")
        .when(prev_active == prev_month, "retained")
        .otherwise("returning")
    )
    lapses_next_month = ~next_active.eqNullSafe(next_month) & (
        F.last_day(next_month) < as_of
    )
    return (
        _active_months(source.read(SALE).filter("ordered_at IS NOT NULL"))
        .withColumns(
            {"stage": stage, "lapsed_in": F.when(lapses_next_month, next_month)}
        )
        .selectExpr(
            "stack(2, order_month, stage, lapsed_in, 'lapsed') AS (order_month, stage)"
        )
        .filter("order_month IS NOT NULL")
        .groupBy("order_month")
        .agg(
            *(
                F.count_if(F.col("stage") == name).alias(f"{name}_customers")
                for name in _LIFECYCLE_STAGES
            )
        )
        .withColumn(
            "lapsed_customers",
            F.when(F.last_day("order_month") < as_of, F.col("lapsed_customers")),
        )
    )


def _active_months(orders: DataFrame) -> DataFrame:
    """Deduplicate orders to one row per customer and month, limiting skew from hot keys such as a guest account."""
    return orders.select(
        "customer_id", month_start("ordered_at").alias("order_month")
    ).distinct()


def recency_frequency_spend(source: Tables, period: Period, as_of: date) -> DataFrame:
    """Return days since the last order, order count and spend for each customer with order lines in ``period``."""
    return (
        get_orders_with_lines(source)
        .filter(period.covers("ordered_at"))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("ordered_at")).alias("recency_days"),
            F.count("*").alias("total_orders"),
            F.sum("order_value").alias("total_spent"),
        )
    )


def rfm_scores(customers: DataFrame) -> DataFrame:
    """Add RFM scores from 1 to 5 to the output of :func:`recency_frequency_spend`.

    Each score is based on the fraction of customers who rank strictly lower. Only each measure's distinct
    values are sorted. The minimum value per score level (up to fifteen in total) is then used as a threshold
    to score the customers without another shuffle.
    """
    customers = materialise(customers)
    stack_args = ", ".join(
        f"'{score}', CAST({value} AS decimal(38,4))"
        for score, value in _RFM_MEASURES.items()
    )
    unpivoted = customers.selectExpr(
        f"stack({len(_RFM_MEASURES)}, {stack_args}) AS (score, value)"
    )
    cumulative_counts = with_row_numbers(
        unpivoted.groupBy("score", "value").agg(F.count("*").alias("holders")),
        ["score", "value"],
        "place",
        running_totals={"holders_so_far": "holders"},
    )
    # Every measure counts each customer once, so the running total modulo the customer count resets per measure.
    customer_count = customers.count()
    level = F.expr(
        f"{_RFM_LEVELS} * ((holders_so_far - holders) % {customer_count}) div {customer_count} + 1 AS level"
    )
    thresholds = (
        cumulative_counts.groupBy("score", level)
        .agg(F.min("value").alias("value"))
        .collect()
    )

    def build_score_column(score: str) -> Column:
        value = F.expr(_RFM_MEASURES[score])
        qualifying_levels = [
            F.when(value >= row.value, row.level)
            for row in thresholds
            if row.score == score
        ]
        return F.array_max(F.array(*qualifying_levels)).cast("int")

    return customers.withColumns(
        {score: build_score_column(score) for score in _RFM_MEASURES}
    )
