"""Aggregations shared by the warehouse reports and the SQL views.

These are Spark SQL templates with ``{table}`` placeholders, so the same query can run on DataFrames and be stored
in the catalog. Facts are pre-aggregated on their narrow keys before dimension attributes are joined.

Rollups of the daily fact table sum its precomputed distinct counts: an order is counted once per category, and a
customer once per day and category. Their ``avg_order_value`` is the unweighted mean of the daily means.
In rollups of the line-level fact table, it is the mean line value.
"""

from string import Formatter

from pyspark.sql import DataFrame

from tillhouse.functions.money import percentage_sql, quotient_sql, total_sql
from tillhouse.model.warehouse import WAREHOUSE_TABLES
from tillhouse.warehouse.stored import StarSchema

_DAILY_MEASURES = f"""
    sum(total_orders) AS total_orders,
    sum(total_items_sold) AS total_items_sold,
    sum(total_revenue) AS total_revenue,
    {quotient_sql("sum(average_order_value)", "count(*)")} AS avg_order_value,
    sum(unique_customers) AS unique_customers,
    sum(paid_revenue) AS paid_revenue,
    {percentage_sql("sum(paid_revenue)", "sum(total_revenue)")} AS paid_percentage
"""

_LINE_MEASURES = f"""
    count(DISTINCT sale_id) AS total_orders,
    sum(amount) AS total_items_sold,
    sum(total_amount) AS total_revenue,
    sum(line_count) AS line_count,
    {quotient_sql("sum(total_amount)", "sum(line_count)")} AS avg_order_value,
    {percentage_sql(total_sql("total_amount", where="is_paid"), "sum(total_amount)")} AS paid_percentage
"""

BY_CATEGORY = f"""
    SELECT *
    FROM (SELECT category_key, {_DAILY_MEASURES} FROM {{fact_daily_sales}} GROUP BY category_key)
    JOIN {{dim_category}} USING (category_key)
"""

BY_MONTH = f"""
    SELECT year, quarter, month, month_name, {_DAILY_MEASURES}
    FROM {{fact_daily_sales}} JOIN {{dim_time}} USING (date_key)
    GROUP BY ALL
"""

BY_STATUS = f"""
    SELECT *
    FROM (SELECT status_key, {_LINE_MEASURES} FROM {{order_totals}} GROUP BY status_key)
    JOIN {{dim_status}} USING (status_key)
"""

# Includes only purchases linked to the customer's current SCD version; ``date_key`` is the latest of their dates.
BY_CURRENT_CUSTOMER = f"""
    SELECT *
    FROM (SELECT customer_key, max(date_key) AS date_key, {_LINE_MEASURES} FROM {{order_totals}} GROUP BY customer_key)
    JOIN {{dim_customer}} USING (customer_key)
    WHERE is_current
"""

# Four distinct counts would expand each line into five rows with all the key columns. Instead, unpivot it into one row
# each for order, customer and product. Only the product rows, which have the lowest cardinality, carry the measures.
OVERALL = f"""
    SELECT count(id) FILTER (WHERE kind = 0) AS total_orders,
           sum(amount) AS total_items_sold,
           sum(total_amount) AS total_revenue,
           sum(line_count) AS line_count,
           {quotient_sql("sum(total_amount)", "sum(line_count)")} AS avg_order_value,
           {percentage_sql(total_sql("paid_amount"), "sum(total_amount)")} AS paid_percentage,
           count(id) FILTER (WHERE kind = 1) AS unique_customers,
           count(id) FILTER (WHERE kind = 2) AS products_sold,
           count(id) FILTER (WHERE kind = 0 AND any_paid) AS paid_orders
    FROM (SELECT kind, id, bool_or(is_paid) AS any_paid, sum(line_count) AS line_count, sum(amount) AS amount,
                 sum(total_amount) AS total_amount, sum(total_amount) FILTER (WHERE is_paid) AS paid_amount
          FROM (SELECT is_paid,
                       stack(3, 0, sale_id, NULL, NULL, NULL,
                                1, customer_key, NULL, NULL, NULL,
                                2, product_key, 1L, amount, total_amount)
                           AS (kind, id, line_count, amount, total_amount)
                FROM {{fact_sales}})
          GROUP BY kind, id)
"""


def top_products_sql(limit: int) -> str:
    """Build SQL for the top ``limit`` products by revenue, grouped by product name and category.

    Revenue is additive, so it is pre-aggregated by product key before names are joined. Distinct order counts are
    non-additive, so they are computed only for the keys of the top products.
    """
    return f"""
        SELECT product_name, category_name, sum(amount) AS total_items_sold, sum(total_amount) AS total_revenue,
               count(DISTINCT sale_id) AS number_of_orders
        FROM {{keyed_lines}} AS lines
        JOIN (SELECT product_name, category_name, explode(product_keys) AS product_key
              FROM (SELECT product_name, category_name, collect_list(product_key) AS product_keys
                    FROM (SELECT product_key, sum(total_amount) AS revenue FROM {{keyed_lines}} GROUP BY product_key)
                    JOIN {{catalogue}} AS products USING (product_key)
                    GROUP BY product_name, category_name
                    ORDER BY sum(revenue) DESC, product_name, category_name LIMIT {limit})
              WHERE product_name IS NOT NULL AND category_name IS NOT NULL) AS winners
            USING (product_key)
        GROUP BY product_name, category_name
        ORDER BY total_revenue DESC, product_name, category_name
        LIMIT {limit}
    """


def run_warehouse_sql(warehouse: StarSchema, sql: str) -> DataFrame:
    """Run a SQL template, binding each placeholder to a warehouse table or the result of a ``StarSchema`` method."""
    placeholders = {name for _, name, _, _ in Formatter().parse(sql)}
    relations = {
        table.name: warehouse.read(table)
        for table in WAREHOUSE_TABLES
        if table.name in placeholders
    }
    for name in placeholders & {
        "sales_lines",
        "order_totals",
        "keyed_lines",
        "catalogue",
    }:
        relations[name] = getattr(warehouse, name)()
    return warehouse.spark.sql(sql, **relations)
