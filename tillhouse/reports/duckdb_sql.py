"""Independent DuckDB reference queries that give the expected report and view results in tests."""

from tillhouse.store.duckdb_sql import (
    CATALOGUE,
    ORDER_LINES,
    order_statuses,
    rounded_quotient,
)
from tillhouse.warehouse.duckdb_sql import (
    CATEGORIES,
    DAILY_FACT,
    FACT_LINES,
    PAID_VALUE,
    build_customer_attributes_sql,
)

_ORDER_COUNT = "count(DISTINCT sale_id)"
_ITEMS_SOLD = "sum(amount)::BIGINT"
_AVG_LINE_VALUE = rounded_quotient("sum(value)", "count(*)")
_PAID_PERCENTAGE = rounded_quotient(f"100 * {PAID_VALUE}", "sum(value)")

STORE_SALES_BY_CATEGORY = f"""
SELECT category_name, {_ORDER_COUNT} AS order_count, {_ITEMS_SOLD} AS items_sold, sum(value) AS total_revenue,
       {rounded_quotient("sum(value)", _ORDER_COUNT)} AS avg_order_value
FROM {ORDER_LINES} JOIN {CATALOGUE} USING (product_id)
GROUP BY 1 ORDER BY total_revenue DESC, 1
"""

STORE_ORDERS_BY_STATUS = f"""
SELECT shipping_status, {_ORDER_COUNT} AS order_count, count(DISTINCT customer_id) AS unique_customers,
       {_ITEMS_SOLD} AS total_items, sum(value) AS total_revenue, {rounded_quotient("sum(value)", _ORDER_COUNT)} AS avg_order_value,
       {_ORDER_COUNT} FILTER (is_paid) AS paid_orders, {rounded_quotient("100 * paid_orders", _ORDER_COUNT)} AS paid_percentage
FROM {ORDER_LINES} GROUP BY 1 ORDER BY total_revenue DESC, 1
"""

STORE_SALES_BY_WEEKDAY = f"""
SELECT rpad(dayname(ordered_at), 9, ' ') AS day_of_week, dayofweek(ordered_at)::INT AS day_number,
       {_ORDER_COUNT} AS order_count, {_ITEMS_SOLD} AS items_sold, sum(value) AS total_revenue
FROM {ORDER_LINES} GROUP BY 1, 2 ORDER BY 2 NULLS LAST
"""

STORE_TOP_PRODUCTS = f"""
SELECT product_name, category_name, subcategory_name, {_ITEMS_SOLD} AS total_items_sold,
       sum(value) AS total_revenue, {_ORDER_COUNT} AS number_of_orders
FROM {ORDER_LINES} JOIN {CATALOGUE} USING (product_id)
GROUP BY 1, 2, 3 ORDER BY total_revenue DESC, 1, 2, 3 LIMIT 10
"""

STORE_MONTHLY_SALES = f"""
SELECT year(ordered_at)::INT AS year, month(ordered_at)::INT AS month,
       rpad(monthname(ordered_at), 9, ' ') AS month_name,
       {_ORDER_COUNT} AS total_orders, {_ITEMS_SOLD} AS total_items_sold, sum(value) AS total_revenue
FROM {ORDER_LINES} GROUP BY 1, 2, 3 ORDER BY 1 DESC NULLS FIRST, 2 DESC
"""


def _daily_rollup_sql(grouping_exprs: str) -> str:
    return f"""(
        SELECT {grouping_exprs}, sum(total_orders)::BIGINT AS total_orders,
               sum(total_items_sold)::BIGINT AS total_items_sold, sum(total_revenue) AS total_revenue,
               sum(unique_customers)::BIGINT AS unique_customers, sum(paid_revenue) AS paid_revenue,
               {rounded_quotient("sum(average_order_value)", "count(*)")} AS avg_order_value,
               {rounded_quotient("100 * sum(paid_revenue)", "sum(total_revenue)")} AS paid_percentage
        FROM ({DAILY_FACT}) JOIN ({CATEGORIES}) USING (category_name) GROUP BY ALL
    )"""


_BY_CATEGORY = _daily_rollup_sql("category_name, category_group")
_BY_QUARTER = _daily_rollup_sql(
    "year(full_date)::INT AS year, quarter(full_date)::INT AS quarter"
)
_BY_MONTH = _daily_rollup_sql(
    "year(full_date)::INT AS year, month(full_date)::INT AS month, rpad(monthname(full_date), 9, ' ') AS month_name"
)

_BY_STATUS = f"""(
    SELECT status_code, status_code IN ('Delivered', 'Cancelled') AS is_final,
           CASE status_code WHEN 'Delivered' THEN 'Completed' WHEN 'Cancelled' THEN 'Cancelled' ELSE 'Active' END
               AS status_group,
           {_ORDER_COUNT} AS total_orders, sum(value) AS total_revenue,
           {_AVG_LINE_VALUE} AS avg_order_value, {_PAID_PERCENTAGE} AS paid_percentage
    FROM {FACT_LINES} JOIN {order_statuses()} USING (sale_id) GROUP BY 1
)"""

_CUSTOMER_LINES = f"{FACT_LINES} JOIN {build_customer_attributes_sql('store_customer')} USING (customer_id)"

SALES_BY_CATEGORY = f"""
SELECT category_name, category_group, total_orders, total_items_sold, total_revenue, paid_percentage,
       unique_customers
FROM {_BY_CATEGORY} ORDER BY total_revenue DESC, 1
"""

MONTHLY_SALES = f"""
SELECT year, month_name, total_orders, total_items_sold, total_revenue, avg_order_value, paid_revenue
FROM {_BY_MONTH} ORDER BY year DESC, month DESC
"""

TOP_PRODUCTS = f"""
SELECT product_name, category_name, sum(value) AS total_revenue, {_ITEMS_SOLD} AS total_items_sold,
       {_ORDER_COUNT} AS number_of_orders
FROM {FACT_LINES} GROUP BY 1, 2 ORDER BY total_revenue DESC, 1, 2 LIMIT 10
"""

STATUS_STATISTICS = (
    f"SELECT * EXCLUDE (is_final) FROM {_BY_STATUS} ORDER BY total_revenue DESC, 1"
)

TOP_CUSTOMERS = f"""
SELECT full_name, city, country, {_ORDER_COUNT} AS total_orders, sum(value) AS total_spent,
       {_AVG_LINE_VALUE} AS avg_order_value, max(ordered_at) AS last_purchase
FROM {_CUSTOMER_LINES} GROUP BY 1, 2, 3 ORDER BY total_spent DESC, 1, 2, 3 LIMIT 15
"""

QUARTERLY_PAID = f"""
SELECT year, quarter, total_revenue, paid_revenue, paid_percentage AS paid_percent
FROM {_BY_QUARTER} ORDER BY 1 DESC, 2 DESC
"""

CATEGORY_VIEW = f"""
SELECT category_name, category_group, total_orders, total_items_sold, total_revenue, avg_order_value,
       unique_customers, paid_revenue
FROM {_BY_CATEGORY} ORDER BY total_revenue DESC, 1
"""

MONTH_VIEW = f"""
SELECT year, month, month_name, total_orders, total_items_sold, total_revenue, avg_order_value, unique_customers
FROM {_BY_MONTH} ORDER BY 1 DESC, 2 DESC
"""

PRODUCT_VIEW = f"""
SELECT product_name, category_name, total_items_sold, total_revenue, number_of_orders
FROM ({TOP_PRODUCTS}) ORDER BY total_revenue DESC, 1, 2
"""

STATUS_VIEW = f"""
SELECT status_code, status_group, is_final, total_orders, total_revenue, avg_order_value
FROM {_BY_STATUS} ORDER BY total_orders DESC, 1
"""

CUSTOMER_VIEW = f"""
SELECT customer_id, full_name, email, phone, city, state, {_ORDER_COUNT} AS total_orders,
       {_ITEMS_SOLD} AS total_items_purchased, sum(value) AS total_spent, {_AVG_LINE_VALUE} AS avg_order_value
FROM {_CUSTOMER_LINES} GROUP BY ALL ORDER BY total_spent DESC, 1 LIMIT 20
"""

DASHBOARD = f"""
SELECT {_ORDER_COUNT} AS total_orders, {_ITEMS_SOLD} AS total_items_sold, sum(value) AS total_revenue,
       {_AVG_LINE_VALUE} AS avg_order_value, count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT product_id) AS products_sold, {_ORDER_COUNT} FILTER (is_paid) AS paid_orders,
       {_PAID_PERCENTAGE} AS paid_percentage
FROM {FACT_LINES}
"""
