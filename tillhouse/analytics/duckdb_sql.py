"""Independent DuckDB SQL reference queries that give the tests the expected results of the exact analyses."""

from tillhouse.plans.duckdb_sql import TWO_RUNS_CTES
from tillhouse.store.duckdb_sql import (
    CATALOGUE,
    IN_CALENDAR,
    KNOWN_STATUS_CODES,
    ORDER_LINES,
    TODAY,
    LINES_WITH_VALUE,
    order_statuses,
    rounded_quotient,
)
from tillhouse.warehouse.duckdb_sql import FACT_LINES, PAID_VALUE

_ORDER_MONTH = "date_trunc('month', ordered_at)::DATE"
_ORDER_VALUES = (
    f"(SELECT sale_id, sum(value) AS value FROM {LINES_WITH_VALUE} GROUP BY 1)"
)

SALES_ROLLUP = f"""
SELECT category_name, subcategory_name, year, quarter, month, count(DISTINCT sale_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers, sum(amount)::BIGINT AS total_items_sold,
       sum(value) AS total_revenue, {PAID_VALUE} AS paid_revenue
FROM (SELECT *, year(ordered_at)::INT AS year, quarter(ordered_at)::INT AS quarter, month(ordered_at)::INT AS month
      FROM {FACT_LINES})
GROUP BY ROLLUP (category_name, subcategory_name), ROLLUP (year, quarter, month) HAVING count(*) > 0
"""

MONTHLY_GROWTH = f"""
WITH sold AS (SELECT category_name, {_ORDER_MONTH} AS order_month, sum(value) AS value FROM {FACT_LINES} GROUP BY ALL),
grid AS (SELECT DISTINCT category_name,
                unnest(generate_series(min(order_month) OVER (), max(order_month) OVER (), INTERVAL 1 MONTH))::DATE
                    AS order_month
         FROM sold),
filled AS (SELECT category_name, order_month, coalesce(value, 0) AS revenue,
                  lag(revenue) OVER in_time AS month_ago, lag(revenue, 12) OVER in_time AS year_ago
           FROM grid LEFT JOIN sold USING (category_name, order_month)
           WINDOW in_time AS (PARTITION BY category_name ORDER BY order_month))
SELECT category_name, order_month, revenue,
       sum(revenue) OVER (PARTITION BY category_name, year(order_month) ORDER BY order_month) AS ytd_revenue,
       if(month_ago > 0, {rounded_quotient("100 * (revenue - month_ago)", "month_ago")}, NULL) AS mom_percentage,
       if(year_ago > 0, {rounded_quotient("100 * (revenue - year_ago)", "year_ago")}, NULL) AS yoy_percentage
FROM filled
"""

SALES_BY_HOME_REGION = f"""
SELECT year(ordered_at)::INT AS year, coalesce(country, 'Unknown') AS country, coalesce(state, 'Unknown') AS state,
       count(DISTINCT sale_id) AS total_orders, count(DISTINCT o.customer_id) AS unique_customers,
       sum(value) AS total_revenue
FROM (FROM {ORDER_LINES} WHERE ordered_at IS NOT NULL) o
ASOF LEFT JOIN customer_extracts e ON e.customer_id = o.customer_id AND ordered_at >= extract_date
LEFT JOIN store_address a ON a.address_id = default_address_id
GROUP BY 1, 2, 3
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT category_name, year, quarter,
       (row_number() OVER (shelf ORDER BY total_revenue DESC, product_id))::INT AS product_rank,
       product_id, product_name, total_items_sold, total_revenue,
       {rounded_quotient("100 * total_revenue", "sum(total_revenue) OVER shelf")} AS revenue_percentage
FROM (SELECT category_name, year(ordered_at)::INT AS year, quarter(ordered_at)::INT AS quarter, product_id,
             product_name, sum(amount)::BIGINT AS total_items_sold, sum(value) AS total_revenue
      FROM {FACT_LINES} GROUP BY ALL)
WINDOW shelf AS (PARTITION BY category_name, year, quarter)
QUALIFY product_rank <= 10
"""

ABC_CLASSES = f"""
SELECT product_id, total_revenue, product_rank, {rounded_quotient("100 * so_far", "overall")} AS cumulative_percentage,
       CASE WHEN 5 * (so_far - total_revenue) < 4 * overall THEN 'A'
            WHEN 20 * (so_far - total_revenue) < 19 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT *, row_number() OVER best AS product_rank, sum(total_revenue) OVER best AS so_far,
             sum(total_revenue) OVER () AS overall
      FROM (SELECT product_id, sum(value) AS total_revenue FROM {FACT_LINES} GROUP BY 1 HAVING sum(value) > 0)
      WINDOW best AS (ORDER BY total_revenue DESC, product_id))
"""

PRICE_REALISATION = f"""
SELECT o.product_id, count(*) AS line_count, count(*) FILTER (price_per_piece < price) AS discounted_lines,
       sum(amount * price::DECIMAL(38,4)) AS list_revenue, sum(value) AS actual_revenue,
       {rounded_quotient("100 * (list_revenue - actual_revenue)", "list_revenue")} AS discount_percentage
FROM {ORDER_LINES} o ASOF JOIN product_extracts e ON e.product_id = o.product_id AND ordered_at >= extract_date
WHERE ordered_at IS NOT NULL GROUP BY 1
"""

STOCK_COVER = f"""
SELECT product_id, stock,
       coalesce(sum(amount) FILTER (ordered_at >= {TODAY} - 90), 0)::BIGINT AS items_sold_90d,
       max(ordered_at) FILTER (amount > 0) AS last_sold_on,
       if(items_sold_90d > 0, {rounded_quotient("90 * greatest(stock, 0)::BIGINT", "items_sold_90d")}, NULL) AS days_of_cover
FROM store_product LEFT JOIN (FROM {ORDER_LINES} WHERE ordered_at < {TODAY}) USING (product_id)
GROUP BY 1, 2
"""

PRODUCT_PAIRS = """
WITH items AS (SELECT sale_id, product_id, count(*) OVER (PARTITION BY product_id) AS orders
               FROM store_sale_products WHERE amount > 0)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b, count(*) / a.orders AS confidence_a,
       count(*) / b.orders AS confidence_b,
       count(*) * (SELECT count(DISTINCT sale_id) FROM items) / (a.orders * b.orders) AS lift
FROM items a JOIN items b ON a.sale_id = b.sale_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3
"""

EXTRACT_CHANGES = """
WITH days AS (SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS previous_date
              FROM (SELECT DISTINCT extract_date FROM customer_extracts)),
seen AS (SELECT DISTINCT * REPLACE (coalesce(telephone, '') AS telephone) FROM customer_extracts),
shifted AS (SELECT seen.* REPLACE (days.extract_date AS extract_date)
            FROM seen JOIN days ON previous_date = seen.extract_date)
SELECT customer_id, extract_date,
       CASE WHEN a.email IS NULL THEN 'added' WHEN b.email IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       if(change_type = 'changed', concat_ws(',',
           if(a.first_name != b.first_name, 'first_name', NULL), if(a.last_name != b.last_name, 'last_name', NULL),
           if(a.email != b.email, 'email', NULL), if(a.telephone != b.telephone, 'telephone', NULL),
           if(a.default_address_id IS DISTINCT FROM b.default_address_id, 'default_address_id', NULL)), NULL)
           AS changed_columns
FROM shifted a FULL JOIN seen b USING (customer_id, extract_date)
WHERE extract_date > (SELECT min(extract_date) FROM days) AND changed_columns IS DISTINCT FROM ''
"""

SPEND_ACROSS_VERSIONS = f"""
{TWO_RUNS_CTES}
SELECT customer_id, full_name, if(changed, 2, 1)::BIGINT AS version_count, count(DISTINCT sale_id) AS total_orders,
       sum(value) AS total_spent, coalesce(sum(value) FILTER (version_is_current), 0) AS current_version_spent
FROM facts GROUP BY 1, 2, 3
"""

COHORT_RETENTION = f"""
WITH orders AS (SELECT customer_id, {_ORDER_MONTH} AS order_month,
                       min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
                FROM store_sale WHERE {IN_CALENDAR})
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       {rounded_quotient("100 * active_customers", "cohort_size")} AS retention_percentage
FROM orders
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM orders GROUP BY 1) USING (cohort_month)
GROUP BY 1, 2, 4
"""

RECENCY_FREQUENCY_SPEND = f"""
SELECT customer_id, ({TODAY} - max(ordered_at))::INT AS recency_days, count(DISTINCT sale_id) AS total_orders,
       sum(value) AS total_spent
FROM {ORDER_LINES} WHERE ordered_at >= DATE '2025-01-01' AND ordered_at < {TODAY} GROUP BY 1
"""

RFM_SCORES = f"""
SELECT *, (5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () + 1)::INT AS recency_score,
       (5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER () + 1)::INT AS frequency_score,
       (5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () + 1)::INT AS monetary_score
FROM ({RECENCY_FREQUENCY_SPEND})
"""

DUPLICATE_ADDRESSES = """
SELECT address_id, min(address_id) OVER same AS surviving_address_id, count(*) OVER same AS group_size,
       coalesce(orders, 0) AS order_count
FROM store_address LEFT JOIN (SELECT address_id, count(*) AS orders FROM store_sale GROUP BY 1) USING (address_id)
WINDOW same AS (PARTITION BY [lower(trim(part, ' ')) FOR part IN [country, state, town, zip, address_line]])
QUALIFY address_id > surviving_address_id
"""

FULFILMENT = """
SELECT sale_id, ordered_at, min(update_date) FILTER (status_change = 'Processing') AS processing_on,
       min(update_date) FILTER (status_change = 'Shipped') AS shipped_on,
       min(update_date) FILTER (status_change = 'Delivered') AS delivered_on,
       min(update_date) FILTER (status_change = 'Cancelled') AS cancelled_on,
       (shipped_on - ordered_at)::INT AS days_to_ship, (delivered_on - ordered_at)::INT AS days_to_deliver,
       count(status_update_id) AS update_count
FROM store_sale LEFT JOIN store_status_update USING (sale_id) GROUP BY 1, 2
"""

STATUS_TRANSITIONS = f"""
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT sale_id) AS order_count,
       {rounded_quotient("sum(days)", "count(*)")} AS avg_days, max(days)::INT AS max_days,
       from_status IN ('Delivered', 'Cancelled') AND from_status != to_status AS leaves_final
FROM (SELECT sale_id, if(status_change IN {KNOWN_STATUS_CODES}, status_change, 'Other') AS to_status,
             lag(to_status) OVER history AS from_status, update_date - lag(update_date) OVER history AS days
      FROM store_status_update WHERE update_date IS NOT NULL
      WINDOW history AS (PARTITION BY sale_id ORDER BY update_date, status_update_id))
WHERE from_status IS NOT NULL GROUP BY 1, 2
"""

STATUS_DISAGREEMENT = f"""
SELECT shipping_status, status_code, count(*) AS order_count, coalesce(sum(value), 0) AS revenue,
       shipping_status = status_code AS agrees
FROM store_sale JOIN {order_statuses()} USING (sale_id) LEFT JOIN {_ORDER_VALUES} USING (sale_id) GROUP BY 1, 2
"""

DAILY_BACKLOG = f"""
WITH orders AS (
    SELECT ordered_at, value, shipping_status,
           (SELECT min(greatest(update_date, s.ordered_at)) FROM store_status_update u
            WHERE u.sale_id = s.sale_id AND update_date IS NOT NULL
              AND status_change IN ('Delivered', 'Cancelled')) AS closed_on
    FROM store_sale s LEFT JOIN {_ORDER_VALUES} USING (sale_id)),
spans AS (SELECT ordered_at, closed_on, count(*) AS n, sum(value) AS value FROM orders
          WHERE closed_on IS NOT NULL OR shipping_status NOT IN ('Delivered', 'Cancelled') GROUP BY 1, 2)
SELECT full_date, coalesce(sum(n) FILTER (ordered_at = full_date), 0)::BIGINT AS opened_orders,
       coalesce(sum(n) FILTER (closed_on = full_date), 0)::BIGINT AS closed_orders,
       coalesce(sum(n) FILTER ((closed_on <= full_date) IS NOT TRUE), 0)::BIGINT AS open_orders,
       coalesce(sum(value) FILTER ((closed_on <= full_date) IS NOT TRUE), 0) AS open_value
FROM (SELECT unnest(range(DATE '2025-01-01', {TODAY}, INTERVAL 1 DAY))::DATE AS full_date)
LEFT JOIN spans ON ordered_at <= full_date GROUP BY 1
"""

UNPAID_AGEING = f"""
SELECT customer_id, count(*) AS unpaid_orders, sum(value) AS unpaid_total,
       sum(if({TODAY} - ordered_at BETWEEN 0 AND 30, value, 0)) AS due_0_30,
       sum(if({TODAY} - ordered_at BETWEEN 31 AND 90, value, 0)) AS due_31_90,
       sum(if({TODAY} - ordered_at > 90, value, 0)) AS due_over_90,
       sum(if(ordered_at <= {TODAY}, 0, value)) AS due_unknown
FROM store_sale JOIN {_ORDER_VALUES} USING (sale_id) JOIN {order_statuses()} USING (sale_id)
WHERE NOT is_paid AND status_code != 'Cancelled' GROUP BY 1
"""

_LINE_LOAD_OUTCOMES = f"""(
    SELECT *, CASE WHEN customer_id IS NULL THEN 'no_sale'
                   WHEN product_id NOT IN (SELECT product_id FROM store_product) THEN 'no_product'
                   WHEN product_id NOT IN (SELECT product_id FROM {CATALOGUE}) THEN 'no_category'
                   WHEN customer_id NOT IN (SELECT customer_id FROM store_customer) THEN 'no_customer'
                   WHEN ordered_at IS NULL THEN 'undated'
                   WHEN NOT {IN_CALENDAR} THEN 'outside_calendar' END AS reason
    FROM {LINES_WITH_VALUE} LEFT JOIN store_sale USING (sale_id)
)"""

UNLOADED_LINES = f"""
SELECT sale_id, product_id, reason, reason NOT LIKE 'no%' AS in_bridge, value AS total_amount
FROM {_LINE_LOAD_OUTCOMES} WHERE reason IS NOT NULL
"""

RECONCILIATION = f"""
SELECT {_ORDER_MONTH} AS order_month, count(*) AS store_lines, sum(value) AS store_revenue,
       count(*) FILTER (in_bridge) AS bridge_lines, sum(if(in_bridge, value, 0)) AS bridge_revenue,
       count(*) FILTER (reason IS NULL) AS fact_lines, sum(if(reason IS NULL, value, 0)) AS fact_revenue,
       fact_revenue AS daily_revenue, store_revenue - fact_revenue AS unloaded_revenue
FROM (SELECT *, (reason LIKE 'no%') IS NOT TRUE AS in_bridge FROM {_LINE_LOAD_OUTCOMES}) GROUP BY 1
"""

RESTATED_REVENUE = f"""
SELECT order_month, count(DISTINCT sale_id) AS total_orders,
       if(close < {TODAY}, count(DISTINCT sale_id) FILTER (loaded_on > close), NULL) AS late_orders,
       sum(if(loaded_on <= close, value, 0)) FILTER (close < {TODAY}) AS revenue_at_close,
       sum(if(loaded_on <= close + 30, value, 0)) FILTER (close + 30 < {TODAY}) AS revenue_after_30_days,
       sum(if(loaded_on <= close + 90, value, 0)) FILTER (close + 90 < {TODAY}) AS revenue_after_90_days,
       sum(value) AS total_revenue,
       {rounded_quotient("100 * (total_revenue - revenue_at_close)", "total_revenue")} AS late_percentage
FROM (SELECT *, {_ORDER_MONTH} AS order_month, last_day(ordered_at) AS close FROM {ORDER_LINES})
GROUP BY order_month, close
"""

PRICE_AND_VOLUME_EFFECTS = f"""
SELECT category_name, sum(r0) AS base_revenue,
       sum(if(q0 > 0 AND q1 > 0, {rounded_quotient("(q1 - q0) * r0", "q0")}, 0))::DECIMAL(38,4) AS volume_effect,
       sum(if(q0 > 0 AND q1 > 0, r1 - r0, 0)) - volume_effect AS price_effect,
       sum(if(q0 <= 0, r1 - r0, 0)) AS new_products, sum(if(q0 > 0 AND q1 <= 0, r1 - r0, 0)) AS lost_products,
       sum(r1) AS revenue
FROM (SELECT category_name, product_id,
             sum(if(year(ordered_at) = 2025, amount, 0))::BIGINT AS q0,
             sum(if(year(ordered_at) = 2026, amount, 0))::BIGINT AS q1,
             sum(if(year(ordered_at) = 2025, value, 0)) AS r0, sum(if(year(ordered_at) = 2026, value, 0)) AS r1
      FROM {FACT_LINES} WHERE year(ordered_at) < 2027 GROUP BY 1, 2)
GROUP BY 1
"""

PRICE_PERIODS = f"""
SELECT product_id, extract_date AS start_date, lead(extract_date, 1, DATE '9999-12-31') OVER in_time AS end_date,
       lead(extract_date) OVER in_time IS NULL AS is_current, price, previous_price,
       {rounded_quotient("100 * (price::DECIMAL(38,4) - previous_price)", "previous_price")} AS change_percentage
FROM (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY extract_date) AS previous_price
      FROM product_extracts QUALIFY price IS DISTINCT FROM previous_price)
WINDOW in_time AS (PARTITION BY product_id ORDER BY extract_date)
"""

RETURN_RATES = f"""
SELECT *, {rounded_quotient("100 * items_returned", "items_sold")} AS return_percentage,
       {rounded_quotient("100 * sum(items_returned) OVER shelf", "sum(items_sold) OVER shelf")} AS category_return_percentage
FROM (SELECT product_id, category_name, sum(greatest(amount, 0))::BIGINT AS items_sold,
             -sum(least(amount, 0))::BIGINT AS items_returned, sum(if(amount < 0, -value, 0)) AS returned_value
      FROM {LINES_WITH_VALUE} LEFT JOIN {CATALOGUE} USING (product_id) GROUP BY 1, 2)
WINDOW shelf AS (PARTITION BY category_name)
"""

PROPOSED_ORDER_DATES = """
WITH suspects AS (
    SELECT sale_id, ordered_at, loaded_on,
           (SELECT max(day) FROM (SELECT (ordered_at + to_years((year(loaded_on) - year(ordered_at) - back)::INT))::DATE
                                      AS day FROM range(2) years(back))
            WHERE day <= loaded_on) AS other_year,
           (SELECT min(update_date) FROM store_status_update u
            WHERE u.sale_id = s.sale_id AND update_date BETWEEN s.loaded_on - 364 AND s.loaded_on) AS history
    FROM store_sale s WHERE (ordered_at BETWEEN loaded_on - 364 AND loaded_on) IS NOT TRUE)
SELECT sale_id, ordered_at, loaded_on, coalesce(other_year, history, loaded_on) AS proposed_date,
       CASE WHEN other_year IS NOT NULL THEN 'other_year' WHEN history IS NOT NULL THEN 'history' ELSE 'arrival' END
           AS basis
FROM suspects
"""

MISSPELT_STATUSES = f"""
SELECT status_text, count(ordered) AS order_count, count(*) - order_count AS update_count,
       (SELECT code FROM (SELECT unnest(list_value{KNOWN_STATUS_CODES}) AS code)
        WHERE levenshtein(lower(code), lower(trim(status_text, ' '))) <= 2) AS suggested_code
FROM (SELECT shipping_status AS status_text, true AS ordered FROM store_sale
      UNION ALL SELECT status_change, NULL FROM store_status_update)
WHERE status_text NOT IN {KNOWN_STATUS_CODES} GROUP BY 1
"""

DUPLICATE_ORDERS = f"""
SELECT sale_id, min(sale_id) OVER (PARTITION BY customer_id, address_id, ordered_at, lines) AS original_sale_id,
       customer_id, ordered_at, order_value
FROM store_sale
JOIN (SELECT sale_id, list((product_id, amount, price_per_piece) ORDER BY product_id) AS lines,
             sum(value) AS order_value
      FROM {LINES_WITH_VALUE} GROUP BY 1) USING (sale_id)
QUALIFY sale_id > original_sale_id
"""

CUSTOMERS_BY_LIFECYCLE_STAGE = f"""
WITH active AS (SELECT DISTINCT customer_id, {_ORDER_MONTH} AS order_month,
                       min(order_month) OVER (PARTITION BY customer_id) AS joined
                FROM store_sale WHERE ordered_at IS NOT NULL),
earlier AS (SELECT customer_id, (order_month + INTERVAL 1 MONTH)::DATE AS order_month, true AS was_active FROM active)
SELECT order_month, count(*) FILTER (joined = order_month) AS new_customers,
       count(joined) FILTER (was_active) AS retained_customers,
       count(joined) - new_customers - retained_customers AS returning_customers,
       if(last_day(order_month) < {TODAY}, count(*) - count(joined), NULL) AS lapsed_customers
FROM active FULL JOIN earlier USING (customer_id, order_month)
WHERE joined IS NOT NULL OR last_day(order_month) < {TODAY} GROUP BY order_month
"""

ANOMALOUS_DAYS = f"""
WITH days AS (SELECT DISTINCT category_name,
                     unnest(range(DATE '2025-01-01', {TODAY}, INTERVAL 1 DAY))::DATE AS ordered_at
              FROM store_category),
counted AS (SELECT category_name, ordered_at AS full_date, count(DISTINCT sale_id) AS total_orders
            FROM days LEFT JOIN {FACT_LINES} USING (category_name, ordered_at) GROUP BY 1, 2)
SELECT day.category_name, day.full_date, day.total_orders, avg(past.total_orders) AS expected_orders,
       (day.total_orders - expected_orders)
           / sqrt(greatest(round(var_pop(past.total_orders), 6), expected_orders, 1)) AS deviations
FROM counted day JOIN counted past
  ON past.category_name = day.category_name AND dayofweek(past.full_date) = dayofweek(day.full_date)
 AND day.full_date - past.full_date BETWEEN 1 AND 56
GROUP BY 1, 2, 3 HAVING count(*) = 8 AND abs(deviations) > 4
"""
