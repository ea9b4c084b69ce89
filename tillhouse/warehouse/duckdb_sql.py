"""Independent DuckDB SQL reference queries that give the tests the expected contents of the warehouse tables.

Surrogate keys are omitted, since any unique positive values are valid.
"""

from tillhouse.store.duckdb_sql import (
    CATALOGUE,
    IN_CALENDAR,
    ORDER_LINES,
    PREVIOUS_RUN,
    CATEGORY_HIERARCHY,
    TODAY,
    order_statuses,
    rounded_quotient,
)

BRIDGE_LINES = f"""(
    SELECT * FROM {ORDER_LINES} JOIN {CATALOGUE} USING (product_id) SEMI JOIN store_customer USING (customer_id)
)"""
FACT_LINES = f"(SELECT * FROM {BRIDGE_LINES} WHERE {IN_CALENDAR})"
PAID_VALUE = "coalesce(sum(value) FILTER (is_paid), 0)"


def build_customer_attributes_sql(customers: str) -> str:
    """Return SQL that adds dimension attributes and ``tracked``, for change detection, to relation ``customers``."""
    return f"""(
        SELECT *, [full_name, email, coalesce(phone, ''), city, state, country] AS tracked
        FROM (SELECT c.*, first_name || ' ' || last_name AS full_name, telephone AS phone,
                     coalesce(town, 'Unknown') AS city, coalesce(state, 'Unknown') AS state,
                     coalesce(country, 'Unknown') AS country
              FROM {customers} c LEFT JOIN store_address ON address_id = default_address_id)
    )"""


CATEGORIES = """
SELECT DISTINCT category_name,
       CASE WHEN regexp_matches(lower(category_name), 'cloth|fashion|men') THEN 'Fashion'
            WHEN regexp_matches(lower(category_name), 'electro|tech|mobile|laptop') THEN 'Technology'
            WHEN regexp_matches(lower(category_name), 'book|fiction') THEN 'Media'
            WHEN regexp_matches(lower(category_name), 'home|kitchen|furniture') THEN 'Home'
            WHEN regexp_matches(lower(category_name), 'toy|game|action') THEN 'Entertainment'
            ELSE 'Other' END AS category_group
FROM store_category
"""

SUBCATEGORIES = f"SELECT subcategory_name, category_name FROM {CATEGORY_HIERARCHY}"

FIRST_SEEN_PRODUCTS = f"""
SELECT product_id, product_name, price, subcategory_name, category_name, extract_date AS added_on
FROM (FROM product_extracts UNION ALL BY NAME SELECT *, {TODAY} AS extract_date, 1 AS last_run FROM store_product)
JOIN {CATEGORY_HIERARCHY} USING (subcategory_id)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY last_run NULLS FIRST, extract_date) = 1
"""

LAST_SEEN_PRODUCTS = f"""
SELECT product_id, arg_max(product_name, extract_date) AS product_name, arg_max(price, extract_date) AS price,
       arg_max(subcategory_name, extract_date) AS subcategory_name, min(extract_date) AS added_on,
       count(*) - 1 AS change_count, max(extract_date) AS last_updated
FROM (SELECT * FROM (SELECT DISTINCT *, (product_name, price, subcategory_id) AS tracked FROM product_extracts)
      JOIN {CATEGORY_HIERARCHY} USING (subcategory_id)
      QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY product_id ORDER BY extract_date))
GROUP BY product_id
"""

EXTENDED_CALENDAR = """
WITH spans AS (SELECT DATE '2025-01-01' AS lo, DATE '2027-12-31' AS hi, 1 AS run
               UNION ALL SELECT min(ordered_at), max(ordered_at), 2 FROM store_sale),
     days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS d, run FROM spans)
SELECT d AS full_date, year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month,
       rpad(monthname(d), 9, ' ') AS month_name, day(d)::INT AS day, dayofweek(d)::INT AS day_of_week,
       rpad(dayname(d), 9, ' ') AS day_name, week(d)::INT AS week_number, isodow(d) > 5 AS is_weekend,
       min(run) AS added_in_run
FROM days GROUP BY d
"""

CUSTOMER_VERSIONS = f"""
SELECT customer_id, full_name, email, phone, city, state, country, extract_date AS start_date,
       lead(extract_date, 1, DATE '9999-12-31') OVER in_time AS end_date,
       lead(extract_date) OVER in_time IS NULL AS is_current
FROM (SELECT * FROM {build_customer_attributes_sql("(SELECT DISTINCT * FROM customer_extracts)")}
      QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY extract_date))
WINDOW in_time AS (PARTITION BY customer_id ORDER BY extract_date)
"""

VERSIONS_AFTER_ERASURE = f"""
SELECT customer_id, if(kept, full_name, 'Erased') AS full_name, if(kept, email, 'Erased') AS email,
       if(kept, phone, 'Erased') AS phone, if(kept, city, 'Erased') AS city, state, country, start_date,
       end_date, is_current
FROM (SELECT *, customer_id IN (SELECT customer_id FROM store_customer) AS kept FROM ({CUSTOMER_VERSIONS}))
"""

RESOLVED_STATUSES = f"""
SELECT sale_id,
       list_position(['Not sent', 'Processing', 'Shipped', 'Delivered', 'Cancelled'], status_code)::BIGINT
           AS status_key,
       status_code, ['Active', 'Active', 'Active', 'Completed', 'Cancelled'][status_key] AS status_group,
       status_key > 3 AS is_final, status_source
FROM {order_statuses()}
"""

_STATUSES = """(
    VALUES (1, 'Not sent', 'Active', false), (2, 'Processing', 'Active', false), (3, 'Shipped', 'Active', false),
           (4, 'Delivered', 'Completed', true), (5, 'Cancelled', 'Cancelled', true)
) AS statuses(status_key, status_code, status_group, is_final)"""

ORDERS_PER_STATUS = f"""
SELECT status_key::BIGINT AS status_key, status_code, status_group, is_final, count(sale_id) AS order_count
FROM {_STATUSES} LEFT JOIN {order_statuses()} USING (status_code) GROUP BY ALL
"""

BRIDGE = f"""
SELECT sale_id, product_id, customer_id, amount, price_per_piece, value AS total_amount FROM {BRIDGE_LINES}
"""

LINE_FACT = f"""
SELECT sale_id, product_id, customer_id, ordered_at AS full_date, status_code, amount, price_per_piece,
       value AS total_amount, is_paid, {TODAY} AS last_updated
FROM {FACT_LINES} JOIN {order_statuses()} USING (sale_id)
"""

RECOVERED_LINES = f"""
WITH last_seen AS (SELECT product_id, arg_max(subcategory_id, extract_date) AS subcategory_id
                   FROM product_extracts ANTI JOIN store_product USING (product_id) GROUP BY 1)
SELECT sale_id, product_id, customer_id, ordered_at AS full_date, status_code, amount, price_per_piece,
       value AS total_amount, is_paid
FROM {ORDER_LINES} JOIN {order_statuses()} USING (sale_id) ANTI JOIN {FACT_LINES} USING (sale_id, product_id)
WHERE {IN_CALENDAR}
  AND customer_id IN (SELECT customer_id FROM store_customer UNION SELECT customer_id FROM customer_extracts)
  AND product_id IN (SELECT product_id FROM {CATALOGUE}
                     UNION SELECT product_id FROM last_seen JOIN {CATEGORY_HIERARCHY} USING (subcategory_id))
"""

MERGED_STATUSES = f"""
SELECT sale_id, product_id, present.status_code,
       if(loaded_on <= {PREVIOUS_RUN}, earlier.status_code, NULL) AS previous_status,
       CASE WHEN previous_status IS NULL THEN 'inserted'
            WHEN previous_status = present.status_code THEN 'unchanged' ELSE 'updated' END AS merge_action,
       if(merge_action = 'unchanged', {PREVIOUS_RUN}, {TODAY}) AS last_updated
FROM {FACT_LINES}
JOIN {order_statuses()} present USING (sale_id)
JOIN {order_statuses(f"loaded_on <= {PREVIOUS_RUN}")} earlier USING (sale_id)
"""

_DAILY_COLUMNS = f"""
    ordered_at AS full_date, category_name, count(DISTINCT sale_id) AS total_orders,
    sum(amount)::BIGINT AS total_items_sold, sum(value) AS total_revenue,
    {rounded_quotient("sum(value)", "count(*)")} AS average_order_value,
    count(DISTINCT customer_id) AS unique_customers, {PAID_VALUE} AS paid_revenue
"""

DAILY_FACT = (
    f"SELECT {_DAILY_COLUMNS}, {TODAY} AS last_updated FROM {FACT_LINES} GROUP BY 1, 2"
)

REFRESHED_DAILY_FACT = f"""
SELECT {_DAILY_COLUMNS},
       CASE WHEN max(loaded_on) <= {PREVIOUS_RUN} THEN 'kept'
            WHEN min(loaded_on) > {PREVIOUS_RUN} THEN 'added' ELSE 'revised' END AS row_state
FROM {FACT_LINES} GROUP BY 1, 2
"""

# Each dimension's rows, and the declared lengths of its text columns.
_DIMENSION_LIMITS = {
    "dim_category": (f"({CATEGORIES})", {"category_name": 50, "category_group": 50}),
    "dim_subcategory": (CATEGORY_HIERARCHY, {"subcategory_name": 50}),
    "dim_product": (CATALOGUE, {"product_name": 100}),
    "dim_customer": (
        build_customer_attributes_sql("store_customer"),
        {
            "full_name": 100,
            "email": 320,
            "phone": 30,
            "city": 50,
            "state": 50,
            "country": 50,
        },
    ),
    "dim_status": (_STATUSES, {"status_code": 30, "status_group": 50}),
    "dim_time": (
        """(SELECT rpad(monthname(d), 9, ' ') AS month_name, rpad(dayname(d), 9, ' ') AS day_name
            FROM range(DATE '2025-01-01', DATE '2028-01-01', INTERVAL 1 DAY) days(d))""",
        {"month_name": 20, "day_name": 20},
    ),
}

TEXT_LENGTHS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {limit} AS max_length, count(*) AS checked_rows,
               max(length({column}))::INT AS longest, count(*) FILTER (length({column}) > {limit}) AS violations
        FROM {rows}"""
    for table, (rows, limits) in _DIMENSION_LIMITS.items()
    for column, limit in limits.items()
)
