"""Independent DuckDB reference queries for testing the output of the end-to-end jobs."""

from tillhouse.ingest.duckdb_sql import LAYOUTS, PAIR_ENTITIES, verdicts_sql
from tillhouse.reports import duckdb_sql as reports
from tillhouse.store.duckdb_sql import (
    CATALOGUE,
    IN_CALENDAR,
    ORDER_LINES,
    PREVIOUS_RUN,
    CATEGORY_HIERARCHY,
    TODAY,
    order_statuses,
)
from tillhouse.warehouse.duckdb_sql import (
    BRIDGE_LINES,
    DAILY_FACT,
    FACT_LINES,
    build_customer_attributes_sql,
)

# Defines ``judged_<entity>`` (per-record validation results) and ``loaded_<entity>`` (the table after the load).
DELIVERY_CTES = "WITH " + ", ".join(
    f"""judged_{entity} AS MATERIALIZED ({verdicts_sql(entity, with_delivered_parents=True)}),
        loaded_{entity} AS (FROM store_{entity} UNION ALL BY NAME
                            SELECT * EXCLUDE (line_id, verdict) FROM judged_{entity} WHERE verdict = 'accepted')"""
    for entity in LAYOUTS
)

DELIVERY_COUNTS = DELIVERY_CTES + " UNION ALL ".join(f"""
    SELECT '{entity}' AS entity, (SELECT count(*) FROM store_{entity}) AS rows_before,
           count(*) FILTER (verdict = 'accepted') AS accepted, count(*) FILTER (verdict != 'accepted') AS rejected,
           (SELECT count(*) FROM loaded_{entity}) AS rows_after,
           (SELECT max({"NULL" if entity in PAIR_ENTITIES else f"{entity}_id"}) FROM loaded_{entity})::BIGINT AS max_id
    FROM judged_{entity}""" for entity in LAYOUTS)

DASHBOARD_AFTER_DELIVERY = DELIVERY_CTES + reports.DASHBOARD.replace(
    "store_", "loaded_"
)


def _control_totals(name_col: str, outputs: dict[str, tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS {name_col}, count(*) AS row_count, {revenue_expr}::DECIMAL(38,4) AS revenue FROM ({query})"
        for name, (query, revenue_expr) in outputs.items()
    )


_REVENUE = "coalesce(sum(total_revenue), 0)"

WAREHOUSE_TOTALS = _control_totals(
    "table_name",
    {
        "dim_category": ("FROM store_category", "NULL"),
        "dim_subcategory": (CATEGORY_HIERARCHY, "NULL"),
        "dim_product": (CATALOGUE, "NULL"),
        "dim_status": ("FROM range(5)", "NULL"),
        "dim_time": ("FROM range(3 * 365)", "NULL"),
        "dim_customer": ("FROM store_customer", "NULL"),
        "bridge_order_product": (BRIDGE_LINES, "coalesce(sum(value), 0)"),
        "fact_sales": (FACT_LINES, "coalesce(sum(value), 0)"),
        "fact_daily_sales": (DAILY_FACT, _REVENUE),
    },
)

STORE_REPORT_TOTALS = _control_totals(
    "report_name",
    {
        "oltp_sales_by_category": (reports.STORE_SALES_BY_CATEGORY, _REVENUE),
        "oltp_orders_by_status": (reports.STORE_ORDERS_BY_STATUS, _REVENUE),
        "oltp_sales_by_weekday": (reports.STORE_SALES_BY_WEEKDAY, _REVENUE),
        "oltp_top_products": (reports.STORE_TOP_PRODUCTS, _REVENUE),
        "oltp_monthly_sales": (reports.STORE_MONTHLY_SALES, _REVENUE),
    },
)

WAREHOUSE_REPORT_TOTALS = _control_totals(
    "report_name",
    {
        "olap_sales_by_category": (reports.SALES_BY_CATEGORY, _REVENUE),
        "olap_monthly_sales": (reports.MONTHLY_SALES, _REVENUE),
        "olap_top_products": (reports.TOP_PRODUCTS, _REVENUE),
        "olap_status_statistics": (reports.STATUS_STATISTICS, _REVENUE),
        "olap_top_customers": (reports.TOP_CUSTOMERS, "coalesce(sum(total_spent), 0)"),
        "olap_quarterly_paid": (reports.QUARTERLY_PAID, _REVENUE),
    },
)

_LOADED_VIEWS = _control_totals(
    "view_name",
    {
        "agg_sales_by_category": (reports.CATEGORY_VIEW, "sum(total_revenue)"),
        "agg_sales_by_month": (reports.MONTH_VIEW, "sum(total_revenue)"),
        "agg_top_products": (reports.PRODUCT_VIEW, "sum(total_revenue)"),
        "agg_status_statistics": (reports.STATUS_VIEW, "sum(total_revenue)"),
        "agg_customer_statistics": (reports.CUSTOMER_VIEW, "sum(total_spent)"),
        "agg_dashboard": (reports.DASHBOARD, "sum(total_revenue)"),
    },
)

VIEW_TOTALS_BEFORE_AND_AFTER = f"""
WITH loaded AS ({_LOADED_VIEWS})
SELECT 1 AS stage, * FROM loaded
UNION ALL SELECT 0, view_name, if(view_name = 'agg_dashboard', 1, 0), NULL FROM loaded
"""

# Defines ``customers`` and ``facts`` after both the previous run and the current run.
TWO_RUNS_CTES = f"""
WITH first_extract AS (SELECT DISTINCT * FROM customer_extracts WHERE extract_date = {PREVIOUS_RUN}),
customers AS (
    SELECT customer_id, earlier.tracked IS NOT NULL AS customer_known,
           coalesce(earlier.tracked != later.tracked, false) AS changed,
           coalesce(later.full_name, earlier.full_name) AS full_name
    FROM {build_customer_attributes_sql("first_extract")} earlier
    FULL JOIN {build_customer_attributes_sql("store_customer")} later USING (customer_id)),
products AS (
    SELECT product_id, earlier.product_name IS NOT NULL AS product_known,
           coalesce(earlier.product_name, later.product_name) AS product_name
    FROM (SELECT DISTINCT product_id, product_name FROM product_extracts JOIN {CATEGORY_HIERARCHY} USING (subcategory_id)
          WHERE extract_date = {PREVIOUS_RUN}) earlier
    FULL JOIN {CATALOGUE} later USING (product_id)),
facts AS (
    SELECT *, loaded_on <= {PREVIOUS_RUN} AND customer_known AND product_known AS in_first_run,
           NOT (in_first_run AND changed) AS version_is_current
    FROM {ORDER_LINES} JOIN customers USING (customer_id) JOIN products USING (product_id) WHERE {IN_CALENDAR})
"""

FACTS_AFTER_TWO_RUNS = f"""
{TWO_RUNS_CTES}
SELECT sale_id, product_id, product_name, customer_id,
       if(in_first_run OR (customer_known AND NOT changed), {PREVIOUS_RUN}, {TODAY}) AS version_start,
       version_is_current, if(in_first_run, earlier.status_code, later.status_code) AS status_code,
       value AS total_amount, if(in_first_run, {PREVIOUS_RUN}, {TODAY}) AS last_updated
FROM facts
JOIN {order_statuses(f"loaded_on <= {PREVIOUS_RUN}")} earlier USING (sale_id)
JOIN {order_statuses()} later USING (sale_id)
"""

STORE_TOTALS_BY_STAGE = DELIVERY_CTES + " UNION ALL ".join(
    f"""
    SELECT {stage} AS stage, '{entity}' AS table_name, count(*) AS row_count,
           {"coalesce(sum(amount * price_per_piece::DECIMAL(38,4)), 0)" if entity == "sale_products" else "NULL"}
               ::DECIMAL(38,4) AS revenue, 9 AS tables_found
    FROM {from_template.format(entity)}"""
    for stage, from_template in enumerate(
        ["store_{} WHERE false", "store_{}", "loaded_{}"]
    )
    for entity in LAYOUTS
)
