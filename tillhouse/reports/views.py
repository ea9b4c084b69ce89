"""Six summary views for SQL users."""

from pyspark.sql import DataFrame

from tillhouse.model.warehouse import WAREHOUSE_TABLES
from tillhouse.reports import summaries
from tillhouse.warehouse.stored import (
    CATALOGUE_SQL,
    KEYED_LINES_SQL,
    ORDER_TOTALS_SQL,
    StarSchema,
    Warehouse,
)

VIEWS = {
    "agg_sales_by_category": f"""
        SELECT category_name, category_group, total_orders, total_items_sold, total_revenue,
               avg_order_value, unique_customers, paid_revenue
        FROM ({summaries.BY_CATEGORY})
        ORDER BY total_revenue DESC, category_name
    """,
    "agg_sales_by_month": f"""
        SELECT year, month, month_name, total_orders, total_items_sold, total_revenue,
               avg_order_value, unique_customers
        FROM ({summaries.BY_MONTH})
        ORDER BY year DESC, month DESC
    """,
    "agg_top_products": summaries.top_products_sql(10),
    "agg_status_statistics": f"""
        SELECT status_code, status_group, is_final, total_orders, total_revenue, avg_order_value
        FROM ({summaries.BY_STATUS})
        ORDER BY total_orders DESC, status_code
    """,
    "agg_customer_statistics": f"""
        SELECT customer_id, full_name, email, phone, city, state, total_orders,
               total_items_sold AS total_items_purchased, total_revenue AS total_spent, avg_order_value
        FROM ({summaries.BY_CURRENT_CUSTOMER})
        ORDER BY total_spent DESC, customer_id
        LIMIT 20
    """,
    "agg_dashboard": f"""
        SELECT total_orders, total_items_sold, total_revenue, avg_order_value,
               unique_customers, products_sold, paid_orders, paid_percentage
        FROM ({summaries.OVERALL})
    """,
}


def publish_views(warehouse: Warehouse) -> None:
    """Create any missing tables, then create or replace the six views in the warehouse's catalog schema.

    View definitions are resolved at query time, so they always reflect the latest load.
    """
    if not warehouse.schema:
        raise ValueError("open the warehouse with a schema name to publish its views")
    warehouse.create(*WAREHOUSE_TABLES)
    relations = {
        table.name: f"{warehouse.schema}.{table.name}" for table in WAREHOUSE_TABLES
    }
    relations["keyed_lines"] = f"({KEYED_LINES_SQL.format(**relations)})"
    relations["catalogue"] = f"({CATALOGUE_SQL.format(**relations)})"
    relations["order_totals"] = f"({ORDER_TOTALS_SQL.format(**relations)})"
    for view_name, sql in VIEWS.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {warehouse.schema}.{view_name} AS {sql.format(**relations)}"
        )


def publish_session_view(warehouse: StarSchema, view_name: str) -> DataFrame:
    """Register a temp view over the current warehouse snapshot and return its DataFrame."""
    view_df = summaries.run_warehouse_sql(warehouse, VIEWS[view_name])
    view_df.createOrReplaceTempView(view_name)
    return view_df
