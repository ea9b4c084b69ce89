"""Batch DuckDB reference queries, used to test the final output of the streaming jobs."""

from tillhouse.ingest.duckdb_sql import SALE_VERDICTS
from tillhouse.store.duckdb_sql import TODAY, order_statuses
from tillhouse.warehouse.duckdb_sql import DAILY_FACT, LINE_FACT

STREAMED_SALE_VERDICTS = f"SELECT * EXCLUDE (sale_id) FROM ({SALE_VERDICTS})"

STREAMED_LINE_FACT = f"SELECT * EXCLUDE (last_updated) FROM ({LINE_FACT})"

STREAMED_DAILY_FACT = f"SELECT * EXCLUDE (last_updated) FROM ({DAILY_FACT})"

DISTINCT_UPDATES = (
    "SELECT DISTINCT sale_id, status_change, update_date FROM store_status_update"
)

CURRENT_STATUSES = f"""
SELECT sale_id, status_code, status_code IN ('Delivered', 'Cancelled') AS is_final, status_update_id, update_date,
       count(*) OVER (PARTITION BY sale_id) AS update_count
FROM store_status_update JOIN {order_statuses()} USING (sale_id)
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY update_date DESC NULLS FIRST, status_update_id DESC) = 1
"""

OVERDUE_ORDERS = f"""
SELECT sale_id, customer_id, loaded_on, loaded_on + 7 AS deadline
FROM store_sale s
WHERE deadline < {TODAY} AND NOT EXISTS (
    FROM store_status_update u
    WHERE u.sale_id = s.sale_id AND status_change IN ('Shipped', 'Delivered', 'Cancelled')
      AND u.loaded_on BETWEEN s.loaded_on AND s.loaded_on + 7)
"""
