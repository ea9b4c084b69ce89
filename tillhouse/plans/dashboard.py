"""End-to-end pipeline from delivered files to the dashboard."""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.defaults import CALENDAR
from tillhouse.functions.calendar import Period
from tillhouse.plans.store_load import load_delivery
from tillhouse.plans.warehouse_load import load_warehouse
from tillhouse.reports.views import publish_views
from tillhouse.sources.database import Database
from tillhouse.warehouse.stored import Warehouse


def refresh_dashboard(
    folder: str,
    store: Database,
    warehouse: Warehouse,
    run_date: date,
    calendar: Period = CALENDAR,
) -> DataFrame:
    """Publish the views, load the delivery in ``folder``, load the warehouse and return the dashboard."""
    publish_views(warehouse)
    load_delivery(folder, store, run_date)
    load_warehouse(store, warehouse, run_date, calendar=calendar)
    return warehouse.spark.table(f"{warehouse.schema}.agg_dashboard")
