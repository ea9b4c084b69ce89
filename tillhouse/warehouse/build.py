"""Concurrent loading of all six dimensions."""

from datetime import date
from functools import partial

from tillhouse.functions.calendar import Period
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Tables
from tillhouse.warehouse.customers import CustomerChanges, load_customers
from tillhouse.warehouse.dimensions import (
    load_calendar,
    load_product_hierarchy,
    load_statuses,
)
from tillhouse.warehouse.stored import Warehouse


def load_dimensions(
    source: Tables, warehouse: Warehouse, run_date: date, calendar: Period
) -> CustomerChanges:
    """Load all dimensions. Facts are loaded afterwards, once the surrogate keys are assigned."""
    customer_changes, *_ = run_concurrently(
        warehouse.spark,
        [
            partial(load_customers, source, warehouse, run_date),
            partial(load_product_hierarchy, source, warehouse, run_date),
            partial(load_calendar, warehouse, calendar),
            partial(load_statuses, warehouse),
        ],
    )
    return customer_changes
