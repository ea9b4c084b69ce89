"""Run the end-to-end jobs on the export in ``folder``, writing all output to scratch locations."""

import logging
import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import PREVIOUS_RUN_DATE, RUN_DATE
from tillhouse.functions.money import LINE_VALUE
from tillhouse.ingest.queries import restore_delivery
from tillhouse.model.store import SALE_PRODUCTS, STORE_TABLES
from tillhouse.model.warehouse import DIM_CUSTOMER, DIM_PRODUCT, DIM_STATUS, FACT_SALES
from tillhouse.plans.dashboard import refresh_dashboard
from tillhouse.plans.report_packs import write_store_reports, write_warehouse_reports
from tillhouse.plans.store_load import load_delivery
from tillhouse.reports.views import VIEWS, publish_views
from tillhouse.session import materialise, run_concurrently, scratch_folder
from tillhouse.sources.database import Database
from tillhouse.sources.tables import ParquetFolder, Tables
from tillhouse.store.schema import publish_store
from tillhouse.store.snapshots import get_snapshot_as_of
from tillhouse.warehouse.queries import with_dimension_attributes
from tillhouse.warehouse.stored import Warehouse

log = logging.getLogger(__name__)


def scratch_store(source: Tables) -> Database:
    """Create a scratch copy of the nine store tables."""
    store = Database.scratch(source.spark)
    store.copy_from(source, STORE_TABLES)
    return store


def prepare_delivery_and_store(source: Tables) -> tuple[str, Database]:
    """Restore the delivery and return its folder with a scratch copy of the target tables."""
    delivery, store = run_concurrently(
        source.spark,
        [partial(restore_delivery, source), partial(scratch_store, source)],
    )
    return delivery, store


def snapshots_by_run_date(source: Tables) -> dict[date, Tables]:
    """Return source snapshots for the previous and current run dates."""
    return {
        PREVIOUS_RUN_DATE: get_snapshot_as_of(source, PREVIOUS_RUN_DATE),
        RUN_DATE: source,
    }


def store_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivery into the store tables and return accepted and rejected record counts per entity."""
    delivery, store = prepare_delivery_and_store(ParquetFolder(spark, folder))
    return load_delivery(delivery, store, RUN_DATE)


def csv_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivery into the store tables, build a new warehouse and return its dashboard."""
    delivery, store = prepare_delivery_and_store(ParquetFolder(spark, folder))
    return refresh_dashboard(
        delivery, store, _create_scratch_warehouse(spark), RUN_DATE
    )


def store_report_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five store reports and return the row count and revenue of each."""
    return write_store_reports(
        ParquetFolder(spark, folder), scratch_folder(spark, "reports")
    )


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(
        spark, scratch_folder(spark, "warehouse"), schema=_scratch_schema_name()
    )


def _scratch_schema_name() -> str:
    return f"scratch_{uuid.uuid4().hex[:12]}"
