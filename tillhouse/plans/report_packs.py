"""Run a set of reports in one job and write each to its own folder."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.spec import Field, Table
from tillhouse.operators.audit import control_totals
from tillhouse.reports import store as store_reports
from tillhouse.reports import warehouse as warehouse_reports
from tillhouse.session import run_concurrently
from tillhouse.sources.database import Database
from tillhouse.sources.tables import Tables
from tillhouse.warehouse.stored import StarSchema


def write_store_reports(store: Tables, output_path: str) -> DataFrame:
    """Write the five store reports and return the row count and revenue written for each."""
    return _write_pack(store.spark, store_reports.all_reports(store), output_path)


def write_warehouse_reports(warehouse: StarSchema, output_path: str) -> DataFrame:
    """Write the six warehouse reports and return the row count and revenue written for each."""
    return _write_pack(
        warehouse.spark, warehouse_reports.all_reports(warehouse), output_path
    )


def read_report(spark: SparkSession, output_path: str, name: str) -> DataFrame:
    """Read the latest version of a report."""
    report_db = Database(spark, output_path)
    version_folders = report_db.live_folders(Table(name, ()))
    if not version_folders:
        raise FileNotFoundError(f"no report {name} has been written to {output_path}")
    return spark.read.parquet(report_db.folder.path(name, *version_folders))


def _write_pack(
    spark: SparkSession, reports: Mapping[str, DataFrame], output_path: str
) -> DataFrame:
    """Replace all reports atomically, so readers never see a mix of two runs."""
    with Database(spark, output_path).load("reports") as load:

        def write_report(name: str, df: DataFrame) -> DataFrame:
            return load.replace(
                Table(name, tuple(Field(*column) for column in df.dtypes)), df
            )

        written = run_concurrently(
            spark, [partial(write_report, name, df) for name, df in reports.items()]
        )
    return control_totals(dict(zip(reports, written)), "report_name")
