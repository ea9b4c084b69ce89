"""The jobs on the command line: ``python -m tillhouse JOB ...``. Locations are any path that Spark can read."""

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import CALENDAR
from tillhouse.functions.calendar import Period
from tillhouse.model.spec import Table
from tillhouse.model.store import QUARANTINE, STORE_TABLES
from tillhouse.model.warehouse import WAREHOUSE_TABLES
from tillhouse.operators.audit import row_counts
from tillhouse.operators.constraints import audit_constraints, declared_rules
from tillhouse.plans import report_packs, store_load, warehouse_load
from tillhouse.plans.dashboard import refresh_dashboard
from tillhouse.queries import PACKAGES, discover_queries
from tillhouse.reports.views import publish_views
from tillhouse.session import build_session, temporary_scratch
from tillhouse.sources.database import Database
from tillhouse.sources.delivery import write_delivery
from tillhouse.sources.jdbc import JdbcSource
from tillhouse.sources.tables import ParquetFolder
from tillhouse.store.orphans import copy_without_orphans
from tillhouse.store.schema import publish_store
from tillhouse.warehouse.stored import Warehouse

# The JDBC options that are taken from the environment, which keeps them out of process listings.
_CREDENTIAL_ENV_VARS = {
    "user": "TILLHOUSE_JDBC_USER",
    "password": "TILLHOUSE_JDBC_PASSWORD",
}

_MAX_DISPLAY_ROWS = 50


class JobFailed(Exception):
    """The job found its data missing or unfit."""


def import_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill the shop's tables from a Parquet export or a JDBC address."""
    source = _open_jdbc_source(spark, args.source, args.connections) or ParquetFolder(
        spark, args.source
    )
    store = _open_target_store(spark, args)
    store.copy_from(source, STORE_TABLES)
    _show(row_counts(store, STORE_TABLES))


def load_delivery(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of CSV files into the shop's tables."""
    store = _open_target_store(spark, args)
    if not args.all_or_nothing:
        _show(store_load.load_delivery(args.delivery, store, args.date))
        return
    attempt = store_load.load_delivery_atomically(args.delivery, store, args.date)
    _show(store_load.attempt_report(attempt, store))
    if not attempt.committed:
        _show(attempt.fatal_records.orderBy("file_name", "line_no"))
        raise JobFailed(
            f"nothing was loaded; the table {store_load.FATAL_RECORDS.name} lists every fatal record"
        )


def export_rejects(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a day's quarantined records to a new delivery folder, to be corrected and loaded again."""
    quarantine = _open_existing_store(spark, args).read(QUARANTINE)
    write_delivery(quarantine.filter(quarantine.loaded_on == args.date), args.delivery)


def load_warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the warehouse up to date with the shop's tables, stored or at a JDBC address."""
    database = _open_jdbc_source(spark, args.store, args.connections)
    store = database or _open_existing_store(spark, args)
    warehouse = Warehouse(spark, args.warehouse, args.schema)
    if args.schema:
        publish_views(warehouse)
    load = (
        warehouse_load.load_warehouse_from_database
        if database
        else warehouse_load.load_warehouse
    )
    report = load(
        store,
        warehouse,
        args.date,
        calendar=Period(*args.calendar),
        reset=args.reset,
        update_statuses=args.update_statuses,
        validate=args.validate,
    )
    _show(report.tables)


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a delivery and the warehouse, publish the views and show the dashboard."""
    store = Database(spark, args.store)
    warehouse = Warehouse(spark, args.warehouse, args.schema)
    _show(
        refresh_dashboard(
            args.delivery, store, warehouse, args.date, Period(*args.calendar)
        )
    )


def store_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the five reports on the shop's tables."""
    _show(
        report_packs.write_store_reports(_open_existing_store(spark, args), args.output)
    )


def warehouse_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the six reports on the warehouse."""
    _show(
        report_packs.write_warehouse_reports(
            _open_existing_warehouse(spark, args), args.output
        )
    )


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the shop's tables against their declared rules and write the offending rows."""
    broken = audit_constraints(
        _open_existing_store(spark, args),
        declared_rules(STORE_TABLES),
        Database(spark, args.output),
    )
    if not broken.isEmpty():
        _show(broken)
        raise JobFailed(
            f"some rules are broken; the offending rows are in {args.output}"
        )


def remove_orphans(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a copy of the shop's tables in which every reference resolves, and quarantine the other rows."""
    _show(
        copy_without_orphans(
            _open_existing_store(spark, args), Database(spark, args.output)
        )
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a Parquet export and write its result to a new folder."""
    discover_queries()[args.name](spark, args.export).write.parquet(args.output)
    _show(spark.read.parquet(args.output))


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take in the files that have landed in an export since this job last ran with the same workspace."""
    _show(
        discover_queries(["streaming"])[args.name](spark, args.export, args.workspace)
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail data warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or else local"
    )
    jobs = parser.add_subparsers(title="jobs", metavar="JOB", required=True)

    def add(job, *positional: str, parents=()) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        options = jobs.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=list(parents)
        )
        options.set_defaults(job=job)
        for argument in positional:
            options.add_argument(argument)
        return options

    dated = argparse.ArgumentParser(add_help=False)
    dated.add_argument(
        "--date",
        type=date.fromisoformat,
        default=date.today(),
        help="day of the run (default: today)",
    )
    calendar = argparse.ArgumentParser(add_help=False)
    calendar.add_argument(
        "--calendar",
        nargs=2,
        type=date.fromisoformat,
        default=(CALENDAR.first, CALENDAR.last),
        metavar=("FIRST", "LAST"),
        help=f"days whose orders become facts (default: {CALENDAR.first} {CALENDAR.last})",
    )

    jdbc = argparse.ArgumentParser(add_help=False)
    jdbc.add_argument(
        "--connections", type=int, default=8, help="JDBC connections per table"
    )
    cataloged = argparse.ArgumentParser(add_help=False)
    cataloged.add_argument(
        "--schema", help="publish the shop's tables in this schema of the SQL catalog"
    )

    add(import_store, "source", "store", parents=[jdbc, cataloged])

    options = add(load_delivery, "delivery", "store", parents=[dated, cataloged])
    options.add_argument(
        "--all-or-nothing",
        action="store_true",
        help="load nothing if any record is fatal",
    )

    add(export_rejects, "store", "delivery", parents=[dated])

    options = add(load_warehouse, "store", "warehouse", parents=[dated, calendar, jdbc])
    options.add_argument(
        "--schema",
        help="publish the tables and views in this schema of the SQL catalog",
    )
    options.add_argument(
        "--reset", action="store_true", help="empty the warehouse first"
    )
    options.add_argument(
        "--update-statuses",
        action="store_true",
        help="give stored lines their present status",
    )
    options.add_argument(
        "--validate",
        action="store_true",
        help="check every key, foreign key and length afterwards",
    )

    options = add(
        dashboard, "delivery", "store", "warehouse", parents=[dated, calendar]
    )
    options.add_argument(
        "--schema",
        default="tillhouse",
        help="schema of the SQL catalog (default: tillhouse)",
    )

    add(store_reports, "store", "output")
    add(warehouse_reports, "warehouse", "output")
    add(audit, "store", "output")
    add(remove_orphans, "store", "output")

    for job, packages, destination in (
        (query, PACKAGES, "output"),
        (stream, ["streaming"], "workspace"),
    ):
        options = add(job)
        options.add_argument(
            "name",
            choices=discover_queries(packages),
            metavar="name",
            help="one of: %(choices)s",
        )
        options.add_argument("export")
        options.add_argument(destination)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 1 if it found its data missing or unfit."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log = logging.getLogger("tillhouse")
    log.setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        with temporary_scratch(spark):
            args.job(spark, args)
    except JobFailed as failure:
        log.error("%s", failure)
        return 1
    return 0


def _open_jdbc_source(
    spark: SparkSession, address: str, connections: int
) -> JdbcSource | None:
    if not address.startswith("jdbc:"):
        return None
    credentials = {
        option: os.environ[name]
        for option, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return JdbcSource(spark, address, credentials, connections)


def _open_target_store(spark: SparkSession, args: argparse.Namespace) -> Database:
    return (
        publish_store(spark, args.store, args.schema)
        if args.schema
        else Database(spark, args.store)
    )


def _open_existing_store(spark: SparkSession, args: argparse.Namespace) -> Database:
    store = Database(spark, args.store)
    _require_tables(store, STORE_TABLES)
    return store


def _open_existing_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    _require_tables(warehouse, WAREHOUSE_TABLES)
    return warehouse


def _require_tables(database: Database, tables: Sequence[Table]) -> None:
    """A table that was never written reads as empty, so a mistyped location would go unnoticed."""
    if missing := [table.name for table in tables if not database.exists(table)]:
        raise JobFailed(f"{database.folder.location} lacks {', '.join(missing)}")


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)
