"""Point-in-time snapshots of the store tables, for backfilling a warehouse."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.spec import Table
from tillhouse.model.store import (
    CUSTOMER,
    CUSTOMER_EXTRACTS,
    PRODUCT,
    PRODUCT_EXTRACTS,
    SALE,
    STATUS_UPDATE,
)
from tillhouse.operators.skew import aggregate_for_skew_join
from tillhouse.sources.tables import Overlay, Tables

EXTRACTS = {CUSTOMER: CUSTOMER_EXTRACTS, PRODUCT: PRODUCT_EXTRACTS}


def list_extract_dates(extracts: DataFrame) -> list[date]:
    """Return the distinct extract dates, oldest first."""
    return sorted(
        row.extract_date for row in extracts.select("extract_date").distinct().collect()
    )


def with_extracts_for_date(
    source: Tables, extract_date: date, *tables: Table
) -> Tables:
    """Return ``source`` with ``tables`` replaced by their deduplicated extracts for ``extract_date``."""
    extracts = {
        table: source.read(EXTRACTS[table]).filter(
            F.col("extract_date") == extract_date
        )
        for table in tables
    }
    return Overlay(
        source,
        {table: df.drop("extract_date").distinct() for table, df in extracts.items()},
    )


def filter_by_arrival_date(source: Tables, as_of_date: date) -> Tables:
    """Return ``source`` with only the orders and status updates loaded on or before ``as_of_date``."""
    is_loaded = F.col("loaded_on") <= as_of_date
    return Overlay(
        source,
        {
            table: source.read(table).filter(is_loaded)
            for table in (SALE, STATUS_UPDATE)
        },
    )


def get_snapshot_as_of(source: Tables, as_of_date: date) -> Tables:
    """Return a snapshot of the store on ``as_of_date``. Customer and product extracts must exist for that date."""
    return with_extracts_for_date(
        filter_by_arrival_date(source, as_of_date), as_of_date, CUSTOMER, PRODUCT
    )


def with_deleted_rows(source: Tables, *tables: Table) -> Tables:
    """Return ``source`` with each row deleted from ``tables`` restored from the latest extract that contains it.

    Orders can reference deleted customers and products. Without this, a warehouse load drops the affected lines.
    """

    def restore_deleted_rows(table: Table) -> DataFrame:
        current_rows = source.read(table)
        extracts = source.read(EXTRACTS[table])
        last_seen = aggregate_for_skew_join(
            extracts, [table.key], F.max("extract_date").alias("extract_date")
        )
        deleted_keys = last_seen.join(current_rows, table.key, "left_anti")
        deleted_rows = (
            extracts.join(deleted_keys, deleted_keys.columns, "left_semi")
            .drop("extract_date")
            .distinct()
        )
        return current_rows.unionByName(deleted_rows, allowMissingColumns=True)

    return Overlay(source, {table: restore_deleted_rows(table) for table in tables})
