"""The customer dimension, with SCD Type 2 history."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.model.spec import Table
from tillhouse.model.store import ADDRESS, CUSTOMER, CUSTOMER_EXTRACTS
from tillhouse.model.warehouse import DIM_CUSTOMER, ERASED_CUSTOMERS, OPEN_END_DATE
from tillhouse.operators.conform import conform
from tillhouse.operators.history import (
    detect_changes,
    close_versions,
    build_scd2_history,
)
from tillhouse.operators.merge import anti_join
from tillhouse.session import materialise
from tillhouse.sources.database import Database
from tillhouse.sources.tables import Tables
from tillhouse.warehouse.stored import Warehouse

UNKNOWN_LOCATION = "Unknown"
ERASED = "Erased"

_PII_COLUMNS = ("full_name", "email", "phone", "city")


class CustomerChanges(NamedTuple):
    added: int
    changed: int


def tracked_attributes() -> Column:
    """Return the struct used for change detection. Strings compare exactly, but a null phone equals an empty one."""
    return F.expr(
        "struct(full_name, email, coalesce(phone, '') AS phone, city, state, country)"
    )


def build_customer_rows(
    customers: DataFrame, addresses: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each customer's attributes and default address location, plus ``extra_columns``.

    All other columns are dropped, so password hashes never reach the warehouse.
    """
    locations = addresses.selectExpr(
        "address_id AS default_address_id", "town AS city", "state", "country"
    )
    return customers.join(locations, "default_address_id", "left").selectExpr(
        "customer_id",
        "concat(first_name, ' ', last_name) AS full_name",
        "email",
        "telephone AS phone",
        *(
            f"coalesce({column}, '{UNKNOWN_LOCATION}') AS {column}"
            for column in ("city", "state", "country")
        ),
        *extra_columns,
    )


def load_customers(
    source: Tables, warehouse: Warehouse, run_date: date
) -> CustomerChanges:
    """Insert a version for each new or changed customer, closing the previous version if there is one.

    Customers deleted from the source remain current. The dimension is rewritten only when a version is
    closed, and the closed and new versions are committed atomically.
    """
    history = warehouse.read(DIM_CUSTOMER)
    snapshot = mask_erased_customers(
        build_customer_rows(source.read(CUSTOMER), source.read(ADDRESS)),
        warehouse.read(ERASED_CUSTOMERS),
    )
    changes = materialise(
        detect_changes(snapshot, history, "customer_id", tracked_attributes())
    )
    change_counts = CustomerChanges(
        *changes.selectExpr("count_if(is_new)", "count_if(NOT is_new)").first()
    )

    new_versions = conform(changes, DIM_CUSTOMER, run_date)
    if change_counts.changed:
        updated_history = close_versions(history, changes, "customer_id", run_date)
        warehouse.replace(DIM_CUSTOMER, updated_history.unionByName(new_versions))
    elif change_counts.added:
        warehouse.append(DIM_CUSTOMER, new_versions)
    return change_counts


def backfill_customers(source: Tables, warehouse: Warehouse) -> None:
    """Backfill an empty dimension from all extracts in one pass, equivalent to loading them sequentially."""
    if not warehouse.read(DIM_CUSTOMER).isEmpty():
        raise ValueError(
            f"{DIM_CUSTOMER.name} already has versions, to which facts may point"
        )
    snapshots = build_customer_rows(
        source.read(CUSTOMER_EXTRACTS).distinct(), source.read(ADDRESS), "extract_date"
    )
    versions = build_scd2_history(
        snapshots, "customer_id", "extract_date", tracked_attributes(), OPEN_END_DATE
    )
    warehouse.append(
        DIM_CUSTOMER,
        conform(
            mask_erased_customers(versions, warehouse.read(ERASED_CUSTOMERS)),
            DIM_CUSTOMER,
        ),
    )


def erase_customers(
    customers: DataFrame,
    database: Database,
    run_date: date,
    tables: Sequence[Table] = (DIM_CUSTOMER,),
) -> list[str]:
    """Mask the PII of ``customers`` in ``tables`` and prevent later loads from restoring it.

    Keys, validity periods, state and country are preserved, so facts keep their revenue and region, and new order
    lines still join to a current version. Returns the tables' superseded folders. These are no longer read, but
    still contain the PII until they are deleted.
    """
    old_paths = [
        database.folder.path(t.name, name)
        for t in tables
        for name in database.folder.children(t.name)
    ]
    already_erased = database.read(ERASED_CUSTOMERS)
    new_requests = anti_join(
        customers.select("customer_id").distinct(),
        already_erased,
        ["customer_id"],
        unique=True,
    )
    with database.load("erasure") as transaction:
        all_erased = already_erased.unionByName(
            transaction.append(
                ERASED_CUSTOMERS, conform(new_requests, ERASED_CUSTOMERS, run_date)
            )
        )
        for table in tables:
            transaction.replace(
                table, mask_erased_customers(database.read(table), all_erased)
            )
    return old_paths


def mask_erased_customers(df: DataFrame, erased_customers: DataFrame) -> DataFrame:
    """Return ``df`` with the PII columns of ``erased_customers`` set to ``ERASED``."""
    return (
        df.join(
            erased_customers.select("customer_id", F.lit(ERASED).alias("_replacement")),
            "customer_id",
            "left",
        )
        .withColumns(
            {column: F.coalesce("_replacement", column) for column in _PII_COLUMNS}
        )
        .drop("_replacement")
    )
