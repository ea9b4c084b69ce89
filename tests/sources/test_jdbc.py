"""JDBC extraction tests using embedded Derby, which ships with Spark and runs in-process without opening a port."""

from collections import Counter
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.shops import make_edge_case_shop
from tests.support import assert_matches_sql, row_multiset, rows
from tillhouse.cli import main
from tillhouse.defaults import RUN_DATE
from tillhouse.model.store import CUSTOMER, SALE, SALE_PRODUCTS, STORE_TABLES
from tillhouse.sources.database import Database
from tillhouse.warehouse.duckdb_sql import LINE_FACT
from tillhouse.warehouse.queries import denormalise_line_fact
from tillhouse.warehouse.stored import Warehouse

DAY = date(2026, 2, 7)
PRICE = Decimal("9999999999999999.9999")
ORDERS = [
    (-5, None, "", 1, 1, False, DAY),
    (2**40, DAY, "Доставлен ", 2**41, 1, True, DAY),
]
LINES = [
    (-5, 1, -2, Decimal("0.0001")),
    (7, 1, 1, PRICE),
    (2**40, 1, 1, PRICE),
    (2**40, 2, 0, PRICE),
]


def create_database(spark, name: str, tables: dict) -> str:
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    jdbc_url = f"jdbc:derby:memory:{name};create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(jdbc_url)
    for table, records in tables.items():
        columns_ddl = table.schema.replace(" string", " clob")
        connection.createStatement().execute(
            f"CREATE TABLE {table.name} ({columns_ddl})"
        )
        spark.createDataFrame(records, table.schema).write.jdbc(
            jdbc_url, table.name, "append"
        )
    connection.close()
    return jdbc_url


@pytest.fixture(scope="module")
def url(spark) -> str:
    return create_database(spark, "orders", {SALE: ORDERS, SALE_PRODUCTS: LINES})


def test_import_store_copies_all_tables(spark, tmp_path):
    shop = {
        table: records
        for table, records in make_edge_case_shop().items()
        if table in STORE_TABLES
    }
    assert (
        main(
            [
                "import-store",
                create_database(spark, "shop", shop),
                str(tmp_path),
                "--connections",
                "2",
            ]
        )
        == 0
    )
    store = Database(spark, str(tmp_path))
    assert all(
        row_multiset(store.read(table)) == Counter(records)
        for table, records in shop.items()
    )


def test_warehouse_load_does_not_require_password_column(spark, awkward, tmp_path):
    shop = {
        table: records
        for table, records in make_edge_case_shop().items()
        if table in STORE_TABLES
    }
    shop[replace(CUSTOMER, fields=CUSTOMER.fields[:-1])] = [
        customer[:-1] for customer in shop.pop(CUSTOMER)
    ]
    jdbc_url = create_database(spark, "guarded", shop)
    assert (
        main(
            [
                "load-warehouse",
                jdbc_url,
                str(tmp_path),
                "--date",
                str(RUN_DATE),
                "--connections",
                "2",
            ]
        )
        == 0
    )
    assert_matches_sql(
        denormalise_line_fact(Warehouse(spark, str(tmp_path))),
        LINE_FACT,
        awkward,
        free=["sales_key"],
    )
