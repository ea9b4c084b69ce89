"""Test helpers for writing small exports and comparing Spark results with DuckDB."""

import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tillhouse.model.spec import MONEY, Table
from tillhouse.model.store import (
    CSV_LINES,
    CUSTOMER_EXTRACTS,
    PRODUCT_EXTRACTS,
    STORE_TABLES,
)

EXPORTED_TABLES = (*STORE_TABLES, PRODUCT_EXTRACTS, CUSTOMER_EXTRACTS, CSV_LINES)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    MONEY: pa.decimal128(20, 4),
}


def write_export(export_dir: Path, tables: Mapping[Table, Sequence[tuple]]) -> str:
    """Write a Parquet export. Tables missing from ``tables`` are written empty."""
    for table in EXPORTED_TABLES:
        append_export_file(export_dir, table, tables.get(table, []))
    return str(export_dir)


def append_export_file(
    export_dir: Path | str, table: Table, rows: Sequence[tuple]
) -> None:
    """Atomically add a Parquet file to an exported table, so Spark never reads a partial file."""
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    table_dir = Path(export_dir, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / "_incomplete")
    (table_dir / "_incomplete").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_csv_files(delivery_dir: Path, records: Mapping[str, Sequence[str]]) -> str:
    """Write a delivery with one spreadsheet-style CSV per entity: byte-order mark, header and CRLF line endings."""
    delivery_dir.mkdir(parents=True)
    for name, lines in records.items():
        (delivery_dir / f"{name}.csv").write_bytes(
            "".join(f"{line}\r\n" for line in ["\ufeffheader", *lines]).encode()
        )
    return str(delivery_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving the DataFrame's order."""
    return [
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    ]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset for order-independent comparison."""
    return Counter(rows(df, *columns))


def run_sql(sql: str, export_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Run DuckDB SQL over the export in ``export_dir``."""
    connection = duckdb.connect()
    for table in EXPORTED_TABLES:
        path = Path(export_dir, f"{table.name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
    return connection.execute(sql)


def assert_matches_sql(
    result_df: DataFrame, sql: str, export_dir: Path | str, free: Sequence[str] = ()
) -> None:
    """Assert that columns and rows match the DuckDB query, ignoring the nondeterministic columns in ``free``."""
    cursor = run_sql(sql, export_dir)
    comparable_df = result_df.drop(*free)
    assert comparable_df.columns == [name for name, *_ in cursor.description]
    actual, expected = (
        sorted(records, key=_non_float_sort_key)
        for records in (rows(comparable_df), cursor.fetchall())
    )
    assert actual == [
        tuple(pytest.approx(cell) if type(cell) is float else cell for cell in row)
        for row in expected
    ]


def _non_float_sort_key(row: tuple) -> tuple:
    return tuple((cell is None, cell) for cell in row if type(cell) is not float)
