import gzip

import pytest

from tests.support import row_multiset, rows, write_csv_files
from tillhouse.model.store import CSV_LINES
from tillhouse.sources.delivery import open_delivery, read_delivery, write_delivery
from tillhouse.sources.tables import ParquetFolder

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": 1000,
    "spark.sql.files.openCostInBytes": 0,
}


def test_line_numbers_are_independent_of_input_splits(spark, tmp_path, configure):
    records = {
        "sale": [f"line {line_no}" for line_no in range(2, 1500)],
        "sale_products-07": ["", "line 3"],
    }
    delivery_dir = write_csv_files(tmp_path / "delivery", records)
    unsplit_files = open_delivery(spark, delivery_dir).files
    configure(SMALL_SPLITS)
    lines, files = open_delivery(spark, delivery_dir)
    assert rows(
        lines.filter("line_no > 1").orderBy("file_name", "line_no"),
        "entity",
        "line_no",
        "line_text",
    ) == [
        *(("sale", line_no, f"line {line_no}") for line_no in range(2, 1500)),
        ("sale_products", 2, ""),
        ("sale_products", 3, "line 3"),
    ]
    assert [file.entity for file in files] == [
        "sale",
        "sale_products",
    ] and files == unsplit_files


def test_reads_unix_line_endings_without_trailing_newline(spark, tmp_path):
    (tmp_path / "sale.csv").write_bytes(b"header\na\rb\nlast")
    (tmp_path / "notes.txt").write_text("not a part of the delivery")
    lines = read_delivery(spark, str(tmp_path)).orderBy("line_no")
    assert rows(lines, "line_text") == [("header",), ("a\rb",), ("last",)]


def test_records_round_trip_with_many_partitions(
    spark, awkward, tmp_path, many_tasks, configure
):
    configure({**SMALL_SPLITS, "spark.sql.shuffle.partitions": 25})
    records = (
        ParquetFolder(spark, awkward)
        .read(CSV_LINES)
        .filter("line_no > 1")
        .drop("line_id")
    )
    write_delivery(records, str(tmp_path / "delivery"))
    assert row_multiset(
        read_delivery(spark, str(tmp_path / "delivery")).filter("line_no > 1")
    ) == row_multiset(records)


def test_digest_depends_on_content_not_directory(spark, tmp_path):
    def compute_digest(dir_name: str, records: list[str]) -> str:
        return (
            open_delivery(
                spark, write_csv_files(tmp_path / dir_name, {"sale": records})
            )
            .files[0]
            .digest
        )

    assert (
        compute_digest("a", ["x", "y"])
        == compute_digest("b", ["x", "y"])
        != compute_digest("c", ["y", "x"])
    )


def test_reads_uppercase_extensions_and_compressed_files(spark, tmp_path):
    (tmp_path / "address.CSV").write_text("header\nan address")
    (tmp_path / "sale-day 1.csv.gz").write_bytes(gzip.compress(b"header\nan order"))
    (tmp_path / "product.csv").touch()
    records = read_delivery(spark, str(tmp_path)).filter("line_no > 1")
    assert sorted(rows(records, "entity", "line_text")) == [
        ("address", "an address"),
        ("sale", "an order"),
    ]


@pytest.mark.parametrize("name", ["sale.xlsx", "Sale-2.txt", "sale.csv.zip", "sale"])
def test_rejects_entity_file_with_unsupported_format(spark, tmp_path, name):
    (tmp_path / name).write_text("header\nan order")
    with pytest.raises(ValueError, match=name):
        read_delivery(spark, str(tmp_path))
