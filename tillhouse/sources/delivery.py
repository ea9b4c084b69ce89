"""Read and write deliveries: folders of CSV files, represented as numbered lines.

Two layouts are supported:

* plain files named after their entity: ``sale.csv``, or ``sale-0000.csv``, ``sale-0001.csv`` and so on. The
  extension is case-insensitive and may be followed by ``.gz`` or ``.bz2``;
* files too large for one writer, each split into consecutive part files:
  ``entity=sale/file_name=sale-0000.csv/part-00000...``.

Files are UTF-8 with CRLF or LF line endings. Line 1 of each file is a header.
"""

import re
from collections.abc import Collection
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.model.store import STORE_TABLES
from tillhouse.session import materialise
from tillhouse.sources.files import Folder

_FILE_KEY = ("entity", "file_name")
_SPLIT_KEY = ("path", "split_start")
_CSV_GLOB = "*.[cC][sS][vV]{,.gz,.bz2}"
_ENTITY_NAME_PATTERN = "^[^.-]*"


class DeliveredFile(NamedTuple):
    """A file in a delivery. ``digest`` depends only on its name and lines, not on its folder or input splits."""

    entity: str
    file_name: str
    digest: str


class Delivery(NamedTuple):
    """A delivery's ``lines``, as returned by :func:`read_delivery`, and the metadata of its ``files``."""

    lines: DataFrame
    files: list[DeliveredFile]

    def without(self, digests: Collection[str]) -> "Delivery":
        """Return the delivery excluding files with the given digests."""
        excluded_files = [
            f"{file.entity}/{file.file_name}"
            for file in self.files
            if file.digest in digests
        ]
        lines = (
            self.lines.filter(~F.concat_ws("/", *_FILE_KEY).isin(excluded_files))
            if excluded_files
            else self.lines
        )
        return Delivery(
            lines, [file for file in self.files if file.digest not in digests]
        )


def open_delivery(spark: SparkSession, location: str) -> Delivery:
    lines = read_delivery(spark, location)
    digest_parts = (
        F.hex(F.bit_xor(F.xxhash64(F.lit(seed), *_FILE_KEY, "line_no", "line_text")))
        for seed in (1, 2)
    )
    files = (
        lines.fillna({"entity": ""})
        .groupBy(*_FILE_KEY)
        .agg(F.concat_ws("-", *digest_parts))
        .collect()
    )
    return Delivery(lines, sorted(DeliveredFile(*file) for file in files))


def read_delivery(spark: SparkSession, location: str) -> DataFrame:
    """Read every physical line of the delivery as ``entity, file_name, line_no, line_text``.

    Large files are read in multiple input splits. A line's number is its position within its split plus the
    line counts of the file's earlier splits. Lines are materialised partitioned by entity, so loading one
    entity scans only its partition. Raises ``ValueError`` if a file is named after an entity but is not a CSV file.
    """
    reader = spark.read.option("lineSep", "\n")
    names = Folder(spark, location).children()
    if any(name.startswith("entity=") for name in names):
        _raise_on_unread_files(names, read=())
        raw_lines = reader.schema("value string, entity string, file_name string").text(
            location
        )
        file_key_exprs = _FILE_KEY
    else:
        raw_lines = reader.option("pathGlobFilter", _CSV_GLOB).text(location)
        _raise_on_unread_files(
            names,
            read={unquote(path).rpartition("/")[2] for path in raw_lines.inputFiles()},
        )
        file_key_exprs = (
            f"regexp_extract(_metadata.file_name, '{_ENTITY_NAME_PATTERN}', 0) AS entity",
            "_metadata.file_name AS file_name",
        )
    indexed_lines = raw_lines.selectExpr(
        *file_key_exprs,
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )
    lines = materialise(indexed_lines, partition_by=["entity"])
    return lines.join(_split_offsets(lines), list(_SPLIT_KEY)).selectExpr(
        *_FILE_KEY, "place + offset AS line_no", "line_text"
    )


def _raise_on_unread_files(names: list[str], read: Collection[str]) -> None:
    entities = {table.short_name for table in STORE_TABLES}
    entity_files = (
        name
        for name in names
        if re.match(_ENTITY_NAME_PATTERN, name)[0].lower() in entities
    )
    if unread := [name for name in entity_files if name not in read]:
        raise ValueError(
            f"these are named after an entity, but cannot be read as a part of the delivery: {unread}"
        )


def _split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's ``offset``, which is added to a line's ``place`` to get its line number in the file."""
    splits = lines.groupBy(*_FILE_KEY, *_SPLIT_KEY).agg(
        F.min("place").alias("first_place"), F.count("*").alias("length")
    )
    file_window = Window.partitionBy(*_FILE_KEY).orderBy(F.length("path"), *_SPLIT_KEY)
    cumulative_counts = splits.withColumn(
        "last_line_no", F.sum("length").over(file_window)
    )
    return materialise(
        cumulative_counts.selectExpr(
            *_SPLIT_KEY, "last_line_no - length + 1 - first_place AS offset"
        )
    )


def write_delivery(lines: DataFrame, location: str) -> None:
    """Write numbered lines as UTF-8 files with CRLF line endings. The target folder must not exist yet.

    A file with no header in ``lines`` gets an empty one, so its first record is not read as the header.
    """
    existing_headers = (
        lines.filter("line_no = 1")
        .groupBy(*_FILE_KEY)
        .agg(F.max("line_text").alias("header"))
    )
    files = (
        lines.select(*_FILE_KEY)
        .distinct()
        .join(existing_headers, list(_FILE_KEY), "left")
    )
    headers = files.selectExpr(
        *_FILE_KEY, "1 AS line_no", "coalesce(header, '') AS line_text"
    )
    (
        lines.filter("line_no > 1")
        .select(*headers.columns)
        .unionByName(headers)
        .orderBy(*_FILE_KEY, "line_no")
        .drop("line_no")
        .write.partitionBy(*_FILE_KEY)
        .text(location, lineSep="\r\n")
    )
