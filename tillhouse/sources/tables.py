"""Table sources with a common read interface, so jobs are independent of the underlying storage."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.spec import Table
from tillhouse.sources.files import Folder


class Tables(Protocol):
    spark: SparkSession

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""


class ParquetFolder:
    """An export with one Parquet file or folder per table, named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)

    def exists(self, table: Table) -> bool:
        return self._folder.exists(f"{table.name}.parquet")

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(
            self._folder.path(f"{table.name}.parquet")
        )

    def stream(self, table: Table, max_batch_bytes: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and newly arriving files."""
        # A moved file keeps its modification time, and the default maxFileAge would skip it if over a week old.
        reader = self.spark.readStream.schema(table.schema).option(
            "maxFileAge", "36500d"
        )
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        # The file source needs a folder or a glob. The braces make the path a glob, which also matches a single file.
        return reader.parquet(self._folder.path(f"{{{table.name}.parquet}}"))


class Overlay:
    """A source that overrides some tables of ``base``, for example with an earlier snapshot or a micro-batch."""

    def __init__(self, base: Tables, replacements: Mapping[Table, DataFrame]):
        self.spark = base.spark
        self._base = base
        self._replacements = dict(replacements)

    def read(self, table: Table) -> DataFrame:
        return (
            self._replacements[table]
            if table in self._replacements
            else self._base.read(table)
        )


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's stored schema. The optimiser can eliminate joins against it."""
    columns = ", ".join(
        f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.stored_fields
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def without(source: Tables, *tables: Table) -> Tables:
    """Return ``source`` with ``tables`` replaced by empty DataFrames, so their files are never read."""
    return Overlay(
        source, {table: empty_table(source.spark, table) for table in tables}
    )
