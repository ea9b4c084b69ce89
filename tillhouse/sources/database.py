"""Stage-and-commit storage for jobs that need atomic, exactly-once writes.

Spark writes each batch to its own folder, which becomes visible only after the load writes a commit marker::

    <location>/fact_sales/load=000000007.facts.5c1e09d2.append/order_month=2026-03-01/part-....parquet
    <location>/_published/000000007.facts.5c1e09d2

Readers therefore never see partial output from a failed job, and one load can update several tables
atomically. Files are never overwritten or deleted. Run only one job at a time per database.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.spec import Table, to_ddl
from tillhouse.operators.keys import fill_keys, highest_key
from tillhouse.session import run_concurrently, scratch_folder
from tillhouse.sources.files import Folder
from tillhouse.sources.sink import prepare_for_write
from tillhouse.sources.tables import Tables, empty_table

LOAD_COLUMN = "load"

_COMMIT_MARKER_FOLDER = "_published"
_APPEND = "append"
_REPLACE = "replace"
_REPLACE_PARTITIONS = "partitions"


class Database:
    """A collection of Parquet tables stored under one root location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)

    @classmethod
    def scratch(cls, spark: SparkSession):
        """Create an empty database in the session's shared scratch storage."""
        return cls(spark, scratch_folder(spark, cls.__name__.lower()))

    def exists(self, table: Table) -> bool:
        return bool(self._writes(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot, including its partition column. The result is empty if never written."""
        return self.read_folders(table, self.live_folders(table))

    def read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, table)
        reader = self.spark.read.schema(to_ddl(table.stored_fields)).option(
            "basePath", self.folder.path(table.name)
        )
        return reader.parquet(
            *(self.folder.path(table.name, name) for name in folders)
        ).drop(LOAD_COLUMN)

    def live_folders(self, table: Table) -> list[str]:
        """Return the folders in the current snapshot, newest first and relative to the table root."""
        writes = self._writes(table)
        writes = writes[
            : next(
                (
                    index + 1
                    for index, write in enumerate(writes)
                    if write.endswith(_REPLACE)
                ),
                None,
            )
        ]
        if not any(write.endswith(_REPLACE_PARTITIONS) for write in writes):
            return writes
        active_writes = set(writes)
        snapshot_folders = []
        replaced_partitions = set()
        for folder in reversed(self.folder.grandchildren(table.name)):
            write, partition = folder.split("/")
            if write in active_writes and partition not in replaced_partitions:
                snapshot_folders.append(folder)
                if write.endswith(_REPLACE_PARTITIONS):
                    replaced_partitions.add(partition)
        return snapshot_folders

    def highest_key(self, table: Table) -> int:
        """Return the maximum surrogate key, or 0 if the table is empty.

        Keys increase monotonically, so if the latest write is a non-empty append, only that batch is scanned.
        """
        folders = self.live_folders(table)
        latest_write = folders[0].partition("/")[0] if folders else ""
        latest_append_folders = [latest_write] if latest_write.endswith(_APPEND) else []
        for scan_folders in (latest_append_folders, folders):
            if scan_folders and (
                max_key := highest_key(
                    self.read_folders(table, scan_folders), table.key
                )
            ):
                return max_key
        return 0

    def has_load(self, label: str) -> bool:
        """Return whether a load with this label was committed, so a job can detect that it has already run."""
        return bool(self.folder.children(_COMMIT_MARKER_FOLDER, pattern=f"*.{label}.*"))

    @contextmanager
    def load(self, label: str = "load") -> Iterator[Load]:
        """Open a transaction that commits atomically when the block exits. Nothing is committed if the block raises."""
        if not re.fullmatch(r"[\w-]+", label, re.ASCII):
            raise ValueError(
                f"a label consists of letters, digits, '_' and '-', unlike {label!r}"
            )
        sequence_number = self.folder.count(_COMMIT_MARKER_FOLDER) + 1
        transaction = Load(
            self, f"{sequence_number:09d}.{label}.{uuid.uuid4().hex[:8]}"
        )
        yield transaction
        self.publish(transaction)

    def publish(self, transaction: Load) -> None:
        self.folder.touch(_COMMIT_MARKER_FOLDER, transaction.name)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        with self.load() as transaction:
            return transaction.append(table, df)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        with self.load() as transaction:
            return transaction.replace(table, df)

    def reset(self, *tables: Table) -> None:
        """Truncate the tables, creating any that do not exist."""
        with self.load("reset") as transaction:
            for table in tables:
                transaction.clear(table)

    def create(self, *tables: Table) -> None:
        """Create the tables if they do not exist."""
        missing_tables = [table for table in tables if not self.exists(table)]
        if missing_tables:
            self.reset(*missing_tables)

    def copy_from(self, source: Tables, tables: Iterable[Table]) -> None:
        """Overwrite the tables with the data from ``source`` in a single transaction."""
        with self.load("copy") as transaction:
            run_concurrently(
                self.spark,
                [
                    partial(transaction.replace, table, source.read(table))
                    for table in tables
                ],
            )

    def _writes(self, table: Table) -> list[str]:
        """Return the table's committed load folders, newest first."""
        committed = {
            f"{LOAD_COLUMN}={name}"
            for name in self.folder.children(_COMMIT_MARKER_FOLDER)
        }
        return [
            name
            for name in reversed(self.folder.children(table.name))
            if name.rpartition(".")[0] in committed
        ]


class Load:
    """Staged writes awaiting commit, at most one per table. Each write returns a DataFrame of the rows written."""

    def __init__(self, database: Database, name: str):
        self.database = database
        self.name = name
        self.tables: list[Table] = []

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        return self._write(table, df, _APPEND)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df``, which may be derived from the table itself."""
        return self._write(table, df, _REPLACE)

    def replace_partitions(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if not table.partition:
            raise ValueError(f"{table.name} is not partitioned")
        return self._write(table, df, _REPLACE_PARTITIONS)

    def clear(self, table: Table) -> None:
        self.database.folder.make_folder(table.name, self._claim(table, _REPLACE))

    def _claim(self, table: Table, mode: str) -> str:
        if table in self.tables:
            raise ValueError(f"this load has already written {table.name}")
        self.tables.append(table)
        return f"{LOAD_COLUMN}={self.name}.{mode}"

    def _write(self, table: Table, df: DataFrame, mode: str) -> DataFrame:
        df = prepare_for_write(df, table)
        if table.surrogate:
            df = fill_keys(df, table.key, after=self.database.highest_key(table))
        load_folder = self._claim(table, mode)
        writer = (
            df.write.partitionBy(table.partition.name) if table.partition else df.write
        )
        writer.parquet(self.database.folder.path(table.name, load_folder))
        return self.database.read_folders(table, [load_folder])
