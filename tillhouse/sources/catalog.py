"""Register stored tables in the catalog so they can be queried with SQL."""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import SparkSession

from tillhouse.model.spec import Table, to_ddl
from tillhouse.sources.database import LOAD_COLUMN, Database, Load


class CatalogedDatabase(Database):
    """A database whose loads also sync ``catalog_tables`` to the SQL catalog when ``schema`` is set."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str | None,
        catalog_tables: Sequence[Table],
    ):
        super().__init__(spark, location)
        self.schema = schema
        self._shown = catalog_tables

    def create(self, *tables: Table) -> None:
        """Create missing tables and resync the catalog, in case a job committed a load but never registered it."""
        self._register(filter(self.exists, tables))
        super().create(*tables)

    def publish(self, transaction: Load) -> None:
        super().publish(transaction)
        self._register(transaction.tables)

    def _register(self, tables: Iterable[Table]) -> None:
        if self.schema:
            register_tables(
                self, [table for table in tables if table in self._shown], self.schema
            )


def create_schema(database: Database, schema: str) -> None:
    location = _sql_literal(database.folder.path("_schema", schema))
    database.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")


def register_tables(database: Database, tables: Iterable[Table], schema: str) -> None:
    """Register each table as the external table ``<schema>.<table>`` and sync its partitions with its live folders.

    Each folder is a catalog partition. Dropping a partition of an external table does not delete its files.
    """
    spark = database.spark
    create_schema(database, schema)
    for table in tables:
        qualified_name = f"{schema}.{table.name}"
        partition_cols = (
            [LOAD_COLUMN, table.partition.name] if table.partition else [LOAD_COLUMN]
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({to_ddl(table.stored_fields)}, {LOAD_COLUMN} string) USING parquet "
            f"PARTITIONED BY ({', '.join(partition_cols)}) LOCATION {_sql_literal(database.folder.path(table.name))}"
        )
        registered_partitions = {
            row.partition
            for row in spark.sql(f"SHOW PARTITIONS {qualified_name}").collect()
        }
        live_partitions = set(_leaf_folders(database, table))
        if registered_partitions - live_partitions:
            spark.sql(
                f"ALTER TABLE {qualified_name} DROP {', '.join(map(_partition_spec, registered_partitions - live_partitions))}"
            )
        if live_partitions - registered_partitions:
            add_clauses = (
                f"{_partition_spec(folder)} LOCATION {_sql_literal(database.folder.path(table.name, folder))}"
                for folder in live_partitions - registered_partitions
            )
            spark.sql(f"ALTER TABLE {qualified_name} ADD {' '.join(add_clauses)}")


def _leaf_folders(database: Database, table: Table) -> Iterator[str]:
    for folder in database.live_folders(table):
        if table.partition and "/" not in folder:
            yield from (
                f"{folder}/{name}"
                for name in database.folder.children(table.name, folder)
            )
        else:
            yield folder


def _partition_spec(folder: str) -> str:
    column_values = (segment.split("=", 1) for segment in folder.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {_sql_literal(value)}' for column, value in column_values)})"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
