"""Write typed Parquet tables using Spark's built-in save modes."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.spec import Table, to_ddl
from tillhouse.session import scratch_folder
from tillhouse.sources.tables import empty_table


class SchemaMismatch(ValueError):
    """Raised when a batch's columns or types do not match the table schema."""


class WorkTables:
    """Plain Parquet tables in a new scratch folder, for work that can be rerun after a failure.

    Use a :class:`~tillhouse.sources.database.Database` for tables that must survive a failed job.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._location = scratch_folder(spark, "tables")

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(to_ddl(table.stored_fields)).parquet(
            f"{self._location}/{table.name}"
        )

    def append(self, table: Table, df: DataFrame) -> None:
        self._save(table, df, "append")

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return its new contents. ``df`` must not be derived from the table."""
        self._save(table, df, "overwrite")
        return self.read(table)

    def reset(self, table: Table) -> None:
        """Truncate the table, creating it if it does not exist."""
        self.replace(table, empty_table(self.spark, table))

    def _save(self, table: Table, df: DataFrame, mode: str) -> None:
        writer = prepare_for_write(df, table).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(
            f"{self._location}/{table.name}",
            mode,
            table.partition and table.partition.name,
        )


def prepare_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Validate ``df`` against the table schema and apply the table's storage layout.

    Raises :class:`SchemaMismatch` for missing, unexpected or mistyped columns. Rows are rebalanced so that
    each partition is written as a few sorted files; a large partition is split across tasks.
    """
    actual_fields = set(df.dtypes)
    missing = {(field.name, field.type) for field in table.fields} - actual_fields
    unexpected = actual_fields - {
        (field.name, field.type) for field in table.stored_fields
    }
    if missing or unexpected:
        raise SchemaMismatch(
            f"batch for {table.name} lacks {sorted(missing)} and brings {sorted(unexpected)}"
        )
    if not table.partition:
        df = df.selectExpr(*table.columns)
        return df.sortWithinPartitions(*table.sorted_by) if table.sorted_by else df
    partition_column = table.partition.name
    partitioned = df.selectExpr(
        *table.columns, f"{table.partition.formula} AS {partition_column}"
    )
    return partitioned.hint("rebalance", partition_column).sortWithinPartitions(
        partition_column, *table.sorted_by
    )
