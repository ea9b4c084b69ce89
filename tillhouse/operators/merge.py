"""Insert-only and upsert merges, with helpers to prune the target table first."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.model.spec import Table
from tillhouse.operators.skew import distinct_keys
from tillhouse.session import materialise
from tillhouse.sources.tables import Tables


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def anti_join(
    batch: DataFrame, target: DataFrame, keys: Sequence[str], unique: bool = False
) -> DataFrame:
    """Return the batch rows whose ``keys`` have no match in ``target``.

    Null keys never match, and the batch is not deduplicated. Set ``unique`` if the target keys are known
    to be unique, to skip deduplicating them.
    """
    target_keys = target.select(*keys) if unique else distinct_keys(target, keys)
    return batch.join(target_keys, list(keys), "left_anti").selectExpr(*batch.columns)


def upsert(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Upsert the batch into ``target`` on ``keys`` and return all resulting rows.

    Keys must be unique on both sides. Updated rows retain their target values for the ``keep`` columns.
    """
    unchanged = target.selectExpr(*batch.columns).join(
        batch.select(*keys), list(keys), "left_anti"
    )
    if keep:
        retained = target.select(*keys, F.struct(*keep).alias("_stored"))
        batch = (
            batch.join(retained, list(keys), "left")
            .withColumns(
                {
                    name: F.expr(f"IF(_stored IS NULL, {name}, _stored.{name})")
                    for name in keep
                }
            )
            .drop("_stored")
        )
    return unchanged.unionByName(batch)


def find_matching_keys(batch: DataFrame, target_keys: DataFrame) -> DataFrame:
    """Return the distinct ``target_keys`` that also appear in the batch, matching columns by name.

    The scan is pruned to the batch's key range, and a small batch's keys are broadcast, so the target table is not
    shuffled. Only a large batch causes both sides to be shuffled.
    """
    keys = target_keys.columns
    batch_keys = materialise(batch.select(*keys).dropna().distinct())
    return distinct_keys(
        target_keys.filter(in_range_of(batch_keys, keys[0])).join(
            batch_keys, keys, "left_semi"
        ),
        keys,
    )


def in_range_of(batch: DataFrame, column: str) -> Column:
    """Build a predicate matching ``column`` values between the batch's minimum and maximum.

    It is pushed down to the Parquet scan, so a small batch of recent ids skips most of a large table.
    """
    min_value, max_value = batch.agg(F.min(column), F.max(column)).first()
    return (
        F.lit(False)
        if min_value is None
        else F.col(column).between(min_value, max_value)
    )


def in_values_of(batch: DataFrame, *columns: str) -> Column:
    """Build a predicate restricting each of ``columns`` to its values in the batch, including null.

    The values are inlined in the plan for partition pruning. Use it for low-cardinality columns such as day or month.
    """
    distinct_rows = batch.select(*columns).distinct().collect()
    predicate = F.lit(True)
    for column in columns:
        values = {row[column] for row in distinct_rows}
        in_values = F.col(column).isin(sorted(values - {None}))
        predicate &= (in_values | F.isnull(column)) if None in values else in_values
    return predicate


def find_affected_partitions(df: DataFrame, table: Table, tables: Tables) -> DataFrame:
    """Read the existing partitions of ``table`` that the rows of ``df`` belong to."""
    partition = table.partition
    partition_values = df.selectExpr(f"{partition.formula} AS {partition.name}")
    return tables.read(table).filter(in_values_of(partition_values, partition.name))
