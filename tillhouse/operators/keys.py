"""Surrogate key generation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordering import with_row_numbers


def highest_key(df: DataFrame, key: str) -> int:
    """Return the maximum value of the ``key`` column, or 0 for an empty table."""
    max_row = df.select(key).orderBy(F.desc(key)).first()
    return max_row[key] if max_row else 0


def with_consecutive_keys(
    batch: DataFrame, target: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign consecutive keys to the batch, sorted by ``order_by``, starting after the maximum key in ``target``.

    The keys are independent of the batch's partitioning, at the cost of a global sort. If gaps are
    acceptable, use :func:`fill_keys`.
    """
    return with_row_numbers(batch, order_by, key, after=highest_key(target, key))


def fill_keys(df: DataFrame, key: str, after: int) -> DataFrame:
    """Replace each null ``key`` with a unique value greater than ``after``. Leaves gaps but avoids a shuffle.

    Each task assigns keys from its own range. Write the result directly: a retried task may assign its keys
    differently, which is only safe if no shuffle has propagated the original assignment.
    """
    return df.withColumn(
        key, F.expr(f"coalesce({key}, {after + 1} + monotonically_increasing_id())")
    )
