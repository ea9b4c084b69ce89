"""Row numbers, running totals and lagged values over a whole table, without a single-partition window.

Rows are sorted into range partitions and materialised once. Each partition is processed independently, and only
the per-partition totals are collected to compute the offsets of later partitions.
"""

from collections.abc import Mapping, Sequence
from decimal import localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.skew import repartition_by_row_count, aggregate_for_skew_join
from tillhouse.session import materialise

# Groups up to this size are sorted by one task.
ROWS_PER_TASK = 100_000

# ``monotonically_increasing_id`` stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    after: int = 0,
    running_totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add row numbers ``after + 1``, ``after + 2``, ... as ``output_col``.

    The numbering is deterministic if ``order_by`` has no ties. ``running_totals`` maps additional output
    columns to non-null numeric input columns, each summed from the first row through the current row.
    """
    running_totals = running_totals or {}
    sorted_df = materialise(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {_ROW_OFFSET_MASK} AS _place",
        )
    )
    sums = [
        F.sum(value_col).alias(total_col)
        for total_col, value_col in running_totals.items()
    ]
    offsets = _range_prefix_sums(
        sorted_df.groupBy("_range").agg(F.count("*").alias(output_col), *sums)
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns = {output_col: offsets[output_col] + F.expr(f"_place + {after + 1}")}
    for total_col, value_col in running_totals.items():
        columns[total_col] = offsets[total_col] + F.sum(value_col).over(running_window)
    return sorted_df.withColumns(columns).drop("_range", "_place")


def _range_prefix_sums(range_totals: DataFrame) -> dict[str, Column]:
    """Return an expression per measure in ``range_totals`` that sums it over the partitions before ``_range``."""
    totals = {row["_range"]: row for row in range_totals.collect()}
    prefix_sums = {}
    for measure, sql_type in range_totals.drop("_range").dtypes:
        values = (
            totals[index][measure] if index in totals else 0
            for index in range(max(totals, default=0))
        )
        with localcontext() as decimal_context:
            decimal_context.prec = 38
            offsets = ",".join(map(str, accumulate(values, initial=0)))
        prefix_sums[measure] = F.expr(
            f"CAST(split('{offsets}', ',') AS array<{sql_type}>)[_range]"
        )
    return prefix_sums


def with_previous(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    skew_threshold: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``columns``, per non-null ``key`` and sorted by ``order_by``.

    The struct is null for a group's first row. Groups with more than ``skew_threshold`` rows bypass the
    window: they are numbered across multiple tasks and self-joined on the row number offset by one.
    """
    values = F.struct(*columns)
    lagged = F.lag(values).over(Window.partitionBy(key).orderBy(*order_by))
    key_counts = aggregate_for_skew_join(df, [key], F.count("*").alias("size"))
    hot_keys = materialise(
        key_counts.filter(F.col("size") > skew_threshold).select(key)
    )
    row_count = df.count()
    if hot_keys.isEmpty():
        return repartition_by_row_count(df, [key], row_count).withColumn(
            "previous", lagged
        )

    numbered = with_row_numbers(
        df.join(hot_keys, key, "left_semi"), [key, *order_by], "_number"
    )
    shifted = numbered.select(
        key, F.expr("_number + 1 AS _number"), values.alias("previous")
    )
    skewed = numbered.join(shifted, [key, "_number"], "left").drop("_number")
    non_skewed = repartition_by_row_count(
        df.join(hot_keys, key, "left_anti"), [key], row_count
    )
    return non_skewed.withColumn("previous", lagged).unionByName(skewed)
