"""Utilities for skewed data, where one key may account for a large share of the rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALTS = 4096

# Target number of rows for one task to sort or aggregate. Bounds task memory and never affects results.
ROWS_PER_TASK = 500_000

# A task reading a full Parquet input split gets roughly this multiple of ``ROWS_PER_TASK``, or more.
_TASKS_PER_SPLIT = 8


def _partition_count(df: DataFrame, row_count: int) -> int:
    """Return the number of shuffle partitions to use for ``row_count`` rows.

    Up to Spark's bypass merge threshold, map tasks stream rows to disk; above it, they buffer them in memory first.
    The count is therefore capped at the threshold until a reduce task would hold as many rows as a map task.
    """
    sc = df.sparkSession.sparkContext
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    num_partitions = -(-row_count // ROWS_PER_TASK)
    if num_partitions <= _TASKS_PER_SPLIT * bypass_threshold:
        num_partitions = min(num_partitions, bypass_threshold)
    return max(num_partitions, sc.defaultParallelism)


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the number of partitions with the approximate ``row_count``.

    Spark sizes partitions by compressed bytes, which can put many millions of narrow rows in each. Later grouping by
    these keys needs no further shuffle. All rows for a key go to one partition, so the keys must not be skewed.
    """
    if row_count <= ROWS_PER_TASK:
        return df
    return df.repartition(_partition_count(df, row_count), *keys)


def repartition_unless_skewed(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Apply :func:`repartition_by_row_count` ahead of an aggregation, unless ``key`` is skewed.

    Skewed data is left as is, so that partial aggregation can reduce it before the shuffle.
    """
    if row_count <= ROWS_PER_TASK or _find_skewed_partitions(df, key, row_count):
        return df
    return repartition_by_row_count(df, [key], row_count)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    row_count: int,
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join about ``row_count`` rows of ``left`` to ``right`` (many-to-one, inner or left) with bounded partition sizes.

    Skewed partitions of ``left`` are salted, and the corresponding ``right`` rows are replicated for each salt.
    ``sized_by`` is a cheaper proxy for ``left`` with a similar key distribution. It only affects partitioning.
    """
    if row_count <= ROWS_PER_TASK:
        return left.join(right, key, how)
    keys = [key]
    if skewed_partitions := _find_skewed_partitions(
        left if sized_by is None else sized_by, key, row_count
    ):
        salt_counts = F.create_map(
            *(F.lit(value) for entry in skewed_partitions.items() for value in entry)
        )
        num_salts = F.coalesce(
            F.try_element_at(salt_counts, _partition_id(left, key, row_count)), F.lit(1)
        )
        left = left.withColumn(
            "_slice", F.pmod(F.xxhash64(*left.columns), num_salts).cast("int")
        )
        right = right.withColumn(
            "_slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        keys.append("_slice")
    return (
        repartition_by_row_count(left, keys, row_count)
        .join(repartition_by_row_count(right, keys, row_count), keys, how)
        .drop("_slice")
    )


def _partition_id(df: DataFrame, key: str, row_count: int) -> Column:
    return F.pmod(F.hash(key), F.lit(_partition_count(df, row_count)))


def _find_skewed_partitions(df: DataFrame, key: str, row_count: int) -> dict[int, int]:
    """Map each skewed partition's id to the number of salt buckets to split it into.

    A partition is skewed if :func:`repartition_by_row_count` would give it more than twice the average row count.
    Each bucket is a quarter of the average size, which limits the impact of several hashing to the same partition.
    """
    avg_size = -(-row_count // _partition_count(df, row_count))
    sizes = df.groupBy(_partition_id(df, key, row_count)).count()
    return {
        partition: 4 * size // avg_size
        for partition, size in sizes.filter(F.col("count") > 2 * avg_size).collect()
    }


def read_in_small_partitions(df: DataFrame) -> DataFrame:
    """Read a materialised DataFrame in partitions about the size they were written with, without a shuffle.

    Spark packs small files into one partition as long as every core gets a task, so each scan reads one file per core.
    """
    file_names = sorted(path.rpartition("/")[2] for path in df.inputFiles())
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if len(file_names) <= num_cores:
        return df
    file_groups = (
        file_names[start : start + num_cores]
        for start in range(0, len(file_names), num_cores)
    )
    return reduce(
        DataFrame.union,
        (df.filter(F.col("_metadata.file_name").isin(group)) for group in file_groups),
    )


def block_count(df: DataFrame, block_rows: int) -> int:
    """Return the number of blocks of up to about ``block_rows`` rows, using smaller blocks to keep all cores busy."""
    row_count = df.count()
    min_blocks = min(
        df.sparkSession.sparkContext.defaultParallelism, 16 * row_count // block_rows
    )
    return max(-(-row_count // block_rows), min_blocks, 1)


def reshuffle_keys(keys: Sequence[str]) -> list[Column | str]:
    """Return grouping columns equivalent to ``keys`` that force a later join on ``keys`` to reshuffle.

    Adaptive query execution only splits a skewed join partition if both sides come directly from a shuffle. A side
    just grouped by the join key is already partitioned by it, which would pin the other side's hot key to one
    task. Grouping by the key and its hash produces the same groups without that effect.
    """
    return [*keys, F.xxhash64(*keys)]


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Compute ``groupBy(keys).agg(agg_exprs)`` for a result that will be joined to skewed data."""
    *columns, key_hash = reshuffle_keys(keys)
    return (
        df.groupBy(*columns, key_hash.alias("_key_hash"))
        .agg(*agg_exprs)
        .drop("_key_hash")
    )


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct values of ``keys``, suitable for joining to skewed data."""
    return aggregate_for_skew_join(df, keys, F.count("*")).select(*keys)


def flag_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking the first row by ``order_by`` in each ``keys`` group.

    Each group is salted into buckets. Only each bucket's first row (at most ``SALTS``) is then ranked in a single task.
    """
    salt = F.pmod(F.xxhash64(*order_by), F.lit(SALTS))
    salted_window = Window.partitionBy(*keys, salt).orderBy(*order_by)
    final_window = Window.partitionBy(*keys, F.when(~F.col(flag_col), salt)).orderBy(
        *order_by
    )
    # Repartition explicitly: a window alone would not shuffle rows that a join has already partitioned by ``keys``.
    salted = df.repartition(*keys, salt).withColumn(
        flag_col, F.row_number().over(salted_window) == 1
    )
    return salted.withColumn(
        flag_col, F.col(flag_col) & (F.row_number().over(final_window) == 1)
    )
