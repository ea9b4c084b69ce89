"""SCD Type 2 history (``start_date``, ``end_date``, ``is_current``) and point-in-time joins.

A version is valid from ``start_date`` (inclusive) to ``end_date`` (exclusive). ``tracked`` is an expression,
usually a struct of the tracked attributes. A new version is created if and only if its value changes.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.skew import reshuffle_keys


def detect_changes(
    snapshot: DataFrame, history: DataFrame, key: str, tracked: Column
) -> DataFrame:
    """Return the snapshot rows that need a new version. ``is_new`` distinguishes new keys from changed ones."""
    current = history.filter("is_current").select(
        key, tracked.alias("_tracked"), F.lit(False).alias("is_new")
    )
    return (
        snapshot.join(current, key, "left")
        .fillna({"is_new": True})
        .filter(F.col("is_new") | ~tracked.eqNullSafe(F.col("_tracked")))
        .drop("_tracked")
    )


def close_versions(
    history: DataFrame, changes: DataFrame, key: str, end_date: date
) -> DataFrame:
    """Return the history with the current version of each key in ``changes`` expired on ``end_date``."""
    should_close = F.expr("is_current AND _changed IS NOT NULL")
    return (
        history.join(changes.select(key, F.lit(True).alias("_changed")), key, "left")
        .withColumns(
            {
                "end_date": F.when(should_close, end_date).otherwise(F.col("end_date")),
                "is_current": F.col("is_current") & ~should_close,
            }
        )
        .drop("_changed")
    )


def build_scd2_history(
    snapshots: DataFrame, key: str, date_col: str, tracked: Column, high_date: date
) -> DataFrame:
    """Build the full SCD2 history from snapshots with one row per ``key`` and ``date_col``.

    Equivalent to merging each day in chronological order: a version keeps the values of its first snapshot.
    """
    window = Window.partitionBy(key).orderBy("start_date")
    next_start = F.lead("start_date").over(window)
    return (
        snapshots.withColumnRenamed(date_col, "start_date")
        .withColumn("_opens", ~tracked.eqNullSafe(F.lag(tracked).over(window)))
        .filter("_opens")
        .withColumns(
            {
                "end_date": F.coalesce(next_start, F.lit(high_date)),
                "is_current": next_start.isNull(),
            }
        )
        .drop("_opens")
    )


def join_as_of(
    events: DataFrame,
    snapshots: DataFrame,
    key: str,
    event_date_col: str,
    snapshot_date_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each event to the latest snapshot of its key on or before ``event_date_col``.

    ``snapshots`` must have one row per ``key`` and ``snapshot_date_col``, so even a hot key has few
    snapshots and its events can be split across tasks.
    """
    window = Window.partitionBy(*reshuffle_keys([key])).orderBy(snapshot_date_col)
    periods = snapshots.withColumn(
        "_until", F.lead(snapshot_date_col).over(window)
    ).withColumnRenamed(key, "_key")
    join_condition = F.expr(
        f"{key} = _key AND {event_date_col} >= {snapshot_date_col} AND (_until IS NULL OR {event_date_col} < _until)"
    )
    return events.join(periods, join_condition, how).drop("_key", "_until")
