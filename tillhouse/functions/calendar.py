"""Date ranges and calendar attributes of date columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Month and day names are right-padded with spaces to the longest English name ("September", "Wednesday").
NAME_WIDTH = 9

# Converts the ``date_key`` column back to a date; see :func:`date_key`.
DATE_FROM_KEY_SQL = (
    "make_date(date_key div 10000, date_key div 100 % 100, date_key % 100)"
)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @property
    def length(self) -> int:
        return (self.last - self.first).days + 1

    def covers(self, date_col: str) -> Column:
        """Return whether ``date_col`` is within the period, or null for a null date."""
        return F.expr(
            f"{date_col} >= DATE '{self.first}' AND {date_col} <= DATE '{self.last}'"
        )

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per day, in the column ``full_date``."""
        return spark.sql(
            f"SELECT explode(sequence(DATE '{self.first}', DATE '{self.last}')) AS full_date"
        )


def month_start(date_col: str) -> Column:
    return F.trunc(date_col, "month")


def month_name(date_col: str) -> Column:
    return F.rpad(F.date_format(date_col, "MMMM"), NAME_WIDTH, " ")


def day_name(date_col: str) -> Column:
    return F.rpad(F.date_format(date_col, "EEEE"), NAME_WIDTH, " ")


def day_number(date_col: str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.expr(f"dayofweek({date_col}) - 1")


def date_key(date_col: str) -> Column:
    """Return the date as a yyyymmdd integer key, which sorts chronologically and is stable without a lookup."""
    return F.expr(
        f"year({date_col}) * 10000L + month({date_col}) * 100 + day({date_col})"
    )


def latest_date_as_of(dates: Sequence[date], by: str) -> Column:
    """Return the latest of ``dates`` on or before the date column ``by``, or null if there is none.

    ``dates`` must be sorted ascending. Results for every day in their range are precomputed in a constant
    array, so each row needs only one lookup.
    """
    if not dates:
        return F.lit(None).cast("date")
    segments = [
        F.array_repeat(F.lit(start), (end - start).days)
        for start, end in pairwise(dates)
    ]
    lookup_array = F.concat(*segments, F.lit(dates[-1:]))
    return F.when(F.col(by) > dates[-1], dates[-1]).otherwise(
        F.get(lookup_array, F.datediff(by, F.lit(dates[0])))
    )
