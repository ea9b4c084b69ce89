"""Exact arithmetic on money. Arguments are SQL expressions, so views and DataFrames share one definition."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_VALUE = "amount * price_per_piece"


def total_sql(expr: str, where: str | None = None) -> str:
    """Build SQL that sums ``expr`` over the rows matching ``where``, defaulting to 0."""
    return (
        f"coalesce(sum({expr}) FILTER (WHERE {where}), 0)"
        if where
        else f"coalesce(sum({expr}), 0)"
    )


def quotient_sql(dividend: str, divisor: str) -> str:
    """Build SQL that divides and rounds half away from zero to two decimal places; null if ``divisor`` is zero.

    Dividing high-precision decimals keeps only six decimal places, so rounding that result would round twice
    and turn 1004.9999 / 1000 into 1.01. Truncating the quotient to three places first avoids double rounding.
    """
    numerator = f"CAST({dividend} AS decimal(38,4)) * 1000"
    denominator = f"CAST(IF({divisor} = 0, NULL, {divisor}) AS decimal(38,4))"
    return f"CAST(({numerator} - {numerator} % {denominator}) / {denominator} / 1000 AS decimal(38,2))"


def percentage_sql(numerator: str, denominator: str) -> str:
    """Build SQL for ``numerator`` as a percentage of ``denominator``, rounded like :func:`quotient_sql`."""
    return quotient_sql(f"100 * ({numerator})", denominator)


def total(expr: str, where: str | None = None) -> Column:
    return F.expr(total_sql(expr, where))


def quotient(dividend: str, divisor: str) -> Column:
    return F.expr(quotient_sql(dividend, divisor))


def percentage(numerator: str, denominator: str) -> Column:
    return F.expr(percentage_sql(numerator, denominator))


def coalesce_to_zero(*columns: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that replaces nulls (e.g. from an outer join) with 0, preserving types."""
    return {name: F.expr(f"coalesce({name}, 0)") for name in columns}
