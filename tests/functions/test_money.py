import math
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import rows
from tillhouse.functions.money import percentage, quotient, total

AMOUNTS = st.decimals(-(10**20), 10**20, places=4)


def exact_rounded_quotient(dividend: Decimal, divisor: Decimal) -> Fraction | None:
    if not divisor:
        return None
    exact = Fraction(dividend) / Fraction(divisor)
    cents = math.floor(abs(exact) * 100 + Fraction(1, 2))
    return Fraction(cents if exact >= 0 else -cents, 100)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(pairs=st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=40, max_size=60))
@example(
    pairs=[
        (Decimal("1004.9999"), Decimal(1000)),
        (Decimal("-1.005"), Decimal(1)),
        (Decimal(1), Decimal(0)),
    ]
)
@example(
    pairs=[
        (Decimal("259.97"), Decimal(2)),
        (Decimal("0.0001"), Decimal("-0.02")),
        (Decimal(2), Decimal(3)),
    ]
)
def test_quotient_rounds_half_away_from_zero_without_double_rounding(spark, pairs):
    actual = rows(
        spark.createDataFrame(pairs, "a decimal(38,4), b decimal(38,4)").select(
            quotient("a", "b")
        )
    )
    assert actual == [(exact_rounded_quotient(*pair),) for pair in pairs]


def test_percentage_of_counts_returns_decimal(spark):
    assert rows(
        spark.range(1).select(percentage("1L", "3L"), percentage("1L", "0L"))
    ) == [(Decimal("33.33"), None)]


def test_total_is_zero_when_no_rows_match(spark):
    assert rows(spark.range(5).agg(total("id"), total("id", where="id > 9"))) == [
        (10, 0)
    ]
