from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tillhouse.functions.calendar import (
    DATE_FROM_KEY_SQL,
    Period,
    date_key,
    day_name,
    day_number,
    latest_date_as_of,
    month_name,
)


def test_names_are_padded_and_week_starts_on_sunday(spark):
    sunday_df = spark.sql("SELECT DATE '2026-05-03' AS day")
    assert rows(
        sunday_df.select(month_name("day"), day_name("day"), day_number("day"))
    ) == [("May      ", "Sunday   ", 0)]


def test_date_key_round_trips(spark):
    period = Period(date(2023, 12, 1), date(2025, 1, 31))
    dates_df = period.days(spark).withColumn("date_key", date_key("full_date"))
    assert (
        dates_df.filter(f"{DATE_FROM_KEY_SQL} = full_date").count()
        == period.length
        == 428
    )


@pytest.mark.parametrize("days_of_may", [[], [4], [3, 4, 8]])
def test_latest_date_as_of(spark, days_of_may):
    days = [date(2026, 5, day) for day in days_of_may]
    as_of_dates = [None, *(date(2026, 5, day) for day in range(1, 11))]
    actual = rows(
        spark.range(1)
        .select(F.explode(F.lit(as_of_dates)).alias("day"))
        .select(latest_date_as_of(days, by="day"))
    )
    assert actual == [
        (max((day for day in days if as_of and day <= as_of), default=None),)
        for as_of in as_of_dates
    ]
