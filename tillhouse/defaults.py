"""Default business dates for the built-in queries. The underlying jobs take every date as an argument."""

from datetime import date

from tillhouse.functions.calendar import Period

RUN_DATE = date(2027, 1, 6)
PREVIOUS_RUN_DATE = date(2025, 12, 31)

# Date range of the warehouse calendar; orders outside it are excluded from the fact tables.
CALENDAR = Period(date(2025, 1, 1), date(2027, 12, 31))

# The completed trading days of the calendar.
TRADING_DAYS = Period(CALENDAR.first, date(2027, 1, 5))

# Models are trained on orders before this date and score orders on or after it.
SCORING_START = date(2026, 7, 1)

# Training period for the demand forecast.
FORECAST_HISTORY = Period(CALENDAR.first, date(2026, 11, 30))
