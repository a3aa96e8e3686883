"""Default parameters for the built-in queries."""

from storepulse.functions.periods import ReportPeriods

# Default report periods, all in UTC: the "week" date range, the day, and the start of the hour.
PERIODS = ReportPeriods.fixed(
    week=("2023-01-15", "2023-01-25"), day="2023-01-22", hour_from="2023-01-25 06:00:00"
)

REPORT_AS_OF = "2023-01-25 07:42:00"
REPORT_TRIGGERS = (
    "2023-01-25 07:42",
    "2023-01-25 08:05",
    "2023-01-25 08:50",
    "2023-01-25 06:10",
)
BACKFILL_HOURS = ("2023-01-22 00:00", "2023-01-25 23:00")
OPEN_RANGE = ("2022-10-24", "2023-01-30")

WEATHER_AS_OF = "2023-01-25 07:00:00"

POLL_TRAINING_END = "2023-01-23"
WEATHER_TRAINING_END = "2023-01-25"
