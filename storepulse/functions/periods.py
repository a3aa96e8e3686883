"""Week, day and hour reporting periods. Both bounds of a period are inclusive."""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions import clock


@dataclass(frozen=True)
class Period:
    """A named UTC time range from ``first`` to ``last``, inclusive."""

    name: str
    first: datetime
    last: datetime

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The {self.name} ends at {self.last}, before its start {self.first}"
            )

    @classmethod
    def of_instants(
        cls, name: str, first: str | datetime, last: str | datetime
    ) -> "Period":
        """Create a period from two timestamps."""
        return cls(name, clock.instant(first), clock.instant(last))

    @classmethod
    def of_dates(cls, name: str, first: str | date, last: str | date) -> "Period":
        """Create a period from a UTC date range, including the entire last day."""
        return cls(
            name,
            datetime.combine(date.fromisoformat(str(first)), time.min, UTC),
            datetime.combine(date.fromisoformat(str(last)), time.max, UTC),
        )

    @property
    def end(self) -> datetime:
        """The exclusive upper bound of the period."""
        return self.last + timedelta(microseconds=1)

    @property
    def unit(self) -> str:
        """The unit in which this period's metrics are reported."""
        return "minutes" if self.name == "hour" else "hours"

    def contains(self, column: str = "timestamp_utc") -> Column:
        """Build a range predicate that can be pushed down to Parquet and JDBC sources."""
        return F.col(column).between(self.first, self.last)


class ReportPeriods(NamedTuple):
    """The three periods covered by a report."""

    week: Period
    day: Period
    hour: Period

    @classmethod
    def fixed(
        cls,
        week: tuple[str | date, str | date],
        day: str | date,
        hour_from: str | datetime,
    ) -> "ReportPeriods":
        """Create periods from an explicit date range, a single date and the start of an hour."""
        start = clock.instant(hour_from)
        return cls(
            Period.of_dates("week", *week),
            Period.of_dates("day", day, day),
            Period("hour", start, start + timedelta(hours=1)),
        )

    @classmethod
    def rolling(cls, as_of: str | datetime) -> "ReportPeriods":
        """Create periods for the trailing hour, trailing day and previous calendar week.

        All three are relative to ``as_of`` truncated to the hour.
        """
        end = report_hour(as_of)
        monday = end - timedelta(days=end.weekday() + 7)
        return cls(
            Period("week", monday, monday + timedelta(days=6)),
            Period("day", end - timedelta(days=1), end),
            Period("hour", end - timedelta(hours=1), end),
        )


def in_any_period(periods: Iterable[Period], column: str = "timestamp_utc") -> Column:
    """Check whether ``column`` falls within any of ``periods``."""
    return reduce(operator.or_, (period.contains(column) for period in periods))


def report_hour(as_of: str | datetime) -> datetime:
    """Truncate the report trigger time ``as_of`` to the UTC hour."""
    return clock.instant(as_of).replace(minute=0, second=0, microsecond=0)


def report_id(as_of: str | datetime) -> str:
    """Return the id of the report triggered at ``as_of``. Ids sort chronologically."""
    return report_hour(as_of).strftime("%Y%m%d-%H0000")


def report_id_column(as_of: Column | str) -> Column:
    """Compute :func:`report_id` for a column of trigger times."""
    hour = clock.hour_of_day(clock.time_bucket(as_of, clock.HOUR))
    day = F.replace(clock.utc_date(as_of).cast("string"), F.lit("-"))
    return F.concat(day, F.lit("-"), F.lpad(hour.cast("string"), 2, "0"), F.lit("0000"))


def trailing_bounds(as_of: Column | str, hours: int) -> tuple[Column, Column]:
    """Return inclusive bounds of the trailing ``hours`` up to ``as_of`` truncated to the hour."""
    end = clock.floor_to_hour(as_of)
    return clock.add_seconds(end, -hours * clock.HOUR), end


def previous_week_bounds(as_of: Column | str) -> tuple[Column, Column]:
    """Return Monday and Sunday of the calendar week before ``as_of``.

    Both bounds use the time of day of ``as_of``, truncated to the hour.
    """
    days_back = F.weekday(clock.utc_date(as_of)) + 7
    monday = clock.add_seconds(clock.floor_to_hour(as_of), -days_back * clock.DAY)
    return monday, clock.add_seconds(monday, 6 * clock.DAY)


def hours_to_minutes(hours: Column) -> Column:
    """Convert hours to minutes. Each poll counts as one hour, so the result is not capped at 60."""
    return hours * 60
