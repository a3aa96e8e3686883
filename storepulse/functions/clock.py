"""UTC timestamp arithmetic.

Spark's ``to_date``, ``date_trunc`` and day intervals depend on the session time zone. These
functions use epoch time instead, so results are the same in every session.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS = 1_000_000

# 1970-01-01 was a Thursday, and weekdays are numbered from Monday = 0.
EPOCH_WEEKDAY = 3


def instant(value: str | datetime) -> datetime:
    """Convert an ISO string or datetime to a UTC datetime. Naive values are treated as UTC."""
    dt = datetime.fromisoformat(value) if isinstance(value, str) else value
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def time_bucket(ts: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned time bucket containing ``ts``."""
    return F.floor(F.unix_seconds(ts) / bucket_seconds)


def floor_to_hour(ts: Column | str) -> Column:
    """Truncate ``ts`` to the start of its UTC hour."""
    return F.timestamp_seconds(time_bucket(ts, HOUR) * HOUR)


def is_on_the_hour(ts: Column | str) -> Column:
    """Check whether ``ts`` falls on a UTC hour boundary, with microsecond precision."""
    return F.unix_micros(ts) % (HOUR * MICROS) == 0


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of ``ts``."""
    return F.date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def to_utc_timestamp_ntz(ts: Column | str) -> Column:
    """Convert ``ts`` to UTC wall-clock time as a ``TIMESTAMP_NTZ``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add the given number of elapsed seconds to ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds).cast("long") * MICROS)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to a later ``end``, truncated to whole seconds."""
    return F.call_function("div", micros_between(start, end), F.lit(MICROS))


def weekday_from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert hours since the epoch to a weekday (Monday = 0, Sunday = 6)."""
    return F.pmod(F.floor(epoch_hour / 24) + EPOCH_WEEKDAY, 7).cast("int")


def hour_of_day(epoch_hour: Column) -> Column:
    """Convert hours since the epoch to an hour of day (0-23)."""
    return F.pmod(epoch_hour, 24).cast("int")
