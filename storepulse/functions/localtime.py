"""Per-row time zone conversion and time-of-day parsing and formatting."""

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DayTimeIntervalType,
    NullType,
    StringType,
    StructField,
    TimeType,
    TimestampNTZType,
    TimestampType,
)

from storepulse import jvm
from storepulse.functions.clock import HOUR, MINUTE, time_bucket, to_utc_timestamp_ntz

DEFAULT_ZONE = "America/Chicago"

# The most common store time zones get a fast conversion path. This list does not affect results.
COMMON_ZONES = (
    DEFAULT_ZONE,
    "America/New_York",
    "America/Los_Angeles",
    "America/Denver",
)

TIME_OF_DAY_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# IANA names that Spark resolves although the JVM does not list them.
FIXED_OFFSET_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


@cache
def iana_zones() -> tuple[str, ...]:
    """Return the roughly 600 IANA time zone names supported by this Spark installation."""
    jvm_zones = jvm.get_timezone_names(SparkSession.active())
    names = {name for name in jvm_zones if not name.startswith("SystemV/")}
    return tuple(sorted(names.union(FIXED_OFFSET_ZONES)))


def is_iana_zone(zone: Column) -> Column:
    """Check whether ``zone`` is an IANA name (case-sensitive), returning null for null input.

    An unknown zone fails the Spark job, so zones must be validated before any conversion.
    """
    return F.array_contains(F.split(F.lit(",".join(iana_zones())), ","), zone)


def to_local_time(ts: Column | str, zone: Column) -> Column:
    """Convert ``ts`` to local time in ``zone``, accounting for daylight saving time."""
    return to_utc_timestamp_ntz(_apply_utc_offset(ts, zone))


def local_weekday(local_ts: Column | str) -> Column:
    """Return the weekday of a local timestamp (Monday = 0, Sunday = 6)."""
    return F.weekday(local_ts)


def local_hour(local_ts: Column | str) -> Column:
    """Return the hour of a local timestamp (0-23)."""
    return F.hour(local_ts)


def local_hour_number(ts: Column | str, zone: Column) -> Column:
    """Convert ``ts`` to wall-clock hours since 1970-01-01 00:00 in ``zone``.

    The local date, weekday and hour can all be derived arithmetically from this integer.
    """
    return time_bucket(_apply_utc_offset(ts, zone), HOUR)


def utc_offset(epoch_second: Column, zone: Column) -> Column:
    """Return the UTC offset of ``zone`` at ``epoch_second``, in seconds ahead of UTC."""
    local_ts = F.from_utc_timestamp(F.timestamp_seconds(epoch_second), zone)
    return F.unix_seconds(local_ts) - epoch_second


def parse_time_of_day(text: Column) -> Column:
    """Parse ``HH:mm:ss`` (00:00:00 to 23:59:59) into seconds since midnight, or null if invalid."""
    hours, minutes, seconds = (
        F.substring(text, pos, 2).try_cast("int") for pos in (1, 4, 7)
    )
    return F.when(
        text.rlike(TIME_OF_DAY_PATTERN), hours * HOUR + minutes * MINUTE + seconds
    )


def format_time_of_day(field: StructField) -> Column:
    """Convert a string, time, timestamp or interval column to a time-of-day string for parsing.

    Intervals are measured from midnight. Timestamps keep only their time of day, in whole seconds.
    Zone-aware timestamps are rendered in the session time zone, which matches how database
    ``TIME`` values are read. Any other type raises ``ValueError``.
    """
    value = F.col(field.name)
    match field.dataType:
        case StringType() | NullType():
            return value.cast("string")
        case TimestampNTZType():
            return F.substring(F.substring_index(value.cast("string"), " ", -1), 1, 8)
        case TimestampType():
            return F.date_format(value, "HH:mm:ss")
        case TimeType():
            return F.substring(value.cast("string"), 1, 8)
        case DayTimeIntervalType():
            seconds = value.cast("interval second").cast("long")
            parts = (
                F.floor(seconds / HOUR),
                F.floor(seconds / MINUTE) % 60,
                seconds % MINUTE,
            )
            return F.when(value.isNotNull(), F.format_string("%02d:%02d:%02d", *parts))
    raise ValueError(
        f"{field.name} is a {field.dataType.simpleString()}, which has no time of day"
    )


def _apply_utc_offset(ts: Column | str, zone: Column) -> Column:
    """Apply ``from_utc_timestamp`` with a fast path for each common time zone.

    Spark resolves a literal zone once but parses a zone column on every row, which costs about
    ten times as much as the conversion itself.
    """
    fast_paths = (
        F.when(zone == name, F.from_utc_timestamp(ts, name)) for name in COMMON_ZONES
    )
    return F.coalesce(*fast_paths, F.from_utc_timestamp(ts, zone))
