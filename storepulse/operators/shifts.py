"""Normalize the start and end times of business hours to strings or timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.clock import to_utc_timestamp_ntz
from storepulse.functions.localtime import parse_time_of_day, format_time_of_day
from storepulse.schemas import BUSINESS_HOURS

TIMES = ("start_time_local", "end_time_local")


def with_text_times(hours: DataFrame) -> DataFrame:
    """Select the schema's columns, with both times as strings; see :func:`format_time_of_day`."""
    selected = hours.select(*BUSINESS_HOURS.names)
    return selected.withColumns(
        {name: format_time_of_day(selected.schema[name]) for name in TIMES}
    )


def with_typed_times(hours: DataFrame) -> DataFrame:
    """Parse both times as wall-clock timestamps on 1970-01-01. Malformed values become null."""
    parsed = (
        to_utc_timestamp_ntz(F.timestamp_seconds(parse_time_of_day(F.col(name))))
        for name in TIMES
    )
    return with_text_times(hours).withColumns(dict(zip(TIMES, parsed, strict=True)))


def deduplicate_shifts(hours: DataFrame) -> DataFrame:
    """Apply :func:`with_text_times` and drop exact duplicates."""
    return with_text_times(hours).distinct()
