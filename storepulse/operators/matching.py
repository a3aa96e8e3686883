"""Row-level matching of polls to shifts.

A *match* combines a poll with a time zone and a shift of the same store, where the shift's day is
the poll's local weekday and the poll's local time, floored to the hour, falls within the shift.
Reports only need match counts, which :mod:`storepulse.operators.calendars` computes without
materializing the individual matches.
"""

from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.functions import localtime
from storepulse.functions.clock import HOUR
from storepulse.functions.common import evaluate_once
from storepulse.functions.localtime import DEFAULT_ZONE, is_iana_zone, parse_time_of_day
from storepulse.operators.keyed import deduplicate_rows
from storepulse.operators.polls import (
    TIMESTAMP_COLUMNS,
    has_poll_key,
    add_status_indicators,
)
from storepulse.operators.shifts import deduplicate_shifts, with_text_times
from storepulse.operators.skew import apply_per_key_with_lookups


class MatchMode(StrEnum):
    """Rules for matching polls to shifts.

    ``INTENDED`` counts the whole shift and defaults stores without a time zone to Chicago time.
    ``AS_WRITTEN`` reproduces legacy figures for reconciliation: only a shift's opening hour counts,
    a null time zone defaults to UTC, and stores without a time zone row are excluded.
    """

    INTENDED = "intended"
    AS_WRITTEN = "as_written"

    @property
    def fallback_zone(self) -> str:
        """The time zone to use when a store's time zone is null."""
        return DEFAULT_ZONE if self is MatchMode.INTENDED else "UTC"

    @property
    def needs_zone_row(self) -> bool:
        """Whether a store must have a row in the time zone table to be counted."""
        return self is MatchMode.AS_WRITTEN

    def shift_bounds(self) -> tuple[Column, Column]:
        """Return a shift's inclusive match bounds in seconds since midnight; null if malformed."""
        end_column = (
            "end_time_local" if self is MatchMode.INTENDED else "start_time_local"
        )
        return parse_time_of_day(F.col("start_time_local")), parse_time_of_day(
            F.col(end_column)
        )


def fill_default_timezone(df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Fill nulls in ``timezone_str`` with ``zone``."""
    return df.withColumn("timezone_str", F.coalesce("timezone_str", F.lit(zone)))


def join_timezones(
    polls: DataFrame, zones: DataFrame, mode: MatchMode = MatchMode.INTENDED
) -> DataFrame:
    """Join each distinct poll to its store's distinct time zone rows.

    Adds ``timezone_str`` and ``known_zone``, which flags valid IANA names.
    """
    join_fn = partial(_join_timezones, mode=MatchMode(mode))
    return apply_per_key_with_lookups(
        polls, [_validate_zones(zones)], "store_id", join_fn, finer=TIMESTAMP_COLUMNS
    )


def localize_polls(
    polls: DataFrame, zones: DataFrame, mode: MatchMode = MatchMode.INTENDED
) -> DataFrame:
    """Deduplicate polls and add their time zone, local time, weekday, hour and status indicators.

    The local columns are null if the timestamp is null or the time zone is unknown.
    """
    localize_fn = partial(_localize, mode=MatchMode(mode))
    return apply_per_key_with_lookups(
        polls,
        [_validate_zones(zones)],
        "store_id",
        localize_fn,
        finer=TIMESTAMP_COLUMNS,
    )


def join_business_hours(
    polls: DataFrame,
    hours: DataFrame,
    zones: DataFrame,
    mode: MatchMode = MatchMode.INTENDED,
) -> DataFrame:
    """Join each localized poll to its store's distinct shifts on the same local weekday.

    Adds the shift columns, plus ``opens`` and ``closes`` in seconds since midnight. Deduplication
    and both joins share a single shuffle of the polls.
    """
    mode = MatchMode(mode)
    opens, closes = mode.shift_bounds()
    shifts = deduplicate_shifts(hours).withColumns({"opens": opens, "closes": closes})

    def join_shifts(
        polls_df: DataFrame, zones_df: DataFrame, shifts_df: DataFrame
    ) -> DataFrame:
        # An equality predicate would make the day a join key and trigger another shuffle.
        same_day = F.col("day").between(F.col("local_weekday"), F.col("local_weekday"))
        joined = _localize(polls_df, zones_df, mode).join(shifts_df, "store_id")
        return joined.filter(same_day).drop("local_weekday")

    lookups = [_validate_zones(zones), shifts]
    return apply_per_key_with_lookups(
        polls, lookups, "store_id", join_shifts, finer=TIMESTAMP_COLUMNS
    )


def filter_business_hours(polls_with_shifts: DataFrame) -> DataFrame:
    """Keep rows where the poll's local time, floored to the hour, falls within the shift."""
    return polls_with_shifts.filter(
        (F.col("local_hour") * HOUR).between(F.col("opens"), F.col("closes"))
    )


def list_matches(
    polls: DataFrame,
    hours: DataFrame,
    zones: DataFrame,
    mode: MatchMode = MatchMode.INTENDED,
) -> DataFrame:
    """Return one row per match, with the poll, the time zone used and the shift."""
    polls_with_shifts = join_business_hours(
        polls.filter(has_poll_key()), hours, zones, mode
    )
    return filter_business_hours(polls_with_shifts).select(
        *schemas.POLLS.names,
        "timezone_str",
        "day",
        "start_time_local",
        "end_time_local"
    )


def find_invalid_setup_rows(
    hours: DataFrame, zones: DataFrame, mode: MatchMode = MatchMode.INTENDED
) -> DataFrame:
    """Return the distinct time zone and shift rows that fail validation, each with a ``reason``."""
    opens, closes = MatchMode(mode).shift_bounds()
    missing_store_error = F.when(F.col("store_id").isNull(), "no_store")
    zone_error = missing_store_error.when(
        ~is_iana_zone(F.col("timezone_str")), "unknown_zone"
    )
    shift_error = missing_store_error.when(
        opens.isNull() | closes.isNull(), "malformed_time"
    ).when(F.col("day").isNull() | ~F.col("day").between(0, 6), "bad_day")
    zone_results = zones.select(zone_error.alias("reason"), *schemas.ZONES.names)
    shift_results = with_text_times(hours).select(shift_error.alias("reason"), "*")
    validation_results = zone_results.unionByName(
        shift_results, allowMissingColumns=True
    )
    return validation_results.filter(F.col("reason").isNotNull()).distinct()


def _validate_zones(zones: DataFrame) -> DataFrame:
    is_known_zone = is_iana_zone(F.col("timezone_str"))
    return deduplicate_rows(zones, schemas.ZONES).withColumn(
        "known_zone", is_known_zone
    )


def _join_timezones(
    polls: DataFrame, checked_zones: DataFrame, mode: MatchMode
) -> DataFrame:
    join_type = "inner" if mode.needs_zone_row else "left"
    joined = deduplicate_rows(polls, schemas.POLLS).join(
        checked_zones, "store_id", join_type
    )
    return fill_default_timezone(joined, mode.fallback_zone).fillna(
        {"known_zone": True}
    )


def _localize(polls: DataFrame, checked_zones: DataFrame, mode: MatchMode) -> DataFrame:
    zone = F.when(F.col("known_zone"), F.col("timezone_str"))
    local_timestamp = localtime.to_local_time("timestamp_utc", zone)
    localized = (
        _join_timezones(polls, checked_zones, mode)
        .withColumn("local_time", evaluate_once(local_timestamp))
        .withColumn("local_weekday", localtime.local_weekday("local_time"))
        .withColumn("local_hour", localtime.local_hour("local_time"))
    )
    return add_status_indicators(localized).drop("known_zone")
