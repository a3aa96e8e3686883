"""Convert weekly business hours to UTC intervals.

In this module a shift covers ``[start, end)`` in local time. An end of 23:59:59 means midnight, an
end before the start falls on the next day, and equal start and end times give an empty interval.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.clock import DAY, EPOCH_WEEKDAY, HOUR, WEEK, instant
from storepulse.functions.localtime import DEFAULT_ZONE, is_iana_zone, utc_offset
from storepulse.operators.calendars import with_home_zone
from storepulse.operators.intervals import merge_intervals
from storepulse.operators.matching import MatchMode
from storepulse.operators.shifts import deduplicate_shifts, with_text_times
from storepulse.operators.skew import repartition_by


def find_malformed_shifts(hours: DataFrame) -> DataFrame:
    """Return the distinct shifts that lack a store ID, a valid weekday or a valid time."""
    return deduplicate_shifts(hours).filter(~_is_well_formed())


def normalize_business_hours(hours: DataFrame) -> DataFrame:
    """Merge shifts into maximal ``[start_second, end_second)`` intervals per store and weekday."""
    start, end = MatchMode.INTENDED.shift_bounds()
    well_formed = with_text_times(hours).filter(_is_well_formed())
    shifts = well_formed.withColumns({"start": start, "end": end})

    day, start = F.col("day"), F.col("start")
    end = F.when(F.col("end") == DAY - 1, DAY).otherwise(F.col("end"))

    def build_interval(
        weekday: Column, start_second: Column, end_second: Column
    ) -> Column:
        return F.struct(
            weekday.alias("day"),
            start_second.alias("start_second"),
            end_second.alias("end_second"),
        )

    intervals = F.when(start < end, F.array(build_interval(day, start, end))).otherwise(
        F.array(
            build_interval(day, start, F.lit(DAY)),
            build_interval((day + 1) % 7, F.lit(0), end),
        )
    )
    by_start = (
        shifts.filter(start != F.col("end"))
        .select("store_id", F.inline(intervals))
        .filter(F.col("start_second") < F.col("end_second"))
        .groupBy("store_id", "day", "start_second")
        .agg(F.max("end_second").alias("end_second"))
    )
    return merge_intervals(by_start, ["store_id", "day"], "start_second", "end_second")


def build_open_intervals_utc(
    hours: DataFrame, zones: DataFrame, start: str | datetime, end: str | datetime
) -> DataFrame:
    """Return each store's merged business-hours intervals within the UTC range ``[start, end)``.

    Each local interval is converted using every UTC offset its time zone has in the range, then
    clipped to when that offset is in effect. An hour repeated by a clock change such as DST is
    therefore included twice, and a skipped hour is omitted.
    """
    start_epoch, end_epoch = (int(instant(bound).timestamp()) for bound in (start, end))
    local_from, local_until = (
        F.col(f"holds_{suffix}") + F.col("offset") for suffix in ("from", "until")
    )
    first_monday = local_from - F.pmod(local_from + EPOCH_WEEKDAY * DAY, WEEK)
    mondays = F.sequence(first_monday, local_until, F.lit(WEEK))
    midnight = F.col("monday") + F.col("day") * DAY - F.col("offset")
    # Repartition by store before exploding the weekly schedule; the merge reuses the partitioning.
    clipped_intervals = (
        repartition_by(
            with_home_zone(normalize_business_hours(hours), zones), "store_id"
        )
        # Small enough to broadcast: a few rows for each of at most about 600 time zones.
        .join(
            F.broadcast(_build_offset_intervals(zones, start_epoch, end_epoch)),
            "timezone_str",
        )
        .withColumn("monday", F.explode(mondays))
        .select(
            "store_id",
            F.greatest(midnight + F.col("start_second"), "holds_from").alias("opens"),
            F.least(midnight + F.col("end_second"), "holds_until").alias("closes"),
        )
        .filter(F.col("opens") < F.col("closes"))
    )
    return merge_intervals(clipped_intervals, ["store_id"], "opens", "closes").select(
        "store_id",
        F.timestamp_seconds("opens").alias("opens_at"),
        F.timestamp_seconds("closes").alias("closes_at"),
        (F.col("closes") - F.col("opens")).alias("open_seconds"),
    )


def _is_well_formed() -> Column:
    start, end = MatchMode.INTENDED.shift_bounds()
    has_valid_day = F.col("day").between(0, 6).eqNullSafe(True)
    return (
        F.col("store_id").isNotNull()
        & has_valid_day
        & start.isNotNull()
        & end.isNotNull()
    )


def _build_offset_intervals(
    zones: DataFrame, start_epoch: int, end_epoch: int
) -> DataFrame:
    """Return the UTC ``offset`` over ``[holds_from, holds_until)`` per zone in use, in seconds.

    The offset is sampled hourly, then every second within any hour that contains a transition.
    """
    zone = F.col("timezone_str")
    hour = F.col("hour")
    second = F.col("holds_from")
    default_zone = zones.sparkSession.range(1).select(
        F.lit(DEFAULT_ZONE).alias("timezone_str")
    )
    distinct_zones = (
        zones.select(zone)
        .filter(is_iana_zone(zone))
        .unionByName(default_zone)
        .distinct()
    )

    sample_hours = F.sequence(
        *(F.lit(n).cast("long") for n in (start_epoch - HOUR, end_epoch, HOUR))
    )
    hour_has_transition = utc_offset(hour, zone) != utc_offset(hour + HOUR, zone)
    is_transition = utc_offset(second - 1, zone) != utc_offset(second, zone)
    next_transition = F.lead(second).over(Window.partitionBy(zone).orderBy(second))
    return (
        distinct_zones.withColumn("hour", F.explode(sample_hours))
        .filter((hour < start_epoch) | hour_has_transition)
        .withColumn("holds_from", F.explode(F.sequence(hour + 1, hour + HOUR)))
        .filter(
            second.between(start_epoch, end_epoch - 1)
            & ((second == start_epoch) | is_transition)
        )
        .select(
            zone,
            second,
            F.coalesce(next_transition, F.lit(end_epoch)).alias("holds_until"),
            utc_offset(second, zone).alias("offset"),
        )
    )
