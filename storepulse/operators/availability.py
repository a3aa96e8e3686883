"""Business-hours uptime by day, time zone and hour, using the report's counting rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.clock import hour_of_day, utc_date, weekday_from_epoch_hour
from storepulse.functions.periods import Period
from storepulse.operators.calendars import (
    match_raw_polls,
    match_polls,
    build_store_calendars,
)
from storepulse.operators.uptime import status_counts

# Rollup dimensions, ordered from coarsest to finest.
LOCAL_TIME_GROUPS = ["timezone_str", "local_weekday", "local_hour"]


def daily_store_uptime(
    polls: DataFrame, hours: DataFrame, zones: DataFrame
) -> DataFrame:
    """Aggregate matches, uptime and downtime by store and ``local_date`` in its time zone."""
    local_date = F.date_from_unix_date(
        F.floor(F.col("local_hour_number") / 24).cast("int")
    )
    group_keys = ["store_id", local_date.alias("local_date")]
    return status_counts(match_polls(polls, hours, zones), group_keys)


def uptime_by_utc_date(matched: DataFrame) -> DataFrame:
    """Aggregate matches, uptime and downtime of matched polls by store and UTC ``poll_date``."""
    return status_counts(
        matched, ["store_id", utc_date("timestamp_utc").alias("poll_date")]
    )


def trailing_week_availability(
    polls: DataFrame, hours: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute availability per store and date over the trailing 7 days and the 7 days before."""
    return match_raw_polls(
        polls,
        build_store_calendars(hours, zones),
        per_store=_compute_rolling_weekly_uptime,
    )


def rank_worst_stores_by_zone(
    polls: DataFrame,
    hours: DataFrame,
    zones: DataFrame,
    period: Period,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` stores with the most downtime during ``period`` in each time zone.

    Spark applies the rank limit in each task before the shuffle, so even a skewed time zone that
    contains most stores shuffles only a few rows per task.
    """
    matched = match_polls(polls.filter(period.contains()), hours, zones)
    rank_window = Window.partitionBy("timezone_str").orderBy(
        F.desc("downtime"), "uptime", "store_id"
    )
    return (
        status_counts(matched, ["timezone_str", "store_id"])
        .filter(F.col("downtime") > 0)
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select("timezone_str", "position", "store_id", "uptime", "downtime")
    )


def downtime_by_local_hour(
    polls: DataFrame, hours: DataFrame, zones: DataFrame
) -> DataFrame:
    """Roll up store counts, uptime and downtime by time zone, local weekday and hour.

    Includes subtotals and a grand total. Rolling up per store first avoids a distinct count.
    """
    by_store = match_raw_polls(
        polls, build_store_calendars(hours, zones), per_store=_rollup_by_local_time
    )
    level = (
        F.when(F.col("local_hour").isNotNull(), "hour")
        .when(F.col("local_weekday").isNotNull(), "weekday")
        .when(F.col("timezone_str").isNotNull(), "zone")
        .otherwise("total")
    )
    return by_store.groupBy(level.alias("level"), *LOCAL_TIME_GROUPS).agg(
        F.count("*").alias("stores"),
        F.sum("uptime").alias("uptime"),
        F.sum("downtime").alias("downtime"),
    )


def _compute_rolling_weekly_uptime(matched: DataFrame) -> DataFrame:
    date_window = Window.partitionBy("store_id").orderBy(F.unix_date("poll_date"))
    current_week = date_window.rangeBetween(-6, 0)
    previous_week = date_window.rangeBetween(-13, -7)
    uptime = F.sum("uptime")
    downtime = F.sum("downtime")
    availability, previous_availability = (
        F.try_divide(uptime.over(window), uptime.over(window) + downtime.over(window))
        for window in (current_week, previous_week)
    )
    return uptime_by_utc_date(matched).select(
        "store_id",
        "poll_date",
        uptime.over(current_week).alias("uptime_7d"),
        downtime.over(current_week).alias("downtime_7d"),
        availability.alias("availability"),
        previous_availability.alias("previous_availability"),
    )


def _rollup_by_local_time(matched: DataFrame) -> DataFrame:
    """Aggregate each store's uptime and downtime at every rollup level of ``LOCAL_TIME_GROUPS``."""
    epoch_hour = F.col("local_hour_number")
    group_keys = ["store_id", *LOCAL_TIME_GROUPS]
    localized = matched.withColumns(
        {
            "local_weekday": weekday_from_epoch_hour(epoch_hour),
            "local_hour": hour_of_day(epoch_hour),
        }
    )
    # Roll up manually: grouping sets lose the partitioning by store and cause another shuffle.
    rollup_cols = (
        F.when(F.col("depth") > index, F.col(name)).alias(name)
        for index, name in enumerate(LOCAL_TIME_GROUPS)
    )
    return (
        status_counts(localized, group_keys)
        .withColumn("depth", F.explode(F.lit(list(range(len(group_keys))))))
        .groupBy("store_id", *rollup_cols)
        .agg(F.sum("uptime").alias("uptime"), F.sum("downtime").alias("downtime"))
    )
