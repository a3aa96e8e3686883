"""Individual steps of the uptime report, for tracing a metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.functions import localtime, periods
from storepulse.operators import keyed, matching, polls, uptime
from storepulse.operators.calendars import match_polls
from storepulse.queries.defaults import PERIODS
from storepulse.session import written
from storepulse.sources.tables import read_store_tables, read_table, read_tables


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw polls to the reporting hour, inclusive of both bounds."""
    return polls.filter_time_range(
        _polls(spark, data_dir), PERIODS.hour.first, PERIODS.hour.last
    )


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw polls to the reporting week."""
    week = PERIODS.week
    return polls.filter_date_range(
        _polls(spark, data_dir), week.first.date(), week.last.date()
    )


def filter_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw polls to the reporting day."""
    return polls.filter_date(_polls(spark, data_dir), PERIODS.day.first.date())


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicate polls."""
    return keyed.deduplicate_rows(_polls(spark, data_dir), schemas.POLLS)


def status_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add active and inactive indicator columns to the raw polls."""
    return polls.add_status_indicators(_polls(spark, data_dir))


def default_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time zone table with null time zones replaced by the default."""
    return matching.fill_default_timezone(read_table(spark, data_dir, "store_timezone"))


def join_timezones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct poll to all of its store's time zones, flagging the recognized ones."""
    return matching.join_timezones(
        *read_tables(spark, data_dir, "store_status", "store_timezone")
    )


def to_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local time of each distinct poll in each of its store's time zones."""
    return _read_localized_polls(spark, data_dir).select(
        *schemas.POLLS.names, "timezone_str", "local_time"
    )


def local_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct polls by time zone and local weekday."""
    by_weekday = _read_localized_polls(spark, data_dir).groupBy(
        "timezone_str", "local_weekday"
    )
    return by_weekday.agg(F.count("*").alias("polls"))


def local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct polls by time zone and local hour."""
    by_hour = _read_localized_polls(spark, data_dir).groupBy(
        "timezone_str", "local_hour"
    )
    return by_hour.agg(F.count("*").alias("polls"))


def parse_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each raw shift's start and end as seconds since midnight, or null if malformed."""
    seconds_columns = {
        f"{bound}_second": localtime.parse_time_of_day(F.col(f"{bound}_time_local"))
        for bound in ("start", "end")
    }
    return read_table(spark, data_dir, "menu_hours").withColumns(seconds_columns)


def join_business_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join localized polls to shifts on store and weekday, without filtering by time of day."""
    joined_df = matching.join_business_hours(*read_store_tables(spark, data_dir))
    return joined_df.select(
        *schemas.POLLS.names, "timezone_str", "day", "local_hour", "opens", "closes"
    )


def filter_business_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the poll-shift pairs where the poll's local hour falls within the shift."""
    return matching.filter_business_hours(join_business_hours(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time match count, uptime and downtime for each store."""
    return uptime.status_counts(match_polls(*read_store_tables(spark, data_dir)))


def hours_to_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time uptime and downtime for each store, in minutes."""
    minute_columns = (
        periods.hours_to_minutes(F.col(metric)).alias(f"{metric}_minutes")
        for metric in ("uptime", "downtime")
    )
    return status_counts(spark, data_dir).select("store_id", *minute_columns)


def label_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly metrics with their report column names."""
    metrics_df = uptime.period_uptime(
        *read_store_tables(spark, data_dir), [PERIODS.week]
    )
    return uptime.label_period(metrics_df, PERIODS.week)


def join_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report by joining the labeled metrics of each period."""
    metrics_df = written(
        uptime.period_uptime(*read_store_tables(spark, data_dir), PERIODS), "periods"
    )
    return uptime.join_periods(
        *(uptime.label_period(metrics_df, period) for period in PERIODS)
    )


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report sorted by ascending store ID, without writing any output."""
    return uptime.sort_report(
        uptime.uptime_report(*read_store_tables(spark, data_dir), PERIODS)
    )


def trailing_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the trailing hour and day bounds of a report triggered when each feed row arrives."""
    hour_start, window_end = periods.trailing_bounds("received_at", 1)
    day_start, _ = periods.trailing_bounds("received_at", 24)
    bounds = {"hour_from": hour_start, "day_from": day_start, "until": window_end}
    return read_table(spark, data_dir, "status_feed").withColumns(bounds)


def previous_week_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous week's bounds as of each feed row's arrival and flag rows within them."""
    week_start, week_end = periods.previous_week_bounds("received_at")
    restates_week = (
        F.col("timestamp_utc").between(week_start, week_end).eqNullSafe(True)
    )
    bounds = {
        "week_from": week_start,
        "week_until": week_end,
        "restates_week": restates_week,
    }
    return read_table(spark, data_dir, "status_feed").withColumns(bounds)


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_status")


def _read_localized_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.localize_polls(
        *read_tables(spark, data_dir, "store_status", "store_timezone")
    )
