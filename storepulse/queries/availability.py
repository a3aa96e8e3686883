"""Queries for business-hour intervals and availability by day, week, time zone and hour."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.functions.periods import ReportPeriods
from storepulse.operators import availability, business_hours, business_time
from storepulse.plans import daily_uptime
from storepulse.queries.defaults import OPEN_RANGE, PERIODS
from storepulse.session import new_scratch_path
from storepulse.sources.tables import read_store_tables, read_table, read_tables
from storepulse.sources.versioned import write_snapshot


def normalize_business_hours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write business hours with overnight shifts split and overlapping shifts merged.

    Malformed shifts are quarantined under ``set_aside``.
    """
    output = output or new_scratch_path(spark, "hours")
    hours = read_table(spark, data_dir, "menu_hours")
    write_snapshot(business_hours.find_malformed_shifts(hours), f"{output}/set_aside")
    return write_snapshot(
        business_hours.normalize_business_hours(hours), f"{output}/hours"
    )


def open_intervals_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's open intervals in UTC, accounting for DST transitions."""
    hours, zones = read_tables(spark, data_dir, "menu_hours", "store_timezone")
    return business_hours.build_open_intervals_utc(hours, zones, *OPEN_RANGE)


def time_weighted_uptime(
    spark: SparkSession, data_dir: str, periods: ReportPeriods = PERIODS
) -> DataFrame:
    """Compute the report week's uptime in elapsed business minutes, not one hour per poll."""
    return business_time.compute_time_weighted_uptime(
        *read_store_tables(spark, data_dir), periods.week
    )


def outage_business_impact(
    spark: SparkSession, data_dir: str, periods: ReportPeriods = PERIODS
) -> DataFrame:
    """Measure the impact of each outage in the report week as business minutes lost."""
    return business_time.compute_outage_business_impact(
        *read_store_tables(spark, data_dir), periods.week
    )


def late_openings(
    spark: SparkSession, data_dir: str, periods: ReportPeriods = PERIODS
) -> DataFrame:
    """Find stores still offline at opening time in the report week, and when they came online."""
    return business_time.late_openings(
        *read_store_tables(spark, data_dir), periods.week
    )


def daily_store_uptime(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each store's daily uptime and downtime, partitioned by local date."""
    daily = availability.daily_store_uptime(*read_store_tables(spark, data_dir))
    output = output or new_scratch_path(spark, "daily-uptime")
    return write_snapshot(daily, output, partition_by="local_date")


def refresh_daily_uptime(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write uptime per store and UTC date, then upsert the rows affected by the feed."""
    return daily_uptime.refresh_daily_uptime(
        read_store_tables(spark, data_dir),
        read_table(spark, data_dir, "status_feed"),
        output or new_scratch_path(spark, "daily-uptime"),
    )


def trailing_week_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's rolling seven-day availability with the preceding seven days."""
    return availability.trailing_week_availability(*read_store_tables(spark, data_dir))


def worst_stores_by_zone(
    spark: SparkSession, data_dir: str, periods: ReportPeriods = PERIODS
) -> DataFrame:
    """Return the top ten stores by downtime in each time zone for the report week."""
    return availability.rank_worst_stores_by_zone(
        *read_store_tables(spark, data_dir), periods.week
    )


def downtime_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up business-hours downtime by time zone, local weekday and hour, with subtotals."""
    return availability.downtime_by_local_hour(*read_store_tables(spark, data_dir))
