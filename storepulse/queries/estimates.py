"""Approximate queries based on data sketches."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import estimates
from storepulse.session import new_scratch_path
from storepulse.sources.tables import read_table, read_tables
from storepulse.sources.versioned import write_snapshot


def approx_stores_down(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct counts of polled and down stores per day, per week and overall.

    Writes daily sketches and computes the estimates from that snapshot.
    """
    sketches = estimates.build_daily_store_sketches(
        read_table(spark, data_dir, "store_status")
    )
    snapshot = write_snapshot(
        sketches, output or new_scratch_path(spark, "daily-sketches")
    )
    return estimates.estimate_stores_down_by_grain(snapshot)


def approx_poll_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate poll interval quantiles per time zone.

    Used to validate the report's assumption of one poll per hour.
    """
    polls, zones = read_tables(spark, data_dir, "store_status", "store_timezone")
    return estimates.estimate_poll_interval_quantiles(polls, zones)


def approx_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles, to decide how long to wait before finalizing a report."""
    return estimates.estimate_feed_lateness_quantiles(
        read_table(spark, data_dir, "status_feed")
    )


def approx_popular_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most requested city names, as candidates for prefetching weather data."""
    return estimates.find_popular_cities(read_table(spark, data_dir, "city_requests"))
