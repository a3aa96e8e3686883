"""Queries for store outages, zone-wide incidents and correlated failures across stores."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import outages
from storepulse.sources.tables import read_table, read_tables


def hourly_status_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample polls to one status per store on the hour, so stores are weighted equally."""
    return outages.build_hourly_status_grid(read_table(spark, data_dir, "store_status"))


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end time of each store outage."""
    return outages.outage_episodes(read_table(spark, data_dir, "store_status"))


def store_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outage frequency and recovery time statistics per store."""
    return outages.store_recovery_times(read_table(spark, data_dir, "store_status"))


def peak_concurrent_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent store outages per day."""
    return outages.peak_concurrent_outages(read_table(spark, data_dir, "store_status"))


def zone_wide_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours in which most stores in a time zone were down."""
    polls, zones = read_tables(spark, data_dir, "store_status", "store_timezone")
    return outages.find_zone_wide_incidents(polls, zones)


def unusual_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anomalous days on which a store's downtime was far above its baseline."""
    return outages.find_anomalous_store_days(
        read_table(spark, data_dir, "store_status")
    )


def shared_failure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores that fail at identical timestamps, which suggests shared equipment."""
    return outages.find_shared_failure_groups(
        read_table(spark, data_dir, "store_status")
    )
