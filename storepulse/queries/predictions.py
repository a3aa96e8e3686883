"""Queries that return model predictions alongside ground truth, where available."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.models import downtime, store_setup, temperature
from storepulse.queries.defaults import POLL_TRAINING_END, WEATHER_TRAINING_END
from storepulse.sources.tables import read_store_tables, read_table, read_tables


def predict_poll_inactive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent poll is inactive, based on the store's history."""
    polls = read_table(spark, data_dir, "store_status")
    return downtime.predict_poll_inactive(polls, POLL_TRAINING_END)


def forecast_hourly_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the downtime fraction per store and hour over a three-day horizon."""
    polls = read_table(spark, data_dir, "store_status")
    return downtime.forecast_hourly_downtime(polls, POLL_TRAINING_END)


def cluster_downtime_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores by their downtime profile across local hours of the day."""
    polls, zones = read_tables(spark, data_dir, "store_status", "store_timezone")
    return downtime.cluster_downtime_profiles(polls, zones)


def infer_store_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each store's time zone from its polls and business hours.

    Used to fill in missing time zones and cross-check the configured ones.
    """
    return store_setup.infer_store_timezone(*read_store_tables(spark, data_dir))


def infer_business_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer weekly shifts for stores that have none and are therefore excluded from the report."""
    return store_setup.infer_business_hours(*read_store_tables(spark, data_dir))


def estimate_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature from location and time, as a fallback for missing values."""
    readings = read_table(spark, data_dir, "observations")
    return temperature.estimate_temperature(readings, WEATHER_TRAINING_END)
