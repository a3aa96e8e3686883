"""Queries for geocoding cities and looking up weather by coordinates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import nearest, spelling, weather
from storepulse.queries.defaults import WEATHER_AS_OF
from storepulse.sources.tables import read_tables


def geocode_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the coordinates of each requested city by case-insensitive name."""
    requests_df, cities_df = read_tables(spark, data_dir, "city_requests", "cities")
    return weather.geocode_cities(requests_df.drop("requested_at"), cities_df)


def current_weather(
    spark: SparkSession, data_dir: str, as_of: str | datetime = WEATHER_AS_OF
) -> DataFrame:
    """Return each requested city with the latest reading at its coordinates."""
    requests_df, cities_df, readings_df = _read_weather_tables(spark, data_dir)
    return weather.current_weather(
        requests_df.drop("requested_at"), cities_df, readings_df, as_of
    )


def weather_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each historical request to the latest reading as of its request time."""
    return weather.weather_at_request_time(*_read_weather_tables(spark, data_dir))


def nearest_weather_reading(
    spark: SparkSession, data_dir: str, as_of: str | datetime = WEATHER_AS_OF
) -> DataFrame:
    """Return each city's temperature from the nearest location within 50 km with a recent reading."""
    cities_df, readings_df = read_tables(spark, data_dir, "cities", "observations")
    return nearest.find_nearest_weather_reading(cities_df, readings_df, as_of)


def suggest_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched city names with their request counts and closest known spelling."""
    return spelling.suggest_city_names(
        *read_tables(spark, data_dir, "city_requests", "cities")
    )


def city_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily minimum, maximum and mean temperature for each city."""
    return weather.city_daily_weather(
        *read_tables(spark, data_dir, "cities", "observations")
    )


def _read_weather_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "city_requests", "cities", "observations")
