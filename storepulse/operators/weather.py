"""Geocode city names and look up weather readings by coordinates.

Names are compared in lowercase, without trimming or accent folding. Readings with the same location
and timestamp are deduplicated by keeping the last to arrive (the highest ``obs_id``).
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.frames import union_by_name
from storepulse.functions import clock
from storepulse.functions.common import is_finite
from storepulse.operators.ordered import LAST_NON_NULL, SlicedWindow, with_time_slices
from storepulse.operators.skew import lookup_join, split_by_skew
from storepulse.session import written

LOCATION_KEY = ["latitude", "longitude"]
LOCATION_TIME_KEY = [*LOCATION_KEY, "at"]
READING_COLUMNS = ["obs_id", "observed_at", "temperature"]


def city_coordinates(cities: DataFrame) -> DataFrame:
    """Return one location per lowercased ``city_name``, keeping the smallest coordinate pair."""
    return (
        cities.groupBy(F.lower("city").alias("city_name"))
        .agg(F.min(F.struct(*LOCATION_KEY)).alias("place"))
        .select("city_name", "place.*")
    )


def join_by_city_name(requests: DataFrame, city_lookup: DataFrame) -> DataFrame:
    """Left join requests to ``city_lookup``, matching lowercased ``city`` to ``city_name``."""
    keyed_requests = requests.withColumn("city_name", F.lower("city"))
    return lookup_join(keyed_requests, city_lookup, ["city_name"], "left").drop(
        "city_name"
    )


def geocode_cities(requests: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``latitude`` and ``longitude`` to each request; null if its ``city`` is unknown."""
    return join_by_city_name(requests, city_coordinates(cities))


def apply_corrections(observations: DataFrame) -> DataFrame:
    """Keep the last temperature received per location and timestamp, dropping null keys."""
    dedup_keys = [*LOCATION_KEY, "observed_at"]
    corrected = F.max_by("temperature", "obs_id").alias("temperature")
    return _drop_nulls(observations, dedup_keys).groupBy(*dedup_keys).agg(corrected)


def get_latest_readings(observations: DataFrame) -> DataFrame:
    """Return the latest reading for each location."""
    latest = observations.groupBy(*LOCATION_KEY).agg(
        F.max(_sortable_reading()).alias("reading")
    )
    return latest.select(
        *LOCATION_KEY, *(f"reading.{name}" for name in READING_COLUMNS)
    )


def current_weather(
    requests: DataFrame,
    cities: DataFrame,
    observations: DataFrame,
    as_of: str | datetime,
) -> DataFrame:
    """Enrich each request with its city's coordinates and latest reading at or before ``as_of``.

    Weather is computed once per city, so the large requests table is joined only once.
    """
    latest = get_latest_readings(
        observations.filter(F.col("observed_at") <= clock.instant(as_of))
    )
    city_weather = city_coordinates(cities).join(latest, LOCATION_KEY, "left")
    return join_by_city_name(requests, written(city_weather, "city-weather"))


def join_readings_as_of(
    geocoded: DataFrame, observations: DataFrame, max_age: int | None = None
) -> DataFrame:
    """As-of join each geocoded request to its location's latest reading up to ``requested_at``.

    Requests and readings are unioned and sorted, then readings are forward-filled, so each request
    matches at most one row. If ``max_age`` is set, readings older than that many seconds are
    ignored.
    """
    requests = geocoded.select(
        "request_id", *LOCATION_KEY, F.col("requested_at").alias("at")
    )
    readings = observations.select(
        *LOCATION_KEY,
        F.col("observed_at").alias("at"),
        _sortable_reading().alias("reading"),
    )
    events = union_by_name(requests, _drop_nulls(readings, LOCATION_TIME_KEY))
    joined = split_by_skew(
        events, LOCATION_KEY, ordinary=_as_of_join_sorted, busy=_as_of_join_skewed
    )

    reading = F.col("reading")
    if max_age is not None:
        age = clock.micros_between(reading["observed_at"], "at")
        reading = F.when(age <= max_age * clock.MICROS, reading)
    reading_cols = (reading[name].alias(name) for name in READING_COLUMNS)
    return joined.select("request_id", F.col("at").alias("requested_at"), *reading_cols)


def weather_at_request_time(
    requests: DataFrame, cities: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the latest reading for each request's city as of the request time."""
    locations = written(city_coordinates(cities), "places")
    return join_readings_as_of(join_by_city_name(requests, locations), observations)


def city_daily_weather(cities: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute the min, max and mean temperature per city name and UTC date, after corrections."""
    daily = (
        apply_corrections(observations)
        .filter(is_finite(F.col("temperature")))
        .groupBy(*LOCATION_KEY, clock.utc_date("observed_at").alias("obs_date"))
        .agg(
            F.count("*").alias("readings"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.round(F.avg("temperature"), 9).alias("mean_temperature"),
        )
    )
    return lookup_join(city_coordinates(cities), daily, LOCATION_KEY).drop(
        *LOCATION_KEY
    )


def _drop_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def _sortable_reading() -> Column:
    """Build a reading struct that sorts by observation time, then by arrival order."""
    return F.struct("observed_at", "obs_id", "temperature")


def _as_of_join_sorted(events: DataFrame) -> DataFrame:
    """Forward-fill ``reading`` per location and return the request rows of ``events``."""
    running_window = Window.partitionBy(*LOCATION_KEY).orderBy("at")
    filled = events.withColumn("reading", F.max("reading").over(running_window))
    return filled.filter("request_id IS NOT NULL")


def _as_of_join_skewed(events: DataFrame) -> DataFrame:
    """Variant of :func:`_as_of_join_sorted` for hot keys, where one timestamp may overload a task.

    Resolves the reading once per distinct location and timestamp, then joins it to the requests.
    """
    by_timestamp = (
        _drop_nulls(events, LOCATION_TIME_KEY)
        .groupBy(*LOCATION_TIME_KEY)
        .agg(F.count("request_id").alias("requests"), F.max("reading").alias("reading"))
    )
    with_previous = SlicedWindow(keys=LOCATION_KEY, order=["at"]).with_preceding(
        with_time_slices(by_timestamp, "at"), LAST_NON_NULL, earlier=F.col("reading")
    )
    latest_reading = F.coalesce("reading", "earlier").alias("reading")
    reading_lookup = with_previous.filter("requests > 0").select(
        *LOCATION_TIME_KEY, latest_reading
    )
    requests = events.filter("request_id IS NOT NULL").drop("reading")
    return lookup_join(requests, reading_lookup, LOCATION_TIME_KEY, "left")
