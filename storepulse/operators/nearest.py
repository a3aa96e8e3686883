"""Nearest-neighbor lookup of a recent temperature for each city.

A *station* is a location with a recent reading. Cities and stations are joined on spatial grid
cells to avoid a cross join.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.frames import union_by_name
from storepulse.functions import clock, geo
from storepulse.operators.skew import lookup_join
from storepulse.operators.weather import LOCATION_KEY, get_latest_readings
from storepulse.session import staged, written

RESULT_COLUMNS = ["obs_id", "temperature", "distance_km"]
MILLIMETRE_KM = 1e-6


def find_nearest_weather_reading(
    cities: DataFrame,
    observations: DataFrame,
    as_of: str | datetime,
    max_age: int = clock.DAY,
    radii_km: Sequence[float] = (5, 50),
) -> DataFrame:
    """Return each distinct city's latest temperature from the nearest station with a recent one.

    The search expands through ``radii_km``, whose last value is the maximum distance. Cities
    matched at one radius skip the larger ones, which avoids wide searches in dense areas. Distances
    within a millimetre of the minimum are tied, and ties are broken by the highest ``obs_id``.
    """
    end_time = clock.instant(as_of)
    recent_readings = observations.filter(
        F.col("latitude").between(-90, 90)
        & F.col("longitude").between(-180, 180)
        & F.col("temperature").isNotNull()
        & F.col("observed_at").between(end_time - timedelta(seconds=max_age), end_time)
    )
    column_mapping = {"latitude": "station_lat", "longitude": "station_lon"}
    unmatched = cities.select(*LOCATION_KEY).distinct()
    matches = []
    with staged(
        get_latest_readings(recent_readings).withColumnsRenamed(column_mapping)
    ) as stations:
        for radius in radii_km:
            matches.append(
                _find_nearest_within_radius(
                    unmatched, stations, radius, limit=radii_km[-1]
                )
            )
            unmatched = unmatched.join(matches[-1], LOCATION_KEY, "left_anti")
    distinct_cities = cities.select("city", *LOCATION_KEY).distinct()
    return lookup_join(
        distinct_cities, union_by_name(*matches), LOCATION_KEY, "left"
    ).select("city", *LOCATION_KEY, *RESULT_COLUMNS)


def _find_nearest_within_radius(
    locations: DataFrame, stations: DataFrame, radius: float, limit: float
) -> DataFrame:
    """Return the nearest station for each location that has one within ``radius``."""
    location_coords = (F.col("latitude"), F.col("longitude"))
    station_coords = (F.col("station_lat"), F.col("station_lon"))
    distance = F.col("distance_km")
    padded_radius = radius + 2 * MILLIMETRE_KM
    nearby_pairs = (
        lookup_join(
            stations.withColumn(
                "cell", geo.spatial_cell(*station_coords, padded_radius)
            ),
            locations.withColumn(
                "cell", F.explode(geo.neighbor_cells(*location_coords, padded_radius))
            ),
            ["cell"],
        )
        .withColumn(
            "distance_km", geo.great_circle_km(*location_coords, *station_coords)
        )
        .filter(distance <= min(padded_radius, limit))
        .select(*LOCATION_KEY, *RESULT_COLUMNS)
    )
    tie_break_aggregates = (
        F.max_by(name, "obs_id").alias(name) for name in RESULT_COLUMNS
    )
    with staged(nearby_pairs) as candidates:
        min_distances = candidates.groupBy(*LOCATION_KEY).agg(
            F.min(distance).alias("least")
        )
        joined = lookup_join(
            candidates, min_distances.filter(F.col("least") <= radius), LOCATION_KEY
        )
        nearest = joined.filter(distance <= F.col("least") + MILLIMETRE_KM)
        return written(
            nearest.groupBy(*LOCATION_KEY).agg(*tie_break_aggregates), "nearest"
        )
