"""Tests for city lookups, with searches compared against brute-force reference implementations."""

import math
from random import Random

import pytest

from storepulse import schemas
from storepulse.operators import weather
from storepulse.operators.nearest import find_nearest_weather_reading
from storepulse.operators.spelling import suggest_city_names
from tests.building import assert_rows, at, table, collect_tuples

NOON = at("2023-01-25 12:00")


def test_geocoding_ignores_case_but_not_accents_or_whitespace(spark):
    cities = [("São Telmo", 2.0, 1.0), ("SÃO TELMO", 1.0, 9.0)]
    names = ["sÃo telmo", "Sao Telmo", " São Telmo", None]
    geocoded_df = weather.geocode_cities(
        table(spark, "city STRING", [(name,) for name in names]),
        table(spark, schemas.CITIES, cities),
    )
    assert_rows(
        geocoded_df, [(names[0], 1.0, 9.0), *((name, None, None) for name in names[1:])]
    )


def test_as_of_join_excludes_future_readings(spark):
    readings = [
        (1, at("2023-01-01"), 5.0),
        (3, NOON, None),
        (2, NOON, 7.0),
        (4, None, 9.0),
    ]
    request_times = [at("2022-12-31"), at("2023-01-25 11:59:59.999999"), NOON, None]
    result_df = weather.weather_at_request_time(
        table(
            spark,
            schemas.CITY_REQUESTS,
            [(n, "Avon", time) for n, time in enumerate(request_times)],
        ),
        table(spark, schemas.CITIES, [("Avon", 1.0, 2.0)]),
        table(
            spark, schemas.OBSERVATIONS, [(n, 1.0, 2.0, *rest) for n, *rest in readings]
        ),
    )
    assert_rows(result_df.select("request_id", "obs_id"), enumerate([None, 1, 3, None]))


def distance_km(a, b):
    def to_unit_vector(latitude, longitude):
        lat = math.radians(latitude)
        lon = math.radians(longitude)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return 2 * 6371 * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)


def test_finds_nearest_reading_across_date_line_and_pole(spark):
    rng = Random(11)

    def generate_location():
        near_pole = (rng.uniform(88, 90), rng.uniform(-180, 180))
        near_date_line = (
            rng.uniform(-2, 2),
            rng.choice([-1, 1]) * rng.uniform(178.5, 180),
        )
        in_dense_cluster = (rng.uniform(40, 40.1), rng.uniform(0, 0.1))
        return rng.choice([near_pole, near_date_line, in_dense_cluster])

    cities, stations = ([generate_location() for _ in range(n)] for n in (400, 90))
    nearest_df = find_nearest_weather_reading(
        table(spark, schemas.CITIES, [("", *city) for city in cities]),
        table(
            spark,
            schemas.OBSERVATIONS,
            [(n, *s, NOON, 1.0) for n, s in enumerate(stations)],
        ),
        NOON,
    )
    rows = collect_tuples(nearest_df)
    assert len(rows) == len(cities)
    for _, *city, obs_id, _, distance in rows:
        min_distance, nearest_id = min(
            (distance_km(city, s), n) for n, s in enumerate(stations)
        )
        expected = (
            (nearest_id, pytest.approx(min_distance))
            if min_distance <= 50
            else (None, None)
        )
        assert (obs_id, distance) == expected


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        previous_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(
                min(previous_row[j] + (x != y), previous_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def test_suggests_closest_name_within_two_edits(spark):
    rng = Random(13)

    def add_typos(name):
        for _ in range(rng.randrange(1, 5)):
            position = rng.randrange(len(name) + 1)
            char = rng.choice(["", "a", "x", "😀"])
            name = name[:position] + char + name[position + rng.randrange(2) :]
        return name

    known_names = sorted(
        {"".join(rng.choices("abcё", k=rng.randrange(1, 15))) for _ in range(80)}
    )
    query_names = (
        {add_typos(rng.choice(known_names)) for _ in range(500)}
        .union([""])
        .difference(known_names)
    )
    expected = []
    for name in query_names:
        distance, closest = min(
            (edit_distance(name, candidate), candidate) for candidate in known_names
        )
        expected.append(
            (name, 1, closest, distance) if distance <= 2 else (name, 1, None, None)
        )
    suggestions_df = suggest_city_names(
        *(
            table(spark, "city STRING", [(n.upper(),) for n in names])
            for names in (query_names, known_names)
        )
    )
    assert_rows(suggestions_df, expected)
