"""Boundary tests for individual rules, using synthetic rows and hand-computed results."""

import math
from datetime import date

from storepulse import schemas
from storepulse.operators import records, request_log, validation, weather
from storepulse.operators.business_hours import build_open_intervals_utc
from storepulse.plans import students as jobs
from storepulse.sources.versioned import VersionedTable, partition_by_column
from tests.building import assert_rows, at, table

ADA = ("ab" * 12, "Ada", "ada@campus.example", "Kites", 3.0)


def requests(spark, *rows):
    """Requests from ``(operation, student_id, name, email, course, gpa)``, padded with nulls."""
    padded_rows = [
        (seq, None, *row, *[None] * (6 - len(row))) for seq, row in enumerate(rows)
    ]
    return table(spark, schemas.STUDENT_REQUESTS, padded_rows)


def test_id_must_be_exactly_24_hex_digits(spark):
    valid_id = "0123456789abcdefABCDEF00"
    invalid_ids = [
        None,
        "",
        valid_id[1:],
        f"{valid_id}0",
        f"{valid_id}\n",
        f" {valid_id}",
        f"g{valid_id[1:]}",
        f"٣{valid_id[1:]}",
    ]
    validated_df = validation.validate_ids(
        requests(spark, *(("get", raw_id) for raw_id in (valid_id, *invalid_ids)))
    )
    expected = [
        (valid_id, valid_id.lower(), True),
        *((raw_id, None, False) for raw_id in invalid_ids),
    ]
    assert_rows(validated_df.select("student_id", "given_id", "is_valid_id"), expected)


def test_lookup_requires_exact_id_and_returns_one_row_per_request(spark):
    requested_ids = [ADA[0], ADA[0], ADA[0].upper(), f"{ADA[0]} ", None]
    requests_df = requests(
        spark, *(("get", student_id, "Other name") for student_id in requested_ids)
    )
    assert_rows(
        records.lookup_records(table(spark, schemas.STUDENTS, [ADA]), requests_df),
        [(seq, ADA[0], "found", *ADA[1:]) for seq in (0, 1)]
        + [
            (seq, requested_ids[seq], "not_found", None, None, None, None)
            for seq in (2, 3, 4)
        ],
    )


def test_only_patches_that_change_the_course_are_transfers(spark):
    def make_patch(course, student_id=ADA[0], email=None):
        return "patch", student_id, None, email, course

    requests_df = requests(
        spark,
        make_patch("Moss"),
        make_patch("Moss"),
        make_patch("Go", email="broken"),
        make_patch("Go", student_id="0" * 24),
        make_patch(None),
        make_patch("Kites"),
        make_patch("Moss"),
        ("delete", ADA[0]),
        make_patch("Go"),
        ("create", *ADA[:3], "Chess", "3"),
        make_patch("chess"),
    )
    assert_rows(
        request_log.course_transfers(
            table(spark, schemas.STUDENTS, [ADA]), requests_df
        ),
        [("Kites", "Moss", 2, 1), ("Moss", "Kites", 1, 1), ("Chess", "chess", 1, 1)],
    )


def test_quarantine_is_idempotent_per_batch(spark, tmp_path):
    for batch_id in ("monday", "tuesday", "monday"):
        quarantined_df = jobs.quarantine_requests(
            requests(spark, ("create",)), str(tmp_path), batch_id
        )
    invalid_table = VersionedTable(
        spark,
        f"{tmp_path}/invalid",
        quarantined_df.schema,
        split=partition_by_column("batch_id"),
    )
    assert_rows(invalid_table.read().select("batch_id"), [("monday",), ("tuesday",)])


def test_current_weather_uses_latest_reading_at_or_before_as_of(spark):
    now = at("2023-01-25 07:00")
    cities = [
        ("Évry", 2.0, 0.0),
        ("ÉVRY", 1.0, 5.0),
        ("évry", 1.0, 6.0),
        ("Bare", 3.0, 3.0),
    ]
    readings = [
        (9, 1.0, 5.0, at("2023-01-25 06:45"), 1.0),
        (1, 1.0, 5.0, now, 2.0),
        (2, 1.0, 5.0, now, None),
        (3, 1.0, 5.0, at("2023-01-25 07:00", microseconds=1), 3.0),
        (4, 1.0, 6.0, now, 4.0),
        (5, 3.0, 3.0, None, 5.0),
        (6, None, None, now, 6.0),
    ]
    names = ["éVRY", "bare", "Evry", "Évry ", "E\N{COMBINING ACUTE ACCENT}vry", None]
    result_df = weather.current_weather(
        table(
            spark,
            schemas.CITY_REQUESTS,
            [(n, name, None) for n, name in enumerate(names)],
        ),
        table(spark, schemas.CITIES, cities),
        table(spark, schemas.OBSERVATIONS, readings),
        as_of=now,
    )
    assert_rows(
        result_df.select(
            "city", "latitude", "longitude", "obs_id", "observed_at", "temperature"
        ),
        [("éVRY", 1.0, 5.0, 2, now, None), ("bare", 3.0, 3.0, None, None, None)]
        + [(name, None, None, None, None, None) for name in names[2:]],
    )


def test_correction_overwrites_reading_even_with_null(spark):
    readings = [
        (1, "19 00:00", 50.0),
        (2, "19 00:00", 1.0),
        (3, "19 23:59:59.999999", 4.0),
        (4, "19 12:00", 60.0),
        (5, "19 12:00", None),
        (6, "19 13:00", math.nan),
        (7, "20 00:00", -2.0),
        (8, "21 00:00", math.inf),
    ]
    observations = [
        (obs_id, 1.0, 2.0, at(f"2023-01-{time}"), temperature)
        for obs_id, time, temperature in readings
    ]
    daily_df = weather.city_daily_weather(
        table(
            spark,
            schemas.CITIES,
            [("Avon", 1.0, 2.0), ("AVON", 7.0, 7.0), ("Twin", 1.0, 2.0)],
        ),
        table(
            spark,
            schemas.OBSERVATIONS,
            [*observations, (9, 7.0, 7.0, at("2023-01-19"), 9.0)],
        ),
    )
    expected_days = [
        (date(2023, 1, 19), 2, 1.0, 4.0, 2.5),
        (date(2023, 1, 20), 1, -2.0, -2.0, -2.0),
    ]
    assert_rows(
        daily_df, [(name, *day) for name in ("avon", "twin") for day in expected_days]
    )


def test_open_intervals_handle_dst_overlap_and_gap(spark):
    def build_intervals(start, end, sunday):
        hours_df = table(spark, schemas.BUSINESS_HOURS, [(1, 6, start, end)])
        zones_df = table(spark, schemas.ZONES, [])
        intervals_df = build_open_intervals_utc(
            hours_df, zones_df, at(sunday), at(sunday, days=1)
        )
        return intervals_df.select("opens_at", "closes_at")

    def parse_intervals(sunday, *times):
        return [
            (at(f"{sunday} {opens}"), at(f"{sunday} {closes}"))
            for opens, closes in times
        ]

    # In Chicago, DST ends at 07:00 UTC on the first date and starts at 08:00 UTC on the second.
    dst_end, dst_start = "2022-11-06", "2023-03-12"
    overlap_intervals = parse_intervals(dst_end, ("05:30", "06:30"), ("07:00", "07:30"))
    assert_rows(build_intervals("00:30:00", "01:30:00", dst_end), overlap_intervals)
    assert_rows(build_intervals("02:00:00", "03:00:00", dst_start), [])
    assert_rows(
        build_intervals("01:00:00", "04:00:00", dst_start),
        parse_intervals(dst_start, ("07:00", "09:00")),
    )
