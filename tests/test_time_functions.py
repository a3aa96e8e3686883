"""Tests for report periods, UTC arithmetic and local time conversion."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.functions import clock, localtime, periods
from storepulse.functions.periods import Period, ReportPeriods
from storepulse.operators.polls import filter_date, filter_date_range, filter_time_range
from tests.building import assert_rows, at, table, collect_tuples

# Each case is (trigger time, hour start, day start, hour/day end, previous week's Monday, Sunday).
ROLLING_PERIOD_CASES = [
    (
        "01-25 07:42",
        "01-25 06:00",
        "01-24 07:00",
        "01-25 07:00",
        "01-16 07:00",
        "01-22 07:00",
    ),
    (
        "01-23 00:05",
        "01-22 23:00",
        "01-22 00:00",
        "01-23 00:00",
        "01-16 00:00",
        "01-22 00:00",
    ),
    (
        "01-29 23:59",
        "01-29 22:00",
        "01-28 23:00",
        "01-29 23:00",
        "01-16 23:00",
        "01-22 23:00",
    ),
]


@pytest.mark.parametrize("case", ROLLING_PERIOD_CASES)
def test_rolling_period_bounds_match_in_python_and_spark(spark, case):
    as_of, hour_start, day_start, end, monday, sunday = (
        at(f"2023-{text}") for text in case
    )
    expected = [monday, sunday, day_start, end, hour_start, end]
    assert [
        t for p in ReportPeriods.rolling(as_of) for t in (p.first, p.last)
    ] == expected

    bounds_df = table(spark, "t TIMESTAMP", [(as_of,)]).select(
        *periods.previous_week_bounds("t"),
        *periods.trailing_bounds("t", 24),
        *periods.trailing_bounds("t", 1),
        periods.report_id_column("t"),
    )
    assert_rows(bounds_df.toDF(*"abcdefg"), [(*expected, periods.report_id(as_of))])


def test_report_id_uses_utc_hour():
    assert periods.report_id("2023-01-25 07:42") == "20230125-070000"
    assert periods.report_id("2023-01-25 00:15+05:30") == "20230124-180000"


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        Period.of_dates("week", "2023-01-25", "2023-01-15")


def test_filter_bounds_are_inclusive(spark):
    timestamps = [
        at("2023-01-22", microseconds=n)
        for n in (-1, 0, 86_399_999_999, 86_400_000_000)
    ]
    polls_df = table(
        spark, schemas.POLLS, [(n, "", t) for n, t in enumerate([*timestamps, None])]
    )
    assert_rows(filter_date(polls_df, "2023-01-22").select("store_id"), [(1,), (2,)])
    assert filter_date_range(polls_df, date(2023, 1, 21), "2023-01-22").count() == 3
    assert_rows(
        filter_time_range(polls_df, *timestamps[2:]).select("store_id"), [(2,), (3,)]
    )


def test_local_time_follows_daylight_saving(spark):
    cases = [
        ("2023-03-12 07:59:59", "America/Chicago", "2023-03-12 01:59:59", 6),
        ("2023-03-12 08:00:00", "America/Chicago", "2023-03-12 03:00:00", 6),
        ("2023-11-05 06:30:00", "America/Chicago", "2023-11-05 01:30:00", 6),
        ("2023-11-05 07:30:00", "America/Chicago", "2023-11-05 01:30:00", 6),
        ("2023-01-22 18:45:00", "Asia/Kolkata", "2023-01-23 00:15:00", 0),
        ("1969-12-31 23:59:59.999999", "UTC", "1969-12-31 23:59:59.999999", 2),
    ]
    df = table(
        spark,
        "t TIMESTAMP, zone STRING",
        [(at(utc), zone) for utc, zone, _, _ in cases],
    )
    local_ts = localtime.to_local_time("t", F.col("zone"))
    epoch_hour = localtime.local_hour_number("t", F.col("zone"))
    result_df = df.select(
        local_ts,
        localtime.local_weekday(local_ts),
        localtime.local_hour(local_ts),
        clock.weekday_from_epoch_hour(epoch_hour),
        clock.hour_of_day(epoch_hour),
    )
    expected_times = [(datetime.fromisoformat(text), day) for _, _, text, day in cases]
    assert_rows(
        result_df,
        [(time, day, time.hour, day, time.hour) for time, day in expected_times],
    )


def test_is_iana_zone_requires_exact_name(spark):
    expected = {
        "America/Chicago": True,
        "UTC": True,
        "EST": True,
        "US/Central": True,
        None: None,
    }
    expected |= dict.fromkeys(
        ["america/chicago", "CST", "+02:00", "", "UTC,UTC"], False
    )
    zones_df = table(spark, "zone STRING", [(name,) for name in expected])
    assert (
        dict(
            collect_tuples(
                zones_df.select("zone", localtime.is_iana_zone(F.col("zone")))
            )
        )
        == expected
    )


def test_spark_can_convert_to_every_accepted_zone(spark):
    zones_df = table(spark, "zone STRING", [(name,) for name in localtime.iana_zones()])
    offsets = collect_tuples(
        zones_df.select(localtime.utc_offset(F.lit(0), F.col("zone")))
    )
    assert all(abs(offset) < clock.DAY for (offset,) in offsets)


def test_time_of_day_parsing_is_strict(spark):
    expected = {"00:00:00": 0, "09:30:05": 34_205, "23:59:59": 86_399}
    expected |= dict.fromkeys(
        ["24:00:00", "9:30:00", "17:00", "12:60:00", "09:30:00\n", "", None]
    )
    df = table(spark, "text STRING", [(text,) for text in expected])
    assert (
        dict(
            collect_tuples(
                df.select("text", localtime.parse_time_of_day(F.col("text")))
            )
        )
        == expected
    )
