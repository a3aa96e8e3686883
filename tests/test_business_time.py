"""Tests for elapsed business time metrics, using hand-computed results for a three-day period."""

import pytest

from storepulse import schemas
from storepulse.functions.periods import Period
from storepulse.operators import business_time
from storepulse.operators.outages import find_outages_in_period
from storepulse.sources.tables import StoreTables
from tests.building import assert_rows, at, sum_plan_metric, table

MONDAY_TO_WEDNESDAY = Period.of_dates("days", "2023-01-16", "2023-01-18")


def january_timestamp(day_and_time):
    return at(f"2023-01-{day_and_time}")


@pytest.fixture(scope="module")
def tables(spark):
    """Store 1 is open from 09:00 to 17:00. Store 2 is open 24/7 and never recovers from its outage."""
    polls = [
        (1, "inactive", "16 02:00"),
        (1, "active", "16 08:00"),
        (1, "active", "16 09:00"),
        (1, "inactive", "16 09:00"),
        (1, "inactive", "16 16:30"),
        (1, "inactive", "17 09:10"),
        (1, "active", "17 09:45"),
        (1, "unknown", "18 09:00"),
        (1, "inactive", "18 16:00"),
        (2, "inactive", "15 23:00"),
        (2, "inactive", "16 12:00"),
    ]
    hours_by_store = {1: ("09:00:00", "17:00:00"), 2: ("00:00:00", "23:59:59")}
    shifts = [
        (store_id, day, *hours)
        for store_id, hours in hours_by_store.items()
        for day in range(7)
    ]
    return StoreTables(
        table(
            spark,
            schemas.POLLS,
            [(*poll[:2], january_timestamp(poll[2])) for poll in polls],
        ),
        table(spark, schemas.BUSINESS_HOURS, shifts),
        table(spark, schemas.ZONES, [(1, "UTC"), (2, "UTC")]),
    )


def test_status_is_forward_filled_until_next_poll_for_at_most_two_hours(tables):
    uptime_df = business_time.compute_time_weighted_uptime(*tables, MONDAY_TO_WEDNESDAY)
    assert_rows(
        uptime_df, [(1, 3 * 480, 120 + 120, 30 + 35 + 60), (2, 3 * 1440, 0, 60 + 120)]
    )


def test_outage_impact_counts_only_business_minutes(tables):
    assert_rows(
        business_time.compute_outage_business_impact(*tables, MONDAY_TO_WEDNESDAY),
        [
            (
                1,
                january_timestamp("16 16:30"),
                january_timestamp("17 09:45"),
                2,
                30 + 45,
            ),
            (1, january_timestamp("18 16:00"), None, 1, 60),
            (2, january_timestamp("15 23:00"), None, 1, 3 * 1440),
        ],
    )


def test_afternoon_outage_is_not_a_late_opening(tables):
    assert_rows(
        business_time.late_openings(*tables, MONDAY_TO_WEDNESDAY),
        [(1, january_timestamp("17 09:00"), january_timestamp("17 09:45"), 45)],
    )


def test_late_opening_recovery_is_tracked_until_closing_time(spark):
    down, up = "inactive", "active"
    timelines = {
        # Recovers just after the end of the period.
        1: [(up, "01 12:00"), (down, "02 12:00"), (down, "18 22:30"), (up, "19 00:15")],
        # Goes down exactly at opening time and only recovers at closing time.
        2: [(up, "18 21:00"), (down, "18 22:00"), (up, "19 02:00")],
        # Down while closed, but up at its first poll after opening.
        3: [(down, "18 21:30"), (up, "18 22:30"), (down, "18 22:30")],
        # No polls before opening time.
        4: [(down, "18 22:30")],
    }
    polls = [
        (store_id, status, january_timestamp(t))
        for store_id, timeline in timelines.items()
        for status, t in timeline
    ]
    late_openings_df = business_time.late_openings(
        table(spark, schemas.POLLS, polls),
        table(
            spark,
            schemas.BUSINESS_HOURS,
            [(store_id, 2, "22:00:00", "02:00:00") for store_id in timelines],
        ),
        table(spark, schemas.ZONES, [(store_id, "UTC") for store_id in timelines]),
        MONDAY_TO_WEDNESDAY,
    )
    opens_at = january_timestamp("18 22:00")
    assert_rows(
        late_openings_df,
        [(1, opens_at, january_timestamp("19 00:15"), 135), (2, opens_at, None, None)],
    )


def test_polls_outside_period_are_excluded_from_window_shuffle(spark):
    statuses = ["active"] * 300 + ["inactive"] * 200 + ["active"] * 200
    history = [
        (1, status, at("2023-01-01", hours=n)) for n, status in enumerate(statuses)
    ]
    outages_df = find_outages_in_period(
        table(spark, schemas.POLLS, history), MONDAY_TO_WEDNESDAY
    )
    assert (
        sum_plan_metric(outages_df, "Exchange", "shuffleRecordsWritten") == 3 * 24 + 2
    )
    assert_rows(outages_df, [(1, history[300][2], history[500][2])])
