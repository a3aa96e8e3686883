"""Tests for the uptime report's metrics, plan, CSV output and publishing."""

import pytest

from storepulse import schemas
from storepulse.functions.periods import report_id
from storepulse.operators import matching, uptime
from storepulse.operators.calendars import match_polls
from storepulse.operators.matching import MatchMode
from storepulse.operators.report_series import build_hourly_reports
from storepulse.operators.skew import HOT_KEY_ROWS
from storepulse.operators.shifts import TIMES
from storepulse.queries.defaults import PERIODS
from storepulse.sources import reports
from storepulse.sources.reports import ReportNotFound, ReportRepository
from tests import worked_example
from tests.building import assert_rows, at, settings, table, collect_tuples
from tests.stopping import Stop, stop_at_write


@pytest.fixture(scope="module")
def tables(spark):
    return worked_example.make_store_tables(spark)


@pytest.mark.parametrize(
    ("mode", "expected"),
    [("intended", worked_example.INTENDED), ("as_written", worked_example.AS_WRITTEN)],
)
def test_report_matches_worked_example(tables, mode, expected):
    assert (
        collect_tuples(uptime.sort_report(uptime.uptime_report(*tables, PERIODS, mode)))
        == expected
    )


def test_report_is_unaffected_by_duplicates_and_repartitioning(tables, as_if_large):
    duplicated_tables = (df.unionAll(df).repartition(3) for df in tables)
    assert_rows(
        uptime.uptime_report(*duplicated_tables, PERIODS), worked_example.INTENDED
    )


def test_supports_string_store_ids(tables):
    string_id_tables = (
        df.withColumn("store_id", df.store_id.cast("string")) for df in tables
    )
    expected = [
        (str(store_id), *metrics) for store_id, *metrics in worked_example.INTENDED
    ]
    assert_rows(uptime.uptime_report(*string_id_tables, PERIODS), expected)


def test_hot_store_matches_business_hours_with_narrower_join_key_type(
    spark, tables, as_if_large
):
    lookup_tables = (
        df.withColumn("store_id", df.store_id.cast("int")) for df in tables[1:]
    )
    with settings(spark, {HOT_KEY_ROWS: "2"}):
        assert_rows(
            uptime.uptime_report(tables.polls, *lookup_tables, PERIODS),
            worked_example.INTENDED,
        )


def test_single_pass_report_matches_joined_period_reports(tables):
    period_dfs = (
        uptime.label_period(uptime.period_uptime(*tables, [p]), p) for p in PERIODS
    )
    joined_df = uptime.join_periods(*period_dfs)
    assert joined_df.columns == ["store_id", *uptime.REPORT_HEADERS.values()]
    assert_rows(joined_df, worked_example.INTENDED)


@pytest.mark.parametrize("mode", MatchMode)
def test_status_counts_agree_with_list_matches(tables, mode):
    counts_df = uptime.status_counts(match_polls(*tables, mode), schemas.POLLS.names)
    expected_df = (
        matching.list_matches(*tables, mode).groupBy(*schemas.POLLS.names).count()
    )
    assert_rows(counts_df.drop("uptime", "downtime"), collect_tuples(expected_df))


def test_series_starting_late_in_day_covers_weekly_periods_of_later_reports(spark):
    # The 23:00 report's week starts on Monday at 23:00, but the next report's starts at 00:00.
    polls = [
        (1, "active", at("2023-01-16 05:00")),
        (1, "active", at("2023-01-24 23:00")),
    ]
    series_df = build_hourly_reports(
        table(spark, schemas.POLLS, polls),
        table(
            spark,
            schemas.BUSINESS_HOURS,
            [(1, day, "00:00:00", "23:59:59") for day in range(7)],
        ),
        table(spark, schemas.ZONES, []),
        first="2023-01-24 23:00",
        last="2023-01-25 00:00",
    )
    weekly_uptime_df = series_df.select("report_id", "uptime_last_week")
    assert_rows(weekly_uptime_df, [("20230125-000000", 1)])


@pytest.mark.parametrize("stores", [[], [30, -2, 100, 9, *range(200, 240)]])
def test_csv_has_one_header_and_numeric_order(spark, tmp_path, stores):
    report_df = table(
        spark, uptime.REPORT, [(store_id, 1, 2, 3, 4, 5, 6) for store_id in stores]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        reports.write_report_csv(report_df, f"{tmp_path}/csv")
    header = ",".join(["store_id", *uptime.REPORT_HEADERS.values()])
    expected_lines = [
        header,
        *(f"{store_id},1,2,3,4,5,6" for store_id in sorted(stores)),
    ]
    assert_rows(
        reports.read_report_lines(spark, f"{tmp_path}/csv"),
        enumerate(expected_lines, start=1),
    )
    part_files = sorted(tmp_path.glob("csv/*.csv"))
    assert (len(part_files) > 1) == bool(stores)
    assert (
        "".join(part.read_text() for part in part_files).splitlines() == expected_lines
    )


@pytest.mark.parametrize(
    "typed",
    [
        "try_cast('1970-01-01 ' || {} AS TIMESTAMP_NTZ)",
        "try_cast('2001-02-03 ' || {} AS TIMESTAMP)",
        "try_cast({} AS INTERVAL HOUR TO SECOND)",
    ],
)
def test_supports_timestamp_and_interval_business_hours(tables, typed):
    hours_df = tables.hours.selectExpr(
        "store_id", "day", *(f"{typed.format(t)} {t}" for t in TIMES)
    )
    report_df = uptime.uptime_report(tables.polls, hours_df, tables.zones, PERIODS)
    assert_rows(report_df, worked_example.INTENDED)


def test_rejects_business_hours_without_time_of_day(tables):
    hours_df = tables.hours.withColumn("end_time_local", tables.hours.day)
    with pytest.raises(ValueError, match="end_time_local .* no time of day"):
        uptime.uptime_report(tables.polls, hours_df, tables.zones, PERIODS)


class TestPublishing:
    @pytest.fixture
    def publish(self, spark, tmp_path):
        def publish(as_of, *store_ids):
            report_df = table(
                spark, uptime.REPORT, [(store_id, *[0] * 6) for store_id in store_ids]
            )
            reports.publish_report(report_df, str(tmp_path), f"2023-01-25 {as_of}")

        return publish

    @pytest.fixture
    def shelf(self, spark, tmp_path):
        return ReportRepository(spark, str(tmp_path))

    def test_fetch_raises_for_missing_report(self, publish, shelf):
        with pytest.raises(ReportNotFound, match="No report has been published"):
            shelf.fetch()
        publish("07:42", 1)
        with pytest.raises(ReportNotFound, match="no report 20230125-060000"):
            shelf.fetch("20230125-060000")

    def test_republishing_overwrites_only_same_hour(self, publish, shelf):
        for store_id, as_of in enumerate(["07:42", "08:05", "08:50", "06:10"]):
            publish(as_of, store_id)
        assert_rows(
            shelf.fetch().select("report_id", "store_id"), [("20230125-080000", 2)]
        )
        assert_rows(shelf.fetch_all().select("store_id"), [(0,), (2,), (3,)])

    def test_fetch_returns_latest_report_even_if_empty(self, publish, shelf):
        publish("07:00", 1)
        publish("08:00", 2)
        publish("08:30")
        assert_rows(shelf.fetch(), [])
        assert_rows(shelf.fetch_all().select("store_id"), [(1,)])

    def test_interrupted_publish_is_not_visible_to_readers(self, publish, shelf):
        publish("07:00", 1)
        with stop_at_write(1), pytest.raises(Stop):
            publish("08:00", 2)
        assert_rows(shelf.fetch().select("store_id"), [(1,)])
