"""Tests that streaming jobs are independent of batch boundaries and recover from mid-batch failures."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.plans.daily_uptime import DailyUptime
from storepulse.plans.loader import load_inbox
from storepulse.queries.defaults import PERIODS
from storepulse.sources.csv_files import read_text
from storepulse.streaming.counts import (
    HourlyStoreCounts,
    StreamingUptimeReport,
    TrailingDayByZone,
)
from storepulse.streaming.job import read_parquet_stream
from storepulse.streaming.loading import FileLoader, PollLoader
from storepulse.streaming.monitoring import CurrentStatus, OutageAlerts, PollingSessions
from storepulse.streaming.replay import NUM_REPLAY_BATCHES, ReplaySource, replay
from storepulse.streaming.students import StudentTable
from storepulse.streaming.weather import CityWeather
from tests import worked_example
from tests.building import assert_rows, at, write_delivery, table, collect_tuples
from tests.stopping import Stop, stop_at_write


def time(text):
    return at(f"2023-01-27 {text}")


def make_poll(status, event_time, arrival_time=None, store=1):
    return store, status, time(event_time), time(arrival_time or event_time)


class StreamJobHarness:
    """Feeds a streaming job one micro-batch at a time, restarting it from its checkpoint for each."""

    def __init__(self, job, base_dir, *input_schemas):
        self.job = job
        indexed_schemas = enumerate(input_schemas or [schemas.STATUS_FEED])
        self.inputs = [
            (base_dir / f"inbox{index}", schema) for index, schema in indexed_schemas
        ]
        for inbox, _ in self.inputs:
            inbox.mkdir()

    def send(self, *batches, stop_at=None):
        spark = self.job.spark
        for rows, (inbox, schema) in zip(batches, self.inputs, strict=True):
            table(spark, schema, rows).coalesce(1).write.mode("append").parquet(
                str(inbox)
            )
        streams = [
            read_parquet_stream(spark, str(inbox), schema)
            for inbox, schema in self.inputs
        ]
        return run(self.job, *streams, stop_at=stop_at)


def run(job, *streams, stop_at=None):
    if stop_at:
        with stop_at_write(1, f"/{stop_at}/"), pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            job.start(*streams).awaitTermination()
    query = job.start(*streams)
    query.awaitTermination()
    return query


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_poll_loader_deduplicates_by_key_keeping_earliest_arrival(
    spark, tmp_path, output
):
    harness = StreamJobHarness(PollLoader(spark, output), tmp_path)
    harness.send([make_poll("z", "01:00", "01:01"), make_poll("a", "01:00", "01:02")])
    harness.send(
        [make_poll("a", "01:00", "09:00"), make_poll("b", "00:00", "09:00")],
        stop_at="store_status",
    )
    assert_rows(harness.job.read().select("status"), [("z",), ("b",)])


def test_file_loader_counts_each_file_exactly_once(spark, tmp_path, output):
    job = FileLoader(spark, output)
    inbox = tmp_path / "inbox"
    write_delivery(inbox, "store_timezone", 1, "id,zone\n1,UTC\n")
    run(job, read_text(spark.readStream, str(inbox)), stop_at="ledger")
    write_delivery(inbox, "store_timezone", 2, "id,zone\n3,UTC\nbroken\n")
    load_inbox(spark, str(inbox), output)
    write_delivery(inbox, "store_timezone", 3, "id,zone\n1,CET\n2,CET\n")
    run(job, read_text(spark.readStream, str(inbox)))
    assert_rows(job.read().filter("table_rows > 0"), [("store_timezone", 2, 1, 2, 2)])


def test_uptime_report_deduplicates_across_batches(spark, tmp_path, output):
    _, hours_df, zones_df = worked_example.make_store_tables(spark)
    harness = StreamJobHarness(
        StreamingUptimeReport(spark, output, hours_df, zones_df, PERIODS),
        tmp_path,
        schemas.POLLS,
    )
    harness.send(worked_example.POLLS[2:4])
    assert_rows(harness.job.read(), [(1, 1, 1, 0, 1, 60, 0)])
    harness.send(worked_example.POLLS, stop_at="report")
    assert_rows(harness.job.read(), worked_example.INTENDED)


def test_poll_is_late_only_if_first_arrival_is_late(spark, tmp_path, output):
    harness = StreamJobHarness(HourlyStoreCounts(spark, output), tmp_path)
    harness.send([make_poll("active", "01:10"), make_poll(None, "01:20", "03:20")])
    late_poll = make_poll("inactive", "01:30", "03:30:01")
    harness.send(
        [late_poll, make_poll("active", "01:10", "09:00")], stop_at="hourly_counts"
    )
    assert_rows(harness.job.read(), [(1, time("01:00"), 1, 0, 1, 1)])
    assert_rows(harness.job.late.read(), [late_poll])


def test_future_dated_poll_causes_no_data_loss_and_state_is_evicted(
    spark, tmp_path, output
):
    harness = StreamJobHarness(
        TrailingDayByZone(spark, output, table(spark, schemas.ZONES, [])), tmp_path
    )
    harness.send(
        [make_poll("active", "01:00"), (2, "active", at("2023-03-01"), time("01:00"))]
    )
    harness.send([make_poll("active", "01:00", "03:00")])
    poll_at_lateness_limit = make_poll("inactive", "01:00", "03:00")
    query = harness.send(
        [poll_at_lateness_limit, make_poll("active", "12:00")], stop_at="windows"
    )
    windows = {row[1]: row[2:] for row in collect_tuples(harness.job.read())}
    assert windows[time("02:00")] == (1, 1, 0.5)
    assert sum(active + inactive for active, inactive, _ in windows.values()) == 4 * 24
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [2, 2]


def test_late_polls_do_not_overwrite_newer_status(spark, tmp_path, output):
    harness = StreamJobHarness(CurrentStatus(spark, output), tmp_path)
    harness.send(
        [make_poll("inactive", "05:00"), make_poll("inactive", "05:00", store=2)]
    )
    harness.send(
        [make_poll("active", "04:00"), make_poll("active", "05:00", store=2)],
        stop_at="current_status",
    )
    latest_ts = time("05:00")
    assert_rows(
        harness.job.read(),
        [
            (1, "inactive", latest_ts, time("04:00")),
            (2, "active", latest_ts, latest_ts),
        ],
    )


def test_alerts_are_raised_revised_and_cleared(spark, tmp_path, output):
    harness = StreamJobHarness(OutageAlerts(spark, output), tmp_path)
    harness.send([make_poll("inactive", f"01:{minute}0") for minute in range(3)])
    assert_rows(harness.job.read(), [(1, time("01:00"), time("01:20"), None)])

    out_of_order_poll = make_poll("active", "01:05", "02:00")
    inactive_polls = [make_poll("inactive", f"0{hour}:00") for hour in range(3, 10)]
    harness.send([out_of_order_poll, *inactive_polls], stop_at="pending_polls")
    assert_rows(harness.job.read(), [(1, time("01:10"), time("03:00"), None)])
    assert harness.job.pending.read().count() == 6

    harness.send(
        [make_poll("active", "10:00"), make_poll("active", "15:00")], stop_at="alerts"
    )
    assert_rows(harness.job.read(), [(1, time("01:10"), time("03:00"), time("10:00"))])
    assert harness.job.pending.read().count() == 1


def test_out_of_order_poll_merges_two_sessions(spark, tmp_path, output):
    harness = StreamJobHarness(PollingSessions(spark, output), tmp_path)
    harness.send([make_poll("", "01:00"), make_poll("", "05:00")])
    assert harness.job.read().count() == 2
    out_of_order_poll = make_poll("", "04:00", "06:00")
    harness.send(
        [out_of_order_poll, make_poll(None, "05:00"), make_poll("", "20:00")],
        stop_at="sessions",
    )
    expected_sessions = [
        (1, time("01:00"), time("05:00"), 3),
        (1, time("20:00"), time("20:00"), 1),
    ]
    for _ in range(2):
        assert_rows(harness.job.read(), expected_sessions)
        assert_rows(harness.job.sessions.read_open(), expected_sessions[1:])
        harness.job.sessions.compact()


def test_student_requests_are_applied_exactly_once(spark, tmp_path, output):
    # Synthetic records.
    first_id = "a" * 24
    second_id = "b" * 24
    fields = ("Ada", "ada@campus.example", "Kites")
    harness = StreamJobHarness(
        StudentTable(spark, output), tmp_path, schemas.STUDENT_REQUESTS
    )
    harness.job.seed(
        table(
            spark,
            schemas.STUDENTS,
            [(first_id, *fields, 1.0), (second_id, *fields, 1.0)],
        )
    )

    def make_request(seq, operation, student_id, gpa=None):
        return seq, None, operation, student_id, *fields, gpa

    harness.send(
        [make_request(0, "delete", first_id), make_request(1, "delete", second_id)]
    )
    creates = [
        make_request(3, "create", first_id, "2"),
        make_request(4, "create", None, "3"),
    ]
    patches = [
        make_request(2, "patch", first_id, "9"),
        make_request(5, "patch", first_id, "x"),
    ]
    harness.send(creates + patches, stop_at="students")
    assert_rows(harness.job.read().select("created_seq", "gpa"), [(3, 2.0), (4, 3.0)])
    assert_rows(harness.job.invalid.read().select("seq", "errors"), [(5, "gpa")])


def test_late_observation_updates_affected_weather_responses(spark, tmp_path, output):
    job = CityWeather(spark, output, table(spark, schemas.CITIES, [("Avon", 1.0, 2.0)]))
    harness = StreamJobHarness(
        job, tmp_path, schemas.CITY_REQUESTS, schemas.OBSERVATIONS
    )
    request_times = map(time, ["01:29", "01:30", "02:30", "02:30:01"])
    requests = [
        (n, "avon", requested_at) for n, requested_at in enumerate(request_times)
    ]
    harness.send(requests, [(1, 1.0, 2.0, time("01:00"), 5.0)])
    harness.send([], [(2, 1.0, 2.0, time("01:30"), None)], stop_at="answers")
    assert_rows(job.read().select("request_id", "obs_id"), enumerate([1, 2, 2, None]))


def test_daily_uptime_upserts_only_affected_store_days_idempotently(spark, output):
    daily = DailyUptime(worked_example.make_store_tables(spark), output)
    daily.build()
    late_poll_ts = at("2023-01-22 12:00")
    unaffected_rows = [
        row
        for row in collect_tuples(daily.read())
        if row[:2] != (7, late_poll_ts.date())
    ]

    batch_df = table(
        spark, schemas.STATUS_FEED, [(7, "inactive", late_poll_ts, time("01:00"))]
    )
    with stop_at_write(1, "/daily/"), pytest.raises(Stop):
        daily.apply(batch_df)
    for _ in range(2):
        daily.apply(batch_df)
        assert_rows(
            daily.read(), [*unaffected_rows, (7, late_poll_ts.date(), 1, 1, True)]
        )
    assert [
        daily.table.read_version(v).count() for v in daily.table.versions()[1:]
    ] == [1]


def test_interrupted_replay_resumes_from_checkpoint(spark, output):
    feed_df = table(
        spark,
        schemas.STATUS_FEED,
        [make_poll("active", f"0{hour}:00") for hour in range(6)],
    )
    source = ReplaySource(feed_df, F.unix_seconds("received_at"))
    with stop_at_write(2, "/store_status/"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        replay(PollLoader(spark, output), source)

    job = PollLoader(spark, output)
    assert_rows(replay(job, source).select(*feed_df.columns), collect_tuples(feed_df))
    assert len(job.polls.table.versions()) == NUM_REPLAY_BATCHES
