"""Replay stored tables through the streaming jobs in batches, restarting after each batch.

Pass the ``output`` path of a stopped run to resume from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.functions.periods import ReportPeriods
from storepulse.operators.request_log import split_generated_ids
from storepulse.queries.defaults import PERIODS
from storepulse.session import new_scratch_path, scratch_scope
from storepulse.sources.tables import read_store_tables, read_table
from storepulse.streaming.counts import (
    HourlyStoreCounts,
    StreamingUptimeReport,
    TrailingDayByZone,
)
from storepulse.streaming.loading import FileLoader, PollLoader
from storepulse.streaming.monitoring import CurrentStatus, OutageAlerts, PollingSessions
from storepulse.streaming.replay import ReplaySource, replay, replay_files
from storepulse.streaming.students import StudentTable
from storepulse.streaming.weather import CityWeather


def stream_load_polls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the feed into a copy of the poll table, deduplicating by key, and return new polls."""
    job = PollLoader(spark, output or new_scratch_path(spark, "poll-loader"))
    job.polls.seed(read_table(spark, data_dir, "store_status"))
    return replay(job, _feed_recording(spark, data_dir))


def stream_load_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest CSV files as they arrive in a watched directory and summarize the load per table."""
    job = FileLoader(spark, output or new_scratch_path(spark, "file-loader"))
    job.warehouse.seed(
        **{name: read_table(spark, data_dir, name) for name in schemas.LOAD_KEYS}
    )
    return replay_files(job, read_table(spark, data_dir, "csv_lines"))


@scratch_scope()
def stream_uptime_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: ReportPeriods = PERIODS,
) -> DataFrame:
    """Update the uptime report as polls arrive."""
    polls_df, hours_df, timezones_df = read_store_tables(spark, data_dir)
    job = StreamingUptimeReport(
        spark,
        output or new_scratch_path(spark, "live-report"),
        hours_df,
        timezones_df,
        periods,
    )
    return replay(job, ReplaySource(polls_df, F.unix_seconds("timestamp_utc")))


def stream_hourly_store_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count polls per store and event-time hour, with a separate count for late polls."""
    job = HourlyStoreCounts(spark, output or new_scratch_path(spark, "hourly-counts"))
    return replay(job, _feed_recording(spark, data_dir))


def stream_trailing_day_by_zone(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate polls per time zone over a 24-hour window that slides every hour."""
    timezones_df = read_table(spark, data_dir, "store_timezone")
    job = TrailingDayByZone(
        spark, output or new_scratch_path(spark, "zone-windows"), timezones_df
    )
    return replay(job, _feed_recording(spark, data_dir))


def stream_current_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of each store's latest status."""
    job = CurrentStatus(spark, output or new_scratch_path(spark, "current-status"))
    job.seed(read_table(spark, data_dir, "store_status"))
    return replay(job, _feed_recording(spark, data_dir))


def stream_outage_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise an alert when a store has three consecutive inactive polls; clear it on recovery."""
    job = OutageAlerts(spark, output or new_scratch_path(spark, "alerts"))
    return replay(job, _feed_recording(spark, data_dir))


def stream_polling_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each store's polls to detect gaps in polling."""
    job = PollingSessions(spark, output or new_scratch_path(spark, "sessions"))
    return replay(job, _feed_recording(spark, data_dir))


def stream_student_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally apply the request log to the student table."""
    job = StudentTable(spark, output or new_scratch_path(spark, "student-table"))
    job.seed(read_table(spark, data_dir, "students"))
    request_source = ReplaySource(
        read_table(spark, data_dir, "student_requests"), F.col("seq")
    )
    return split_generated_ids(replay(job, request_source))


@scratch_scope()
def stream_city_weather(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the city request stream to streamed readings at most an hour old at request time."""
    cities_df = read_table(spark, data_dir, "cities")
    return replay(
        CityWeather(
            spark, output or new_scratch_path(spark, "city-weather"), cities_df
        ),
        ReplaySource(read_table(spark, data_dir, "city_requests"), F.col("request_id")),
        ReplaySource(read_table(spark, data_dir, "observations"), F.col("obs_id")),
    )


def _feed_recording(spark: SparkSession, data_dir: str) -> ReplaySource:
    return ReplaySource(
        read_table(spark, data_dir, "status_feed"), F.unix_seconds("received_at")
    )
