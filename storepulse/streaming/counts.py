"""Poll counts, aggregated incrementally from each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.clock import floor_to_hour
from storepulse.functions.periods import ReportPeriods, in_any_period
from storepulse.operators import uptime
from storepulse.operators.calendars import (
    count_matches,
    build_store_calendars,
    with_home_zone,
)
from storepulse.operators.matching import MatchMode
from storepulse.operators.polls import (
    ACTIVE,
    INACTIVE,
    has_poll_key,
    filter_valid_polls,
)
from storepulse.schemas import (
    BIGINT,
    DOUBLE,
    STATUS_FEED,
    POLLS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from storepulse.session import written
from storepulse.sources.versioned import (
    add_existing_counts,
    partition_by_date,
    partition_by_hash,
)
from storepulse.streaming.job import StreamJob
from storepulse.streaming.lateness import deduplicate_on_time, is_late
from storepulse.streaming.sinks import insert_unseen_polls

HOURLY_COUNTS = build_schema(
    store_id=BIGINT,
    hour_start=TIMESTAMP,
    active_polls=BIGINT,
    inactive_polls=BIGINT,
    other_polls=BIGINT,
    late_polls=BIGINT,
)
ZONE_WINDOWS = build_schema(
    timezone_str=STRING,
    window_end=TIMESTAMP,
    active_polls=BIGINT,
    inactive_polls=BIGINT,
    availability=DOUBLE,
)


class StreamingUptimeReport(StreamJob):
    """Maintains the uptime report from polls in any order, upserting only changed stores."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        hours: DataFrame,
        zones: DataFrame,
        periods: ReportPeriods,
        mode: MatchMode = MatchMode.INTENDED,
    ) -> None:
        super().__init__(spark, output)
        self.periods = periods
        self.calendars = written(build_store_calendars(hours, zones, mode), "calendars")
        self.seen = self.table(
            "seen_polls", POLLS, split=partition_by_date("timestamp_utc")
        )
        self.totals = self.table(
            "totals", uptime.TOTALS, ["store_id"], partition_by_hash("store_id")
        )
        self.report = self.table(
            "report", uptime.REPORT, ["store_id"], partition_by_hash("store_id")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(has_poll_key() & in_any_period(self.periods))

    def handle(self, batch_df: DataFrame, tag: str) -> None:
        new_polls_df = insert_unseen_polls(self.seen, batch_df, tag)
        increments_df = uptime.compute_period_totals(
            count_matches(new_polls_df, self.calendars), self.periods
        )
        totals_version = self.totals.upsert(
            add_existing_counts(self.totals, increments_df, new_polls_df), tag
        )
        self.report.upsert(
            uptime.report_from_totals(self.totals.read_version(totals_version)), tag
        )

    def read(self) -> DataFrame:
        return self.report.read()


class HourlyStoreCounts(StreamJob):
    """Counts distinct polls per store and event-time hour.

    Polls whose first arrival is late are recorded in ``late_polls``.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.seen = self.table(
            "seen_polls", STATUS_FEED, split=partition_by_date("timestamp_utc")
        )
        self.late = self.table("late_polls", STATUS_FEED)
        self.counts = self.table(
            "hourly_counts",
            HOURLY_COUNTS,
            ["hour_start", "store_id"],
            partition_by_date("hour_start"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(has_poll_key())

    def handle(self, batch_df: DataFrame, tag: str) -> None:
        new_polls_df = insert_unseen_polls(self.seen, batch_df, tag)
        self.late.append(new_polls_df.filter(is_late()), tag)

        status = F.col("status")
        category = F.when(is_late(), "late").when(status.isin(ACTIVE, INACTIVE), status)
        hourly_polls_df = new_polls_df.withColumn(
            "hour_start", floor_to_hour("timestamp_utc")
        )
        increments_df = hourly_polls_df.groupBy("store_id", "hour_start").agg(
            *(
                F.count_if(category.otherwise("other") == name).alias(f"{name}_polls")
                for name in (ACTIVE, INACTIVE, "other", "late")
            )
        )
        self.counts.upsert(
            add_existing_counts(self.counts, increments_df, hourly_polls_df), tag
        )

    def read(self) -> DataFrame:
        return self.counts.read()


class TrailingDayByZone(StreamJob):
    """Counts distinct on-time polls per time zone over 24-hour windows that slide hourly.

    Polls are pre-aggregated by time zone and hour before being expanded into their 24 windows.
    """

    keeps_state = True

    def __init__(self, spark: SparkSession, output: str, zones: DataFrame) -> None:
        super().__init__(spark, output)
        self.zones = zones
        self.windows = self.table(
            "windows",
            ZONE_WINDOWS,
            ["timezone_str", "window_end"],
            partition_by_date("window_end", "date"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_on_time(
            stream_df.filter(F.col("status").isin(ACTIVE, INACTIVE)), POLLS.names
        )

    def handle(self, batch_df: DataFrame, tag: str) -> None:
        active = F.col("active_polls")
        inactive = F.col("inactive_polls")
        sums = (
            F.sum(active).alias("active_polls"),
            F.sum(inactive).alias("inactive_polls"),
        )
        hourly_counts_df = (
            filter_valid_polls(batch_df)
            .groupBy("store_id", floor_to_hour("timestamp_utc").alias("hour"))
            .agg(
                F.count_if("is_active").alias("active_polls"),
                F.count_if(~F.col("is_active")).alias("inactive_polls"),
            )
        )
        increments_df = written(
            with_home_zone(hourly_counts_df, self.zones)
            .groupBy("timezone_str", "hour")
            .agg(*sums)
            .groupBy(
                "timezone_str",
                F.window("hour", "24 hours", "1 hour").end.alias("window_end"),
            )
            .agg(*sums),
            "window-increments",
        )
        totals_df = add_existing_counts(self.windows, increments_df, increments_df)
        self.windows.upsert(
            totals_df.withColumn("availability", active / (active + inactive)), tag
        )

    def read(self) -> DataFrame:
        return self.windows.read()
