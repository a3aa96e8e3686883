"""Per-store monitoring of the live feed: current status, outage alerts and polling sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.frames import union_by_name
from storepulse.functions.clock import HOUR, MICROS, time_bucket
from storepulse.operators.intervals import merge_intervals
from storepulse.operators.outages import find_outage_runs
from storepulse.operators.polls import (
    ACTIVE,
    INACTIVE,
    latest_poll_aggregates,
    status_name,
    filter_valid_polls,
)
from storepulse.schemas import BIGINT, POLL_KEY, POLLS, STRING, TIMESTAMP, build_schema
from storepulse.session import staged
from storepulse.sources.versioned import partition_by_hash
from storepulse.streaming.job import StreamJob
from storepulse.streaming.lateness import (
    deduplicate_on_time,
    on_time,
    compute_batch_watermark,
)
from storepulse.streaming.sinks import ProvisionalTable

STATUSES = build_schema(
    store_id=BIGINT, status=STRING, last_poll_at=TIMESTAMP, last_active_at=TIMESTAMP
)
ALERTS = build_schema(
    store_id=BIGINT, down_since=TIMESTAMP, raised_at=TIMESTAMP, cleared_at=TIMESTAMP
)
SESSIONS = build_schema(
    store_id=BIGINT, first_poll_at=TIMESTAMP, last_poll_at=TIMESTAMP, polls=BIGINT
)


class CurrentStatus(StreamJob):
    """Tracks each store's latest status by event time, so late polls never overwrite newer ones."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.statuses = self.table(
            "current_status", STATUSES, ["store_id"], partition_by_hash("store_id")
        )

    def seed(self, polls: DataFrame) -> None:
        """Initialize the table from historical polls if it has never been written."""
        if not self.statuses.last_write():
            self.statuses.replace(self._statuses_after(polls))

    def handle(self, batch_df: DataFrame, tag: str) -> None:
        self.statuses.upsert(self._statuses_after(batch_df), tag)

    def read(self) -> DataFrame:
        return self.statuses.read()

    def _statuses_after(self, polls: DataFrame) -> DataFrame:
        """Compute the status of each store in ``polls``, treating its stored row as another poll."""
        active_at = F.when(F.col("is_active"), F.col("timestamp_utc"))
        new_polls_df = filter_valid_polls(polls).withColumns(
            {"last_active_at": active_at, "is_new": F.lit(True)}
        )
        existing_df = self.statuses.read_keys(new_polls_df).withColumns(
            {
                "timestamp_utc": F.col("last_poll_at"),
                "is_active": F.col("status") == ACTIVE,
            }
        )
        max_exprs = (F.max(name).alias(name) for name in ("last_active_at", "is_new"))
        return (
            union_by_name(existing_df, new_polls_df)
            .groupBy("store_id")
            .agg(*latest_poll_aggregates(), *max_exprs)
            .filter("is_new")
            .withColumn("status", status_name(F.col("is_active")))
        )


class OutageAlerts(StreamJob):
    """Raises one alert per run of at least ``threshold`` consecutive inactive on-time polls.

    Alerts are emitted immediately, cleared by the next active poll, and revised if polls arrive out
    of order. State between batches is limited to polls at or after the watermark, where new polls
    can still arrive, and the leading polls of open runs.
    """

    def __init__(self, spark: SparkSession, output: str, threshold: int = 3) -> None:
        super().__init__(spark, output)
        self.threshold = threshold
        self.alerts = ProvisionalTable(spark, f"{output}/alerts", ALERTS)
        self.pending = self.table("pending_polls", POLLS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return on_time(stream_df).filter(F.col("status").isin(ACTIVE, INACTIVE))

    def handle(self, batch_df: DataFrame, tag: str) -> None:
        event_time = F.col("timestamp_utc")
        watermark = compute_batch_watermark(batch_df)
        polls_df = self.pending.read().unionByName(batch_df.select(*POLLS.names))
        with staged(find_outage_runs(polls_df, leading=self.threshold)) as runs_df:
            alerts_df = runs_df.filter(
                F.col("inactive_polls") >= self.threshold
            ).select(
                "store_id",
                F.col("started_at").alias("down_since"),
                F.array_max("leading_polls").alias("raised_at"),
                F.col("ended_at").alias("cleared_at"),
            )
            self.alerts.write(alerts_df, F.col("cleared_at") < watermark, tag)

            leading_polls_df = (
                runs_df.filter(
                    F.col("ended_at").isNull() | (F.col("ended_at") >= watermark)
                )
                .select("store_id", F.explode("leading_polls").alias("timestamp_utc"))
                .withColumn("status", F.lit(INACTIVE))
            )
            pending_df = polls_df.filter(event_time >= watermark).unionByName(
                leading_polls_df.filter(event_time < watermark)
            )
            # Write this last so that a retried batch starts from the same pending polls.
            self.pending.replace(pending_df, tag)

    def read(self) -> DataFrame:
        return self.alerts.read()


class PollingSessions(StreamJob):
    """Sessionizes each store's on-time polls, allowing gaps of up to ``max_silence`` seconds."""

    keeps_state = True

    def __init__(
        self, spark: SparkSession, output: str, max_silence: int = 3 * HOUR
    ) -> None:
        super().__init__(spark, output)
        self.max_silence = max_silence
        self.sessions = ProvisionalTable(spark, f"{output}/sessions", SESSIONS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_on_time(stream_df, POLL_KEY)

    def handle(self, batch_df: DataFrame, tag: str) -> None:
        event_micros = F.unix_micros("timestamp_utc")
        max_gap_micros = self.max_silence * MICROS
        # Polls in a time bucket always share a session, so high-volume stores can be pre-aggregated.
        intervals_df = (
            batch_df.groupBy(
                "store_id", time_bucket("timestamp_utc", self.max_silence).alias("slot")
            )
            .agg(
                F.min(event_micros).alias("first"),
                F.max(event_micros).alias("last"),
                F.count("*").alias("polls"),
            )
            .drop("slot")
        )
        open_sessions_df = self.sessions.read_open().select(
            "store_id",
            F.unix_micros("first_poll_at").alias("first"),
            F.unix_micros("last_poll_at").alias("last"),
            "polls",
        )
        merged_df = merge_intervals(
            open_sessions_df.unionByName(intervals_df),
            ["store_id"],
            "first",
            "last",
            F.sum("polls").alias("polls"),
            max_gap=max_gap_micros,
        ).withColumns(
            {
                f"{bound}_poll_at": F.timestamp_micros(bound)
                for bound in ("first", "last")
            }
        )
        is_closed = F.col("last") + max_gap_micros < F.unix_micros(
            compute_batch_watermark(batch_df)
        )
        self.sessions.write(merged_df, is_closed, tag)

    def read(self) -> DataFrame:
        return self.sessions.read()
