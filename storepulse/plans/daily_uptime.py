"""A table of uptime per store and UTC date, updated incrementally as new and late polls arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.clock import utc_date
from storepulse.functions.periods import Period
from storepulse.operators.availability import uptime_by_utc_date
from storepulse.operators.calendars import (
    count_matches,
    match_raw_polls,
    build_store_calendars,
)
from storepulse.plans.poll_table import PollTable
from storepulse.schemas import BIGINT, BOOLEAN, DATE, POLLS, build_schema
from storepulse.session import scratch_scope, written
from storepulse.sources.tables import StoreTables
from storepulse.sources.versioned import (
    ADDITION,
    VersionedTable,
    add_existing_counts,
    partition_by_column,
)

STORE_DAY_KEY = ["store_id", "poll_date"]
DAILY_UPTIME = build_schema(
    store_id=BIGINT, poll_date=DATE, uptime=BIGINT, downtime=BIGINT, refreshed=BOOLEAN
)


class DailyUptime:
    """The daily aggregate at ``<path>/daily`` and its source ``polls``, both partitioned by date.

    Every poll is counted exactly once: stored polls during the initial build, and feed polls on
    insert. ``refreshed`` flags the store-day rows whose counts include a feed poll.
    """

    def __init__(self, tables: StoreTables, path: str) -> None:
        spark = tables.polls.sparkSession
        self.calendars = written(
            build_store_calendars(tables.hours, tables.zones), "calendars"
        )
        self.stored_polls = tables.polls
        self.polls = PollTable(spark, f"{path}/polls")
        self.table = VersionedTable(
            spark,
            f"{path}/daily",
            DAILY_UPTIME,
            STORE_DAY_KEY,
            partition_by_column("poll_date"),
        )

    def build(self) -> None:
        """Build the table from the stored polls if it does not exist yet."""
        if not self.table.last_write():
            self.polls.seed(self.stored_polls)
            daily_uptime = uptime_by_utc_date(
                match_raw_polls(self.stored_polls, self.calendars)
            )
            self.table.replace(daily_uptime.withColumn("refreshed", F.lit(False)))

    def apply(self, batch: DataFrame) -> None:
        """Insert the new polls from a feed batch and upsert the affected store-day rows.

        Reapplying a batch inserts no polls. Each upsert is tagged with the poll table version it
        aggregates, so polls left uncounted by an interrupted run are processed first.
        """
        self.build()
        self._count_last_addition()
        self.polls.merge(batch, prefer=["received_at"])
        self._count_last_addition()

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self.table.read()

    def _count_last_addition(self) -> None:
        last_version = self.polls.table.last_write()
        if last_version.kind != ADDITION or self.table.finished(
            tag := str(last_version.number)
        ):
            return
        new_polls = self.polls.table.read_version(last_version).select(*POLLS.names)
        increments = uptime_by_utc_date(count_matches(new_polls, self.calendars)).drop(
            "matches"
        )
        store_days = new_polls.withColumn("poll_date", utc_date("timestamp_utc"))
        totals = add_existing_counts(self.table, increments, store_days)
        self.table.upsert(totals.withColumn("refreshed", F.lit(True)), tag)


@scratch_scope()
def refresh_daily_uptime(tables: StoreTables, feed: DataFrame, path: str) -> DataFrame:
    """Refresh the daily table at ``path`` from ``feed``, in one batch per received date."""
    daily = DailyUptime(tables, path)
    daily.build()
    # Safe to collect: one row per calendar date.
    received_dates = feed.select(utc_date("received_at")).distinct().collect()
    for (day,) in sorted(received_dates):
        daily.apply(
            feed.filter(Period.of_dates("batch", day, day).contains("received_at"))
        )
    return daily.read()
