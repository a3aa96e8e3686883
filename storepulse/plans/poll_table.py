"""A poll table, partitioned by UTC date, that ingests batches from the live feed."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.frames import literal_map
from storepulse.functions.clock import HOUR, time_bucket
from storepulse.operators.keyed import find_new_rows
from storepulse.operators.polls import ACTIVE
from storepulse.schemas import BOOLEAN, STATUS_FEED, POLL_KEY, build_schema
from storepulse.sources.versioned import (
    TARGET_FILE_BYTES,
    Version,
    VersionedTable,
    partition_by_date,
)


class PollTable:
    """A versioned poll table. Rows from the feed have a ``received_at`` and ``added`` set to true."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = build_schema(STATUS_FEED, added=BOOLEAN)
        self.table = VersionedTable(
            spark, path, schema, split=partition_by_date("timestamp_utc")
        )

    def seed(self, polls: DataFrame) -> None:
        """Initialize the table from existing polls, including duplicates and conflicts."""
        self.table.seed(
            polls.withColumns({"received_at": F.lit(None), "added": F.lit(False)})
        )

    def merge(self, feed: DataFrame, prefer: Sequence[str] = ()) -> Version:
        """Insert one row from ``feed`` for each key not yet in the table. Idempotent.

        Deduplicates by keeping the first row ordered by ``prefer``, then status. Reads only the
        date partitions in ``feed``, including the null-date partition only if it has undated polls.
        """
        new_polls = find_new_rows(
            self.table.read_near(feed),
            feed.select(*STATUS_FEED.names),
            POLL_KEY,
            prefer,
        )
        return self.table.append(new_polls.withColumn("added", F.lit(True)))

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> list[str]:
        """Atomically compact small files in the date partitions that loads have appended to.

        Obsolete files written by this instance are deleted. Any other obsolete directories are
        returned, for their owner to expire once no reader needs them.
        """
        self.table.compact(target_file_bytes)
        self.table.remove_own_obsolete()
        return self.table.obsolete_folders()

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self.table.read()


def compact_poll_table(
    spark: SparkSession, path: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Run :meth:`PollTable.compact` on the table at ``path``."""
    return PollTable(spark, path).compact(target_file_bytes)


def load_and_compact(
    polls: PollTable,
    feed: DataFrame,
    bucket_seconds: int = 6 * HOUR,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Merge ``feed`` in batches by arrival time, compact, and return statistics per date partition.

    ``loads`` is the number of batches that inserted a row into the partition.
    """
    load_counts = Counter()
    received_at = F.col("received_at")
    # Safe to collect: one row per time bucket.
    for (bucket,) in sorted(
        feed.select(time_bucket(received_at, bucket_seconds)).distinct().collect()
    ):
        start, end = (
            F.timestamp_seconds(F.lit(n * bucket_seconds)) for n in (bucket, bucket + 1)
        )
        batch = feed.filter((received_at >= start) & (received_at < end))
        load_counts.update(polls.merge(batch, prefer=["received_at"]).parts)
    metrics = {"loads": load_counts, "files_before": polls.table.file_counts()}
    polls.compact(target_file_bytes)
    metrics["files_after"] = polls.table.file_counts()

    counts = (
        polls.read()
        .groupBy(
            polls.table.split.value.alias("poll_date"),
            polls.table.split.part().alias("part"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("status") == ACTIVE).alias("active_rows"),
        )
    )
    metric_cols = {
        name: F.zeroifnull(literal_map(by_partition, "BIGINT")[F.col("part")])
        for name, by_partition in metrics.items()
    }
    return counts.withColumns(metric_cols).drop("part")
