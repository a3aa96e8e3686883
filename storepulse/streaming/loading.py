"""Streaming ingestion of polls from the live feed and CSV files from an inbox directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.plans.loader import Warehouse
from storepulse.plans.poll_table import PollTable
from storepulse.sources.deliveries import with_delivery_metadata
from storepulse.streaming.job import StreamJob


class PollLoader(StreamJob):
    """Appends a feed stream to the poll table, keeping the earliest received row per key."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.polls = PollTable(spark, f"{output}/store_status")

    def handle(self, batch_df: DataFrame, tag: str) -> None:
        self.polls.merge(batch_df, prefer=["received_at"])

    def read(self) -> DataFrame:
        """Return the polls inserted by the stream."""
        inserted_df = self.polls.read().filter("added")
        return inserted_df.select("store_id", "timestamp_utc", "status", "received_at")


class FileLoader(StreamJob):
    """Loads each delivery atomically as it arrives in an inbox directory.

    Expects the stream from ``read_text(spark.readStream, inbox)``. Producers move a delivery into
    the inbox only once it is complete, so that all its part files land in the same micro-batch.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.warehouse = Warehouse(spark, output)

    def handle(self, batch_df: DataFrame, tag: str) -> None:
        deliveries_df = with_delivery_metadata(batch_df)
        target_table = F.col("target_table")
        # Safe to collect: one row per target table, and there are at most three.
        table_names = [
            name for (name,) in deliveries_df.select(target_table).distinct().collect()
        ]
        if table_names:
            self.warehouse.load(
                {
                    name: deliveries_df.filter(target_table == name)
                    for name in table_names
                },
                tag,
            )

    def read(self) -> DataFrame:
        return self.warehouse.summary()
