"""Base class for streaming jobs: checkpointing, triggers and exactly-once writes."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from storepulse.session import scratch_scope, staged, unless_set
from storepulse.sources.versioned import Split, VersionedTable

log = logging.getLogger(__name__)


def read_parquet_stream(
    spark: SparkSession, inbox_dir: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files from ``inbox_dir`` and its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(inbox_dir)
    )


class StreamJob(ABC):
    """A streaming job that maintains its tables and checkpoint under ``output``.

    On restart, Spark retries the incomplete micro-batch. Every write carries the batch's tag, so
    committed writes are skipped and only the remaining ones run.
    """

    # Whether prepare() includes a stateful operator. These must run to completion exactly once per
    # batch, so their output is materialized before anything reads it.
    keeps_state = False

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before :meth:`handle`."""
        return stream_df

    @abstractmethod
    def handle(self, batch_df: DataFrame, tag: str) -> None:
        """Update the job's tables from a non-empty micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed micro-batch."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``. If unset, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        # Spark never coalesces state store partitions, so its default of 200 is far too many
        # for a small cluster and too few for a large one.
        cores = self.spark.sparkContext.defaultParallelism
        with unless_set(self.spark, "spark.sql.shuffle.partitions", str(cores)):
            return writer.start(
                outputMode="update", checkpointLocation=f"{self.output}/checkpoint"
            )

    def table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str] = (),
        split: Split | None = None,
    ) -> VersionedTable:
        """Return a versioned table under the job's output directory."""
        return VersionedTable(self.spark, f"{self.output}/{name}", schema, keys, split)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), (
            staged(batch_df) if self.keeps_state else nullcontext(batch_df)
        ) as df:
            if not df.isEmpty():
                self.handle(df, f"batch-{batch_id}")
                log.info("%s finished batch %d", type(self).__name__, batch_id)
