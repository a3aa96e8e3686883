"""Replay stored rows through a streaming job for backfills or testing.

Rows are moved in batches to an inbox under the job's output directory, unchanged and in arrival
order. For each batch, the job resumes from its checkpoint, processes the available data and stops.
Rerunning an interrupted replay resumes where it left off.
"""

import uuid
from itertools import batched
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.operators.ordered import compute_quantile_boundaries, with_slices
from storepulse.schemas import INT, build_schema
from storepulse.sources import folders
from storepulse.sources.csv_files import read_text
from storepulse.sources.deliveries import list_deliveries, unpack_deliveries
from storepulse.sources.versioned import VersionedTable, partition_by_column
from storepulse.streaming.job import StreamJob, read_parquet_stream

NUM_REPLAY_BATCHES = 3


class ReplaySource(NamedTuple):
    """The rows of one input stream and a numeric column that defines their arrival order."""

    rows: DataFrame
    arrival: Column


def replay(
    job: StreamJob, *sources: ReplaySource, num_batches: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Run ``job`` with one replay source per input stream and return its result."""
    spark, dir_pairs, streams = job.spark, [], []
    for source_index, source in enumerate(sources):
        base_dir = f"{job.output}/replay/{source_index}"
        inbox_dir = f"{base_dir}/inbox"
        folders.make_folder(spark, inbox_dir)
        dir_pairs.append(
            (_split_into_batches(source, f"{base_dir}/waiting", num_batches), inbox_dir)
        )
        streams.append(read_parquet_stream(spark, inbox_dir, source.rows.schema))

    for batch_index in range(num_batches):
        for staging_dir, inbox_dir in dir_pairs:
            for path in folders.glob_paths(spark, staging_dir, f"slice={batch_index}"):
                folders.move(spark, path, f"{inbox_dir}/{batch_index}")
        job.start(*streams).awaitTermination()
    return job.read()


def replay_files(
    job: StreamJob, lines_df: DataFrame, num_batches: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Run ``job`` over archived CSV files, delivering complete files in ascending ID order."""
    spark = job.spark
    inbox_dir = f"{job.output}/replay/inbox"
    staging_dir = f"{job.output}/replay/waiting-{uuid.uuid4().hex}"
    unpack_deliveries(lines_df, staging_dir)
    folders.make_folder(spark, inbox_dir)
    stream_df = read_text(spark.readStream, inbox_dir)

    delivered = {
        (file_id, table) for file_id, table, _ in list_deliveries(spark, inbox_dir)
    }
    staged_deliveries = list_deliveries(spark, staging_dir)
    for batch in batched(
        staged_deliveries, max(1, ceil(len(staged_deliveries) / num_batches))
    ):
        for file_id, table, path in batch:
            if (file_id, table) not in delivered:
                folders.move(
                    spark, path, f"{inbox_dir}/target_table={table}/file_id={file_id}"
                )
        job.start(stream_df).awaitTermination()
    return job.read()


def _split_into_batches(source: ReplaySource, path: str, num_batches: int) -> str:
    """Stage ``source`` with one ``slice=<n>`` partition per batch and return the directory.

    The data is written only once, so batch boundaries are stable across reruns.
    """
    df, arrival = source
    schema = build_schema(df.schema, slice=INT)
    table = VersionedTable(
        df.sparkSession, path, schema, split=partition_by_column("slice")
    )
    if not table.last_write():
        arrivals_df = df.withColumn("arrival", F.zeroifnull(arrival).cast("double"))
        table.replace(
            with_slices(
                arrivals_df,
                "arrival",
                compute_quantile_boundaries(arrivals_df, "arrival", num_batches),
            )
        )
    return table.folder(table.last_write().number)
