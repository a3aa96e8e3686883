"""Jobs that update or export the student table.

Each update writes a new snapshot to ``<output>/students``, alongside the request ``outcomes`` and
the ``invalid`` requests. If a job is interrupted, the previous snapshot remains current.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import records, request_log
from storepulse.operators.skew import repartition_if_small
from storepulse.operators.validation import parse_request_bodies, invalid_requests
from storepulse.schemas import STUDENTS
from storepulse.session import run_concurrently, scratch_scope, staged
from storepulse.sources import folders
from storepulse.sources.versioned import (
    VersionedTable,
    partition_by_column,
    write_snapshot,
)


def read_students(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest committed student snapshot under ``output``."""
    return VersionedTable(spark, f"{output}/students", STUDENTS).read()


def quarantine_requests(
    requests: DataFrame, output: str, batch_id: str = ""
) -> DataFrame:
    """Write the invalid requests with their errors and return the stored rows.

    Overwrites only the partition for this ``batch_id``; other batches are preserved.
    """
    batch_id = batch_id or "unnamed"
    invalid = invalid_requests(requests).withColumn("batch_id", F.lit(batch_id))
    path = f"{output}/invalid"
    partitioning = partition_by_column("batch_id")
    table = VersionedTable(
        requests.sparkSession, path, invalid.schema, split=partitioning
    )
    return table.read_version(table.append(invalid, replacing=[batch_id]))


def create_students(
    table: DataFrame, creates: DataFrame, output: str, batch_id: str = ""
) -> DataFrame:
    """Insert new records and return the outcome of each request."""
    change_set = records.insert_records(table, creates, batch_id)
    return _run_with_quarantine(
        creates, output, lambda: _save(change_set, output), batch_id
    )


def import_bodies(
    table: DataFrame, bodies: DataFrame, output: str, batch_id: str = "import"
) -> DataFrame:
    """Insert new records from raw JSON and return the outcome of each request body."""
    with staged(parse_request_bodies(repartition_if_small(bodies))) as creates:
        outcomes = create_students(table, creates, output, batch_id)
    return outcomes.withColumnRenamed("seq", "body_id")


def patch_students(table: DataFrame, patches: DataFrame, output: str) -> DataFrame:
    """Merge partial updates and return the outcome for each id."""
    change_set = records.patch_records(table, patches)
    return _run_with_quarantine(patches, output, lambda: _save(change_set, output))


def delete_students(table: DataFrame, deletes: DataFrame, output: str) -> DataFrame:
    """Delete records and return the outcome of each request."""
    return _save(records.delete_records(table, deletes), output)


def replay_requests(
    table: DataFrame, requests: DataFrame, output: str, batch_id: str = ""
) -> DataFrame:
    """Replay a log of mixed operations in order and return the resulting snapshot.

    With a ``batch_id``, the job is idempotent: reruns do not apply the log again.
    """
    students = VersionedTable(
        table.sparkSession, f"{output}/students", request_log.TRACKED_STUDENTS
    )
    final_state = request_log.replay_requests(table, requests, batch_id)
    save = partial(students.replace, final_state, batch_id)
    return students.read_version(_run_with_quarantine(requests, output, save, batch_id))


@scratch_scope()
def export_pages(
    table: DataFrame, root: str, page_size: int = records.PAGE_SIZE
) -> DataFrame:
    """Publish all records as a new JSON Lines version under ``root`` and read them back.

    The id is exported as ``_id``. The page number is a field of each record rather than a partition
    directory, since a large table has millions of pages.
    """
    spark = table.sparkSession
    documents = records.paginate(table, page_size).withColumnRenamed(
        "student_id", "_id"
    )
    version_path = folders.publish_version(spark, root, documents.write.json)
    exported = spark.read.schema(documents.schema).json(version_path, mode="FAILFAST")
    return exported.select(F.col("_id").alias("student_id"), *documents.columns[1:])


def _run_with_quarantine[T](
    requests: DataFrame, output: str, step: Callable[[], T], batch_id: str = ""
) -> T:
    quarantine = partial(quarantine_requests, requests, output, batch_id)
    return run_concurrently(requests.sparkSession, step, quarantine)[0]


def _save(change_set: records.ChangeSet, output: str) -> DataFrame:
    outcomes = write_snapshot(change_set.outcomes, f"{output}/outcomes")
    write_snapshot(change_set.table_after(outcomes), f"{output}/students")
    return outcomes
