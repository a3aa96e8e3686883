"""An incrementally maintained student table that processes request logs sequentially."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import records
from storepulse.operators.request_log import (
    RESPONSES,
    TRACKED_STUDENTS,
    build_responses,
    compute_final_states,
    record_count_delta,
    with_tracking_columns,
)
from storepulse.operators.validation import assign_ids, invalid_requests
from storepulse.schemas import (
    BIGINT,
    BOOLEAN,
    STRING,
    STUDENT_REQUESTS,
    STUDENTS,
    build_schema,
)
from storepulse.session import run_concurrently, scratch_scope, written
from storepulse.sources.versioned import VersionedTable, partition_by_hash

INVALID_REQUESTS = build_schema(STUDENT_REQUESTS, errors=STRING, log_id=STRING)


class StudentRecords:
    """The ``students`` table, hash-partitioned by id, and ``invalid`` requests under ``path``.

    An update reads and writes only the records that its requests reference.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        schema = build_schema(TRACKED_STUDENTS, is_deleted=BOOLEAN)
        key = "student_id"
        self.students = VersionedTable(
            spark, f"{path}/students", schema, [key], partition_by_hash(key)
        )
        self.invalid = VersionedTable(spark, f"{path}/invalid", INVALID_REQUESTS)

    def seed(self, students: DataFrame) -> None:
        """Initialize the table from existing records."""
        self.students.seed(
            with_tracking_columns(students).withColumn("is_deleted", F.lit(False))
        )

    def read(self) -> DataFrame:
        """Return all non-deleted records, with the :data:`TRACKED_STUDENTS` schema."""
        return _drop_deleted(self.students.read())

    def list_records(self, limit: int = records.PAGE_SIZE) -> DataFrame:
        """Return the first ``limit`` records by id."""
        return records.list_records(self.read().select(*STUDENTS.names), limit)

    def look_up(self, student_id: str) -> DataFrame:
        """Return the record with this exact id, if any, reading only its partition."""
        lookup_key = self.spark.range(1).withColumn("student_id", F.lit(student_id))
        matched = self.students.read_near(lookup_key).filter(
            F.col("student_id") == student_id
        )
        return _drop_deleted(matched).select(*STUDENTS.names)

    def named_by(self, requests: DataFrame, numbering: str = "") -> DataFrame:
        """Return the existing records referenced by ``requests``."""
        ids = assign_ids(requests, numbering).select(
            F.col("record_id").alias("student_id")
        )
        return _drop_deleted(self.students.read_keys(ids))

    def change(
        self, existing: DataFrame, requests: DataFrame, log_id: str, numbering: str = ""
    ) -> None:
        """Apply ``requests`` to the :meth:`named_by` records and upsert them, once per ``log_id``."""
        rejected = invalid_requests(requests).withColumn("log_id", F.lit(log_id))
        run_concurrently(
            self.spark,
            lambda: self.invalid.append(rejected, log_id),
            lambda: self.students.upsert(
                compute_final_states(existing, requests, numbering), log_id
            ),
        )


class StudentService(StudentRecords):
    """Extends :class:`StudentRecords` to store every response in ``answers``, by ``log_id``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.answers = VersionedTable(
            spark, f"{path}/answers", build_schema(RESPONSES, log_id=STRING)
        )
        # Deltas that sum to the record count, to avoid a full table count for each log.
        self.growth = VersionedTable(
            spark, f"{path}/growth", build_schema(records=BIGINT)
        )

    def apply(
        self, requests: DataFrame, log_id: str, numbering: str | None = None
    ) -> DataFrame:
        """Apply a request log in ``seq`` order and return its stored responses.

        Idempotent per ``log_id``. An interrupted log must be retried before any other is applied.
        Generated ids derive from ``seq`` and ``numbering``, which defaults to ``log_id``. Logs from
        one ``seq`` sequence can share a ``numbering`` to make ids independent of batch boundaries.
        """
        if not log_id:
            raise ValueError("A log needs an id")
        last_version = self.answers.last_write()
        if (
            last_version
            and last_version.tag != log_id
            and not self.growth.finished(last_version.tag)
        ):
            raise ValueError(
                f"The log {last_version.tag} was stopped half way; apply it again first"
            )
        if not self.growth.last_write():
            self.growth.replace(self.read().agg(F.count("*").alias("records")))

        numbering = log_id if numbering is None else numbering
        with scratch_scope():
            existing = written(self.named_by(requests, numbering), "named-records")
            if not (version := self.answers.finished(log_id)):
                (record_count,) = self.growth.read().agg(F.sum("records")).first()
                responses = build_responses(existing, requests, record_count, numbering)
                version = self.answers.append(
                    responses.withColumn("log_id", F.lit(log_id)), log_id
                )
            self.change(existing, requests, log_id, numbering)
        responses = self.answers.read_version(version).drop("log_id")
        self.growth.append(
            responses.agg(F.sum(record_count_delta()).alias("records")), log_id
        )
        return responses


def _drop_deleted(states: DataFrame) -> DataFrame:
    return states.filter(~F.col("is_deleted")).drop("is_deleted")
