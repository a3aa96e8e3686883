"""Queries that validate student requests, apply them and read the student table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import enrolment, records, request_log, validation
from storepulse.operators.validation import (
    CREATE,
    DELETE,
    GET,
    PATCH,
    is_operation,
    is_valid,
)
from storepulse.plans import students as jobs
from storepulse.plans.student_service import StudentService
from storepulse.session import new_scratch_path
from storepulse.sources.tables import read_table, read_tables
from storepulse.sources.versioned import write_snapshot


def validate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format of each request's student ID and normalize valid IDs to lowercase."""
    validated_df = validation.validate_ids(
        read_table(spark, data_dir, "student_requests")
    )
    return validated_df.select("seq", "student_id", "given_id", "is_valid_id")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's target record ID, generating one for create requests without it."""
    assigned_df = validation.assign_ids(read_table(spark, data_dir, "student_requests"))
    return assigned_df.select("seq", "operation", "record_id", "id_is_generated")


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid fields of each create request."""
    return _select_validation_results(
        validation.validate_records(_read_requests(spark, data_dir, CREATE))
    )


def validate_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid fields of each patch request."""
    return _select_validation_results(
        validation.validate_patches(_read_requests(spark, data_dir, PATCH))
    )


def validate_student_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return validation results for create and patch requests, quarantining the invalid ones."""
    requests_df = _read_requests(spark, data_dir, CREATE, PATCH)
    jobs.quarantine_requests(requests_df, _resolve_output_path(spark, output))
    return _select_validation_results(validation.validate_requests(requests_df))


def insert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student table that would result from applying the create requests."""
    return records.insert_records(
        *_read_table_and_requests(spark, data_dir, CREATE)
    ).table


def patch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student table that would result from applying the patch requests."""
    return records.patch_records(
        *_read_table_and_requests(spark, data_dir, PATCH)
    ).table


def delete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student table that would result from applying the delete requests."""
    return records.delete_records(
        *_read_table_and_requests(spark, data_dir, DELETE)
    ).table


def create_students(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new records and return each request's outcome: created, invalid or duplicate ID."""
    students_df, creates_df = _read_table_and_requests(spark, data_dir, CREATE)
    return jobs.create_students(
        students_df, creates_df, _resolve_output_path(spark, output)
    )


def import_student_bodies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create students from raw JSON bodies: parse, validate, assign missing IDs and insert."""
    students_df, bodies_df = read_tables(spark, data_dir, "students", "student_bodies")
    return jobs.import_bodies(
        students_df, bodies_df, _resolve_output_path(spark, output)
    )


def list_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of up to 1,000 records, ordered by ID."""
    return records.list_records(read_table(spark, data_dir, "students"))


def lookup_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record for each get request, or a ``not_found`` outcome."""
    return records.lookup_records(*_read_table_and_requests(spark, data_dir, GET))


def patch_students(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge partial updates into the table and return the outcome and final record per ID."""
    students_df, patches_df = _read_table_and_requests(spark, data_dir, PATCH)
    return jobs.patch_students(
        students_df, patches_df, _resolve_output_path(spark, output)
    )


def delete_students(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete the requested records and return each request's outcome: deleted or not found."""
    students_df, deletes_df = _read_table_and_requests(spark, data_dir, DELETE)
    return jobs.delete_students(
        students_df, deletes_df, _resolve_output_path(spark, output)
    )


def replay_student_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all operations in the request log in order and return the resulting table."""
    students_df, requests_df = read_tables(
        spark, data_dir, "students", "student_requests"
    )
    result_df = jobs.replay_requests(
        students_df, requests_df, _resolve_output_path(spark, output)
    )
    return request_log.split_generated_ids(result_df)


def answer_student_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Seed a student table, apply the request log in two batches and return all responses."""
    students_df, requests_df = read_tables(
        spark, data_dir, "students", "student_requests"
    )
    service = StudentService(spark, _resolve_output_path(spark, output))
    service.seed(students_df)
    min_seq, max_seq = requests_df.agg(F.min("seq"), F.max("seq")).first()
    in_first_batch = F.col("seq") <= ((min_seq or 0) + (max_seq or 0)) // 2
    for log_id, batch_filter in (
        ("earlier", in_first_batch),
        ("later", ~in_first_batch),
    ):
        service.apply(requests_df.filter(batch_filter), log_id, numbering="")
    return service.answers.read().drop("log_id")


def student_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome each request would have if the log were applied sequentially."""
    students_df, requests_df = read_tables(
        spark, data_dir, "students", "student_requests"
    )
    return request_log.request_outcomes(students_df, requests_df)


def student_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full version history of each record and return it with generated IDs as null."""
    students_df, requests_df = read_tables(
        spark, data_dir, "students", "student_requests"
    )
    history_df = write_snapshot(
        request_log.version_history(students_df, requests_df),
        _resolve_output_path(spark, output),
    )
    supplied_id = F.when(~F.col("id_is_generated"), F.col("student_id"))
    return history_df.withColumn("student_id", supplied_id).drop("id_is_generated")


def course_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count student transfers in the request log by source and destination course."""
    students_df, requests_df = read_tables(
        spark, data_dir, "students", "student_requests"
    )
    return request_log.course_transfers(students_df, requests_df)


def export_student_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the student table as numbered pages of JSON records and read them back."""
    return jobs.export_pages(
        read_table(spark, data_dir, "students"), _resolve_output_path(spark, output)
    )


def course_gpa_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's student count, mean and median GPA, and count of GPAs over the limit."""
    return enrolment.summarize_course_gpa(read_table(spark, data_dir, "students"))


def student_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate records of the same person, since creates only enforce ID uniqueness."""
    return enrolment.find_duplicate_student_groups(
        read_table(spark, data_dir, "students")
    )


def _read_requests(spark: SparkSession, data_dir: str, *operations: str) -> DataFrame:
    return read_table(spark, data_dir, "student_requests").filter(
        is_operation(*operations)
    )


def _read_table_and_requests(
    spark: SparkSession, data_dir: str, operation: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "students"), _read_requests(
        spark, data_dir, operation
    )


def _select_validation_results(validated_df: DataFrame) -> DataFrame:
    return validated_df.select(
        "seq", "operation", is_valid().alias("is_valid"), "errors"
    )


def _resolve_output_path(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "students")
