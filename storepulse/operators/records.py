"""Batch create, list, get, patch and delete operations on student records.

Each function handles one request type; :mod:`storepulse.operators.request_log` applies a mixed
log. Requests are aggregated per id before they are joined to the table, so hot ids do not cause
skew.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.common import evaluate_once
from storepulse.functions.record_rules import parse_gpa
from storepulse.operators.skew import lookup_join
from storepulse.operators.validation import (
    FIELDS,
    TEXT_FIELDS,
    assign_ids,
    is_valid,
    validate_patches,
    validate_records,
)
from storepulse.schemas import STUDENTS
from storepulse.session import written

PAGE_SIZE = 1000


@dataclass(frozen=True)
class ChangeSet:
    """The outcomes of a request batch and a function that derives the updated table from them."""

    outcomes: DataFrame
    table_after: Callable[[DataFrame], DataFrame]

    @property
    def table(self) -> DataFrame:
        """The student table after applying the batch."""
        return self.table_after(self.outcomes)


def insert_records(
    table: DataFrame, creates: DataFrame, batch_id: str = ""
) -> ChangeSet:
    """Insert valid records whose id is not in the table, keeping the first request per id.

    Each outcome is ``created``, ``invalid`` or ``duplicate_id``. Created rows include the record.
    """
    validated = validate_records(assign_ids(creates, batch_id)).select(
        "seq",
        evaluate_once(F.when(is_valid(), F.col("record_id"))).alias("student_id"),
        "id_is_generated",
        *TEXT_FIELDS,
        parse_gpa(F.col("gpa")).alias("gpa"),
    )
    new_ids = _first_seq_per_id(validated).join(table, "student_id", "left_anti")
    is_created = F.col("seq") == F.col("first_seq")
    outcome = (
        F.when(F.col("student_id").isNull(), "invalid")
        .when(is_created, "created")
        .otherwise("duplicate_id")
    )
    joined = validated.join(new_ids.select("first_seq"), is_created, "left")
    outcomes = joined.select(
        "seq",
        outcome.alias("outcome"),
        F.when(is_created & ~F.col("id_is_generated"), F.col("student_id")).alias(
            "given_id"
        ),
        *(F.when(is_created, F.col(name)).alias(name) for name in STUDENTS.names),
    )
    return ChangeSet(
        outcomes,
        lambda df: table.unionByName(
            df.filter("outcome = 'created'").select(*STUDENTS.names)
        ),
    )


def list_records(table: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Return the first ``limit`` records, ordered by id."""
    return table.orderBy("student_id").limit(limit)


def lookup_records(table: DataFrame, gets: DataFrame) -> DataFrame:
    """Look up each request by exact id, returning ``found`` with the record, or ``not_found``."""
    records = table.withColumn("outcome", F.lit("found"))
    joined = lookup_join(
        gets.select("seq", "student_id"), records, ["student_id"], "left"
    )
    return joined.fillna({"outcome": "not_found"}).select(
        "seq", "student_id", "outcome", *FIELDS
    )


def patch_records(table: DataFrame, patches: DataFrame) -> ChangeSet:
    """Update each field to its latest non-null value from a valid patch, without inserting.

    There is one outcome per stored or patched id: ``modified``, ``unchanged``, ``untouched`` or
    ``not_found``, along with the final record.
    """
    latest_values = (
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("seq"))).alias(name)
        for name in FIELDS
    )
    merged_patches = (
        validate_patches(patches)
        .filter(is_valid() & F.col("student_id").isNotNull())
        .withColumn("gpa", parse_gpa(F.col("gpa")))
        .groupBy("student_id")
        .agg(F.struct(*latest_values).alias("patch"))
    )
    stored, patch = F.col("stored"), F.col("patch")
    final = F.struct(
        *(F.coalesce(patch[name], stored[name]).alias(name) for name in FIELDS)
    )
    outcome = (
        F.when(stored.isNull(), "not_found")
        .when(patch.isNull(), "untouched")
        .when(final != stored, "modified")
        .otherwise("unchanged")
    )
    records = table.select("student_id", F.struct(*FIELDS).alias("stored"))
    outcomes = (
        records.join(merged_patches, "student_id", "full")
        .withColumns({"outcome": outcome, "final": F.when(stored.isNotNull(), final)})
        .select("student_id", "outcome", "final.*")
    )
    return ChangeSet(
        outcomes, lambda df: df.filter("outcome <> 'not_found'").drop("outcome")
    )


def delete_records(table: DataFrame, deletes: DataFrame) -> ChangeSet:
    """Delete records by exact id. Only the first request for a record is marked ``deleted``."""
    effective = (
        _first_seq_per_id(deletes)
        .join(table, "student_id", "left_semi")
        .select("first_seq")
    )
    is_effective = F.col("seq") == F.col("first_seq")
    outcome = F.when(is_effective, "deleted").otherwise("not_found")
    joined = deletes.join(effective, is_effective, "left")
    return ChangeSet(
        joined.select("seq", "student_id", outcome.alias("outcome")),
        lambda df: table.join(
            df.filter("outcome = 'deleted'"), "student_id", "left_anti"
        ),
    )


def paginate(table: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add 1-based ``page`` and ``page_row`` columns, ordered by id.

    The sort range-partitions the table. A record's rank is its position within its partition plus
    the row count of the preceding partitions, so no task processes more than one range.
    """
    position = {
        "range": F.spark_partition_id(),
        "ordinal": F.monotonically_increasing_id(),
    }
    sorted_df = written(
        table.orderBy("student_id").withColumns(position), "sorted-students"
    )
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = F.zeroifnull(F.sum("records").over(preceding_window)) - F.col(
        "first_ordinal"
    )
    # One row per shuffle partition.
    partition_offsets = (
        sorted_df.groupBy("range")
        .agg(F.count("*").alias("records"), F.min("ordinal").alias("first_ordinal"))
        .select("range", offset.alias("shift"))
    )
    rank = F.col("ordinal") + F.col("shift")
    return sorted_df.join(F.broadcast(partition_offsets), "range").select(
        "student_id",
        (F.floor(rank / page_size) + 1).alias("page"),
        (rank % page_size + 1).cast("int").alias("page_row"),
        *FIELDS,
    )


def _first_seq_per_id(requests: DataFrame) -> DataFrame:
    """Return each id's lowest ``seq`` as ``first_seq``, a unique join key that cannot skew."""
    with_id = requests.filter(F.col("student_id").isNotNull())
    return with_id.groupBy("student_id").agg(F.min("seq").alias("first_seq"))
