"""Replay a mixed log of student requests in ``seq`` order, without iterating row by row.

Two invariants let window functions resolve the ordering. First, an id exists after any valid
create, even a duplicate, and does not exist after a delete. Second, each field holds the last
value written to it by a request that took effect.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.frames import union_by_name
from storepulse.functions.record_rules import parse_gpa
from storepulse.operators.ordered import (
    LAST_NON_NULL,
    TOTAL,
    KeyedWindow,
    SlicedWindow,
    apply_in_key_order,
    with_even_slices,
)
from storepulse.operators.records import PAGE_SIZE
from storepulse.operators.skew import lookup_join
from storepulse.operators.validation import (
    CREATE,
    DELETE,
    FIELDS,
    GET,
    LIST,
    PATCH,
    TEXT_FIELDS,
    assign_ids,
    is_operation,
    is_valid,
    validate_requests,
)
from storepulse.schemas import BIGINT, BOOLEAN, STRING, STUDENTS, build_schema
from storepulse.session import written

# A student record with the request that created it; created_seq is null for pre-existing records.
TRACKED_STUDENTS = build_schema(STUDENTS, created_seq=BIGINT, id_is_generated=BOOLEAN)

RESPONSES = build_schema(
    build_schema(
        seq=BIGINT,
        operation=STRING,
        outcome=STRING,
        student_id=STRING,
        generated_id=STRING,
    ),
    STUDENTS[1:],
    listed=BIGINT,
)

# Event type for records already in the table. These events sort before all requests.
STORED = "stored"
BY_ID_AND_SEQ = KeyedWindow(keys=["student_id"], order=["seq"])


def with_tracking_columns(table: DataFrame) -> DataFrame:
    """Add the tracking columns of :data:`TRACKED_STUDENTS` to a student table if missing."""
    if "created_seq" in table.columns:
        return table
    defaults = {
        "created_seq": F.lit(None).cast("long"),
        "id_is_generated": F.lit(False),
    }
    return table.withColumns(defaults)


def request_outcomes(
    table: DataFrame, requests: DataFrame, batch_id: str = ""
) -> DataFrame:
    """Return the outcome of each create, get, patch and delete as if applied sequentially."""
    crud_requests = requests.filter(is_operation(CREATE, GET, PATCH, DELETE))
    events = _apply_per_record_log(table, crud_requests, batch_id, _forward_fill_fields)
    outcome = (
        F.when(~F.col("is_valid"), "invalid")
        .when(
            is_operation(CREATE),
            F.when(F.col("existed"), "duplicate_id").otherwise("created"),
        )
        .when(~F.col("existed"), "not_found")
        .when(is_operation(GET), "found")
        .when(is_operation(DELETE), "deleted")
        .when(F.col("changes_fields"), "modified")
        .otherwise("unchanged")
    )
    return events.filter(~is_operation(STORED)).select(
        "seq", "operation", outcome.alias("outcome")
    )


def build_responses(
    table: DataFrame, requests: DataFrame, table_size: int, batch_id: str = ""
) -> DataFrame:
    """Build the :data:`RESPONSES` for a log. ``table`` only needs the records the log references.

    The outcome is ``invalid``, ``duplicate_id``, ``not_found`` or ``ok``. A successful create,
    patch or get returns the record's state after the request. A list returns the number of records
    it would show at that point in the log, given an initial row count of ``table_size``.
    """
    crud_requests = requests.filter(is_operation(CREATE, GET, PATCH, DELETE))
    outcome = (
        F.when(~F.col("is_valid"), "invalid")
        .when(
            is_operation(CREATE),
            F.when(F.col("existed"), "duplicate_id").otherwise("ok"),
        )
        .otherwise(F.when(F.col("existed"), "ok").otherwise("not_found"))
    )
    is_generated = F.col("id_is_generated")
    student_id = F.col("student_id")
    record = {
        "student_id": F.when(~is_generated, student_id),
        "generated_id": F.when(is_generated, student_id),
        **{name: F.col(name) for name in FIELDS},
    }
    has_payload = (outcome == "ok") & ~is_operation(DELETE)
    payload = (F.when(has_payload, value).alias(name) for name, value in record.items())
    events = _apply_per_record_log(
        table, crud_requests, batch_id, _forward_fill_fields
    ).filter(~is_operation(STORED))
    responses = written(
        events.select("seq", "operation", outcome.alias("outcome"), *payload), "answers"
    )

    list_requests = requests.filter(is_operation(LIST)).select("seq", "operation")
    count_deltas = responses.select("seq", record_count_delta().alias("gain")).filter(
        "gain <> 0"
    )
    running_totals = SlicedWindow(keys=[], order=["seq"]).with_preceding(
        _with_seq_slices(union_by_name(list_requests, count_deltas)),
        TOTAL,
        gained=F.col("gain"),
    )
    listed_count = F.least(F.col("gained") + table_size, F.lit(PAGE_SIZE))
    list_responses = running_totals.filter(is_operation(LIST)).withColumn(
        "listed", listed_count
    )
    return union_by_name(
        responses, list_responses.withColumn("outcome", F.lit("ok"))
    ).select(*RESPONSES.names)


def record_count_delta() -> Column:
    """Return the change in record count caused by the request of a :data:`RESPONSES` row."""
    delta = is_operation(CREATE).cast("long") - is_operation(DELETE).cast("long")
    return F.when(F.col("outcome") == "ok", delta).otherwise(0)


def compute_final_states(
    table: DataFrame, requests: DataFrame, batch_id: str = ""
) -> DataFrame:
    """Return :data:`TRACKED_STUDENTS` and ``is_deleted`` for ids present before or after the log.

    A stored record is kept if its id is never deleted. Otherwise the first create after the last
    delete is used. Each field then takes its latest value from any subsequent patch. These are
    min/max aggregations, so even hot ids are partially aggregated before the shuffle.
    """

    def first_record(operation: str) -> Column:
        return F.min(
            F.when(is_operation(operation), F.struct("seq", *FIELDS, "origin"))
        )

    def last_patch(name: str) -> Column:
        return F.max(
            F.when(is_operation(PATCH) & F.isnotnull(name), F.struct("seq", name))
        )

    def final_value(name: str) -> Column:
        patch, record = F.col(name), F.col("record")
        is_unpatched = patch.isNull() | (patch["seq"] < record["seq"])
        return F.when(is_unpatched, record[name]).otherwise(patch[name]).alias(name)

    retained_record = F.when(~F.bool_or(is_operation(DELETE)), first_record(STORED))
    is_deleted = F.isnull("record").alias("is_deleted")
    return (
        union_by_name(
            _stored_events(table), _prune_superseded_creates(requests, batch_id)
        )
        .groupBy("student_id")
        .agg(
            F.coalesce(retained_record, first_record(CREATE)).alias("record"),
            F.bool_or(is_operation(STORED)).alias("was_stored"),
            *(last_patch(name).alias(name) for name in FIELDS),
        )
        .filter("was_stored OR record IS NOT NULL")
        .select("student_id", *map(final_value, FIELDS), "record.origin.*", is_deleted)
    )


def replay_requests(
    table: DataFrame, requests: DataFrame, batch_id: str = ""
) -> DataFrame:
    """Return the :data:`TRACKED_STUDENTS` table after replaying the whole log."""
    states = compute_final_states(table, requests, batch_id)
    return states.filter(~F.col("is_deleted")).drop("is_deleted")


def version_history(
    table: DataFrame, requests: DataFrame, batch_id: str = ""
) -> DataFrame:
    """Return every version of each record, valid from ``from_seq`` to ``to_seq`` (SCD Type 2)."""

    def get_change_events(events: DataFrame, order: KeyedWindow) -> DataFrame:
        is_noop_patch = is_operation(PATCH) & ~F.col("changes_fields")
        changes = _forward_fill_fields(events, order).filter(
            F.col("takes_effect") & ~is_noop_patch
        )
        return order.with_next(changes, to_seq="seq")

    return (
        _apply_per_record_log(
            table, requests.filter(_is_write_operation()), batch_id, get_change_events
        )
        .filter(~is_operation(DELETE))
        .select(
            "student_id",
            F.col("seq").alias("from_seq"),
            "to_seq",
            *FIELDS,
            "id_is_generated",
        )
    )


def course_transfers(table: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the patches that changed a record's course, by source and destination course.

    ``transfers`` is the number of patches and ``students`` the number of distinct ids affected.
    """
    events = _apply_per_record_log(
        table, requests.filter(_is_write_operation()), "", _forward_fill_fields
    )
    old, new = F.col("old_course"), F.col("course")
    return (
        events.filter(F.col("takes_effect") & is_operation(PATCH) & (old != new))
        .groupBy(old.alias("from_course"), new.alias("to_course"))
        .agg(
            F.count("*").alias("transfers"),
            F.count_distinct("student_id").alias("students"),
        )
    )


def split_generated_ids(records: DataFrame) -> DataFrame:
    """Move auto-generated ids from ``student_id`` to ``generated_id``."""
    is_generated = F.col("id_is_generated")
    student_id = F.col("student_id")
    return records.select(
        F.when(~is_generated, student_id).alias("student_id"),
        "created_seq",
        F.when(is_generated, student_id).alias("generated_id"),
        *FIELDS,
    )


def _is_write_operation() -> Column:
    return is_operation(CREATE, PATCH, DELETE)


def _apply_per_record_log(
    table: DataFrame,
    requests: DataFrame,
    batch_id: str,
    transform: Callable[[DataFrame, KeyedWindow], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each id's stored and request events, with existence flags added."""
    return apply_in_key_order(
        union_by_name(_stored_events(table), _request_events(requests, batch_id)),
        BY_ID_AND_SEQ,
        lambda events, order: transform(_with_existence_flags(events, order), order),
        _with_seq_slices,
    )


def _stored_events(table: DataFrame) -> DataFrame:
    return with_tracking_columns(table).select(
        *STUDENTS.names,
        F.lit(STORED).alias("operation"),
        F.lit(True).alias("is_valid"),
        F.struct("created_seq", "id_is_generated").alias("origin"),
    )


def _request_events(requests: DataFrame, batch_id: str) -> DataFrame:
    """Convert requests to events keyed by record id, with the ``origin`` a create would set."""
    return validate_requests(assign_ids(requests, batch_id)).select(
        F.col("record_id").alias("student_id"),
        *TEXT_FIELDS,
        parse_gpa(F.col("gpa")).alias("gpa"),
        "operation",
        is_valid().alias("is_valid"),
        F.struct(F.col("seq").alias("created_seq"), "id_is_generated").alias("origin"),
        "seq",
    )


def _prune_superseded_creates(requests: DataFrame, batch_id: str) -> DataFrame:
    """Return the valid write events, dropping creates followed by a delete of the same id."""

    def get_valid_events(*operations: str) -> DataFrame:
        events = _request_events(requests.filter(is_operation(*operations)), batch_id)
        return events.filter("is_valid").drop("is_valid")

    deletes = requests.filter(is_operation(DELETE))
    last_deletes = deletes.groupBy("student_id").agg(F.max("seq").alias("deleted_at"))
    creates = lookup_join(
        get_valid_events(CREATE), last_deletes, ["student_id"], "left"
    )
    return union_by_name(
        creates.filter("deleted_at IS NULL OR seq > deleted_at"),
        get_valid_events(PATCH, DELETE),
    )


def _with_seq_slices(events: DataFrame) -> DataFrame:
    """Assign roughly equal slices regardless of gaps in ``seq``. Stored records go in slice 0."""
    return with_even_slices(events, "seq").fillna({"slice": 0})


def _with_existence_flags(events: DataFrame, order: KeyedWindow) -> DataFrame:
    """Flag whether the record ``existed`` before each event, and if the event ``takes_effect``."""
    is_insert = is_operation(STORED, CREATE)
    exists_after = F.when(is_insert & F.col("is_valid"), True).when(
        is_operation(DELETE), False
    )
    existed = F.col("existed").eqNullSafe(True)
    is_applicable = F.when(is_insert, ~existed).otherwise(
        existed & is_operation(PATCH, DELETE)
    )
    return order.with_preceding(
        events, LAST_NON_NULL, existed=exists_after
    ).withColumns(
        {
            "existed": existed,
            "takes_effect": F.col("is_valid") & is_applicable,
            "origin": F.when(is_insert, F.col("origin")),
        }
    )


def _forward_fill_fields(events: DataFrame, order: KeyedWindow) -> DataFrame:
    """Forward-fill each event's fields from the record's prior state and add ``changes_fields``."""
    writes_fields = F.col("takes_effect") & ~is_operation(DELETE)
    events = events.withColumn("id_is_generated", F.col("origin.id_is_generated"))
    fill_columns = (*FIELDS, "id_is_generated")
    before = {
        f"old_{name}": F.when(writes_fields, F.col(name)) for name in fill_columns
    }
    after = {
        name: F.coalesce(before[f"old_{name}"], f"old_{name}") for name in fill_columns
    }
    change_flags = [~after[name].eqNullSafe(F.col(f"old_{name}")) for name in FIELDS]
    return order.with_preceding(events, LAST_NON_NULL, **before).withColumns(
        {**after, "changes_fields": F.greatest(*change_flags)}
    )
