"""Validate student requests against the record model.

Requests follow :data:`storepulse.schemas.STUDENT_REQUESTS`, with every field holding the raw input
string. Validation adds ``errors``, a comma-separated list of the invalid field names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import record_rules as rules
from storepulse.functions.common import evaluate_once

CREATE = "create"
GET = "get"
PATCH = "patch"
DELETE = "delete"
LIST = "list"
TEXT_FIELDS = ("name", "email", "course")
FIELDS = (*TEXT_FIELDS, "gpa")

# Parse fields as VARIANT, since a STRING column would also accept numbers, arrays and objects.
BODY_SCHEMA = ", ".join(f"{field} VARIANT" for field in ("_id", "id", *FIELDS))
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_operation(*names: str) -> Column:
    """Return whether a request's operation is one of ``names``."""
    return F.col("operation").isin(*names)


def is_valid() -> Column:
    """Return whether a validated request has no errors."""
    return F.col("errors") == ""


def validate_ids(requests: DataFrame) -> DataFrame:
    """Add ``given_id`` (the lowercased id, or null if malformed) and ``is_valid_id``."""
    normalized = requests.withColumn(
        "given_id", rules.normalize_id(F.col("student_id"))
    )
    return normalized.withColumn("is_valid_id", F.col("given_id").isNotNull())


def assign_ids(requests: DataFrame, batch_id: str = "") -> DataFrame:
    """Add ``record_id`` (the id of the request's target record) and ``id_is_generated``.

    Create requests use their lowercased id, or a generated one if it is missing. Other requests use
    their id unchanged. Batches with overlapping ``seq`` values need distinct ``batch_id`` values.
    """
    raw_id = F.col("student_id")
    is_create = is_operation(CREATE)
    new_id = rules.derive_id(F.lit(batch_id), *map(F.col, ("seq", *TEXT_FIELDS)))
    needs_id = is_create & raw_id.isNull()
    record_id = (
        F.when(needs_id, new_id)
        .when(is_create, rules.normalize_id(raw_id))
        .otherwise(raw_id)
    )
    assigned = requests.withColumn("record_id", evaluate_once(record_id))
    return assigned.withColumn("id_is_generated", needs_id)


def validate_records(creates: DataFrame) -> DataFrame:
    """Validate full records: every field is required, and ``gpa`` must be at most 4.0."""
    return creates.withColumn("errors", _validation_errors(is_whole_record=F.lit(True)))


def validate_patches(patches: DataFrame) -> DataFrame:
    """Validate only the fields present in partial records, with no upper bound on ``gpa``."""
    return patches.withColumn(
        "errors", _validation_errors(is_whole_record=F.lit(False))
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate creates as full records and patches as partial ones; skip other operations."""
    errors = F.when(
        is_operation(CREATE, PATCH),
        _validation_errors(is_whole_record=is_operation(CREATE)),
    )
    return requests.withColumn("errors", errors.otherwise(""))


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that fail validation, with their original values and ``errors``."""
    return validate_requests(requests).filter(~is_valid())


def parse_request_bodies(bodies: DataFrame) -> DataFrame:
    """Parse raw JSON bodies into create requests, using ``body_id`` as ``seq``.

    Falls back to ``id`` when ``_id`` is missing or null. Fields of the wrong JSON type, and all
    fields of a body that is not exactly one object, produce values that fail validation.
    """
    # The parser ignores anything after the first value. To detect trailing content, wrap the body
    # in an array and require the next element to be a sentinel it cannot contain: its own hash.
    sentinel, values = F.md5("body"), F.col("values")
    wrapped_body = F.concat(
        F.lit("["), "body", F.lit(',{"id":"'), sentinel, F.lit('"}]')
    )
    array = F.from_json(wrapped_body, f"ARRAY<STRUCT<{BODY_SCHEMA}>>", STRICT_JSON)
    is_single_value = F.get(values, 1)["id"].cast("string") == sentinel
    parsed = bodies.withColumn("values", evaluate_once(array)).withColumn(
        "record", F.when(is_single_value, F.get(values, 0))
    )

    def cast_to_string(field: str) -> Column:
        return F.col("record")[field].cast("string")

    def get_if_string(field: str) -> Column:
        return F.when(
            F.schema_of_variant(F.col("record")[field]) == "STRING",
            cast_to_string(field),
        )

    def extract_id(field: str) -> Column:
        return F.when(
            cast_to_string(field).isNotNull(),
            F.coalesce(get_if_string(field), F.lit("")),
        )

    return parsed.select(
        F.col("body_id").alias("seq"),
        F.lit(CREATE).alias("operation"),
        F.coalesce(extract_id("_id"), extract_id("id")).alias("student_id"),
        *(get_if_string(field).alias(field) for field in TEXT_FIELDS),
        cast_to_string("gpa").alias("gpa"),
        "body",
    )


def _validation_errors(is_whole_record: Column) -> Column:
    def is_invalid(field: str, condition: Column) -> Column:
        """Flag nulls in full records, and non-null values that do not satisfy ``condition``."""
        return F.when(F.isnull(field), is_whole_record).otherwise(
            ~condition.eqNullSafe(True)
        )

    max_gpa = F.when(is_whole_record, rules.MAX_GPA).otherwise(float("inf"))
    failures = {
        "student_id": is_whole_record & ~rules.is_record_id(F.col("student_id")),
        "name": is_invalid("name", F.lit(True)),
        "email": is_invalid("email", rules.is_email(F.col("email"))),
        "course": is_invalid("course", F.lit(True)),
        "gpa": is_invalid(
            "gpa", rules.parse_gpa(F.col("gpa").cast("string")) <= max_gpa
        ),
    }
    return F.concat_ws(
        ",", *(F.when(failed, field) for field, failed in failures.items())
    )
