"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


POLLS = build_schema(store_id=BIGINT, status=STRING, timestamp_utc=TIMESTAMP)
BUSINESS_HOURS = build_schema(
    store_id=BIGINT, day=INT, start_time_local=STRING, end_time_local=STRING
)
ZONES = build_schema(store_id=BIGINT, timezone_str=STRING)
STATUS_FEED = build_schema(POLLS, received_at=TIMESTAMP)
CSV_LINES = build_schema(
    file_id=BIGINT, line_no=BIGINT, target_table=STRING, line=STRING
)

STUDENTS = build_schema(
    student_id=STRING, name=STRING, email=STRING, course=STRING, gpa=DOUBLE
)
STUDENT_REQUESTS = build_schema(
    seq=BIGINT,
    requested_at=TIMESTAMP,
    operation=STRING,
    student_id=STRING,
    name=STRING,
    email=STRING,
    course=STRING,
    gpa=STRING,
)
STUDENT_BODIES = build_schema(body_id=BIGINT, body=STRING)

CITIES = build_schema(city=STRING, latitude=DOUBLE, longitude=DOUBLE)
CITY_REQUESTS = build_schema(request_id=BIGINT, city=STRING, requested_at=TIMESTAMP)
OBSERVATIONS = build_schema(
    obs_id=BIGINT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    observed_at=TIMESTAMP,
    temperature=DOUBLE,
)

TABLES = {
    "store_status": POLLS,
    "menu_hours": BUSINESS_HOURS,
    "store_timezone": ZONES,
    "status_feed": STATUS_FEED,
    "csv_lines": CSV_LINES,
    "students": STUDENTS,
    "student_requests": STUDENT_REQUESTS,
    "student_bodies": STUDENT_BODIES,
    "cities": CITIES,
    "city_requests": CITY_REQUESTS,
    "observations": OBSERVATIONS,
}

POLL_KEY = ("store_id", "timestamp_utc")

# The loader's target tables and their deduplication keys.
LOAD_KEYS = {
    "store_status": POLL_KEY,
    "menu_hours": tuple(BUSINESS_HOURS.names),
    "store_timezone": ("store_id",),
}
