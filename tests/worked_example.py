"""Test data for seven synthetic stores, with manually calculated expected reports.

The periods are the week 2023-01-15 to 01-25, Sunday 01-22, and 06:00 to 07:00 on Wednesday 01-25.
"""

from pyspark.sql import SparkSession

from storepulse import schemas
from storepulse.sources.tables import StoreTables
from tests.building import at, table

POLLS = [
    (1, "active", at("2023-01-22 06:10")),  # Sunday 00:10 local, in the opening hour
    (1, "active", at("2023-01-22 06:10")),  # Exact duplicate
    (1, "inactive", at("2023-01-22 18:00")),  # Mid-shift
    (1, "active", at("2023-01-25 06:00")),  # Inclusive start of the hourly period
    (1, "inactive", at("2023-01-25 06:30")),
    (1, "active", at("2023-01-25 07:00")),  # Inclusive end of the hourly period
    (1, "active", at("2023-01-26 00:00")),  # First timestamp after the weekly period
    (
        2,
        "active",
        at("2023-01-22 14:45"),
    ),  # 09:45 local floors to 09:00, before the 09:30 opening
    (
        2,
        "inactive",
        at("2023-01-22 22:40"),
    ),  # 17:40 local floors to the 17:00 closing time
    (2, "active", at("2023-01-25 06:20")),  # Matches two overlapping shifts
    (3, "active", at("2023-01-22 06:05")),  # No time zone row
    (3, "inactive", at("2023-01-25 06:05")),
    (4, "inactive", at("2023-01-22 06:15")),  # Null time zone
    (4, "active", at("2023-01-25 06:15")),
    (5, "active", at("2023-01-22 02:30")),  # Sunday in UTC, Saturday in local time
    (5, "active", at("2023-01-25 06:45")),  # During an overnight shift
    (6, "active", at("2023-01-25 06:10")),  # Store has no shifts
    (7, "active", at("2023-01-22 06:20")),
    (
        7,
        "unknown",
        at("2023-01-25 06:20"),
    ),  # Neither up nor down, but keeps the store in the report
]
SHIFTS = [
    *(
        (store_id, day, "00:00:00", "23:59:59")
        for store_id in (1, 1, 3, 7)
        for day in (6, 2)
    ),
    (2, 6, "09:30:00", "17:00:00"),
    (2, 2, "00:00:00", "02:00:00"),
    (2, 2, "01:00:00", "03:00:00"),
    (4, 6, "06:00:00", "12:00:00"),
    (4, 2, "06:00:00", "12:00:00"),
    (5, 1, "22:00:00", "02:00:00"),
    (5, 5, "18:00:00", "23:00:00"),
]
ZONES = [
    *((store_id, "America/Chicago") for store_id in (1, 1, 6, 7)),
    (2, "America/New_York"),
    (4, None),
    (5, "America/Los_Angeles"),
]

INTENDED = [
    (1, 3, 2, 1, 1, 120, 60),
    (2, 2, 1, 0, 1, 120, 0),
    (3, 1, 1, 1, 0, 0, 60),
    (7, 1, 0, 1, 0, 0, 0),
]
AS_WRITTEN = [
    (1, 2, 1, 1, 0, 60, 60),
    (4, 1, 1, 0, 1, 60, 0),
    (5, 2, 0, 1, 0, 60, 0),
    (7, 1, 0, 1, 0, 0, 0),
]


def make_store_tables(spark: SparkSession) -> StoreTables:
    return StoreTables(
        table(spark, schemas.POLLS, POLLS),
        table(spark, schemas.BUSINESS_HOURS, SHIFTS),
        table(spark, schemas.ZONES, ZONES),
    )


def make_csv_texts() -> dict[str, str]:
    """Return the CSV content of the three tables, keyed by table name."""

    def to_csv(rows: list[tuple]) -> str:
        lines = (
            ",".join("NA" if value is None else str(value) for value in row)
            for row in rows
        )
        return "\n".join(["header", *lines, ""])

    polls = [
        (store_id, status, f"{timestamp:%F %T} UTC")
        for store_id, status, timestamp in POLLS
    ]
    return dict(
        zip(schemas.LOAD_KEYS, map(to_csv, (polls, SHIFTS, ZONES)), strict=True)
    )
