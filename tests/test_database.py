"""Tests for JDBC reads and writes against a database embedded in the test JVM."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from storepulse import schemas
from storepulse.operators.uptime import uptime_report
from storepulse.plans.loader import load_database
from storepulse.queries.defaults import PERIODS
from storepulse.queries.loading import DATABASE_POLLS
from storepulse.sources import jdbc
from tests.building import assert_rows, at, get_physical_plan, table


@pytest.fixture
def database(spark):
    return jdbc.open_database(spark)


def test_poll_columns_bind_by_position_and_filters_are_pushed_down(spark, database):
    polls = [
        (2**63 - 1, "active ", at("2023-01-25 07:00")),
        (None, None, at("2023-01-25 07:00", microseconds=1)),
        (1, "é" * 40_000, None),
    ]
    jdbc.create_table(spark, database, "polls", DATABASE_POLLS)
    batch_df = table(spark, schemas.POLLS, polls)
    for _ in range(2):
        jdbc.insert_if_absent(batch_df, database, "polls", schemas.POLL_KEY)
    assert_rows(jdbc.scan_table(spark, database, "polls", schemas.POLLS.names), polls)

    hour_df = jdbc.scan_period(spark, database, "polls", [PERIODS.hour])
    assert_rows(hour_df, polls[:1])
    assert "*GreaterThanOrEqual(polled_at" in get_physical_plan(hour_df)
    assert f"numPartitions={database.readers}" in get_physical_plan(hour_df)


def test_missing_table_and_type_mismatch_raise_errors(spark, database):
    with pytest.raises(Exception, match="(?i)missing"):
        jdbc.scan_table(spark, database, "missing", ["store_id"])
    jdbc.create_table(spark, database, "zones", schemas.ZONES)
    with pytest.raises(Exception, match="BIGINT"):
        jdbc.append_table(
            table(spark, "a STRING, b STRING", [("one", "UTC")]), database, "zones"
        )


def test_duplicate_commit_is_detected_and_leaves_target_unchanged(
    spark, database, monkeypatch
):
    zones_df = table(spark, schemas.ZONES, [(1, "UTC"), (2, None)])
    jdbc.create_table(spark, database, "zones", schemas.ZONES)
    original_write = DataFrameWriter.jdbc

    def write_twice(*args):
        original_write(*args)
        original_write(*args)

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "jdbc", write_twice)
        with pytest.raises(jdbc.RowCountMismatchError, match="2 rows .* grew by 4"):
            jdbc.insert_if_absent(zones_df, database, "zones", ["store_id"])
    assert_rows(jdbc.scan_table(spark, database, "zones", zones_df.columns), [])

    jdbc.insert_if_absent(zones_df, database, "zones", ["store_id"])
    assert_rows(
        jdbc.scan_table(spark, database, "zones", zones_df.columns),
        [(1, "UTC"), (2, None)],
    )
    user_tables_df = spark.read.jdbc(database.url, "SYS.SYSTABLES").filter(
        "TABLETYPE = 'T'"
    )
    assert_rows(user_tables_df.select("TABLENAME"), [("ZONES",)])


def test_append_is_parallel_and_atomic(spark, database):
    jdbc.create_table(spark, database, "zones", schemas.ZONES)
    # One id is corrupted on purpose.
    batch_df = spark.range(100, numPartitions=1).selectExpr(
        "if(id = 99, 'x', string(id)) a", "'UTC' b"
    )
    with pytest.raises(Exception, match="BIGINT"):
        jdbc.append_table(batch_df, database, "zones")
    assert_rows(jdbc.scan_table(spark, database, "zones", batch_df.columns), [])

    with patch.object(jdbc, "_write", wraps=jdbc._write) as write_spy:
        jdbc.append_table(batch_df.filter("a <> 'x'"), database, "zones")
    assert min(write_spy.call_args.args[0].rdd.getNumPartitions(), database.writers) > 1
    assert jdbc.scan_table(spark, database, "zones", batch_df.columns).count() == 99


def test_insert_if_absent_skips_concurrently_inserted_keys(
    spark, database, monkeypatch
):
    jdbc.create_table(spark, database, "zones", schemas.ZONES)
    original_write = jdbc._write

    def write_with_concurrent_insert(*args):
        original_write(*args)
        values_sql = "(1, 'UTC'), (NULL, 'UTC'), (NULL, NULL)"
        jdbc._execute(spark, database, f"INSERT INTO zones VALUES {values_sql}")

    monkeypatch.setattr(jdbc, "_write", write_with_concurrent_insert)
    batch = [
        (1, "UTC"),
        (1, "UTC "),
        (1, None),
        (None, "UTC"),
        (None, None),
        (2, "UTC"),
    ]
    zones_df = table(spark, schemas.ZONES, batch)
    jdbc.insert_if_absent(zones_df, database, "zones", zones_df.columns)
    assert_rows(jdbc.scan_table(spark, database, "zones", schemas.ZONES.names), batch)
