"""Queries that load polls, business hours and time zones, and extract polls by period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse import schemas
from storepulse.functions.clock import utc_date
from storepulse.functions.periods import ReportPeriods
from storepulse.operators import keyed
from storepulse.operators.csv_records import bad_lines
from storepulse.plans.loader import Warehouse, load_inbox
from storepulse.plans.poll_table import PollTable, load_and_compact
from storepulse.plans.reporting import load_and_publish
from storepulse.queries.defaults import PERIODS
from storepulse.schemas import BIGINT, STRING, TIMESTAMP, build_schema
from storepulse.session import run_concurrently, new_scratch_path
from storepulse.sources import csv_files, jdbc
from storepulse.sources.deliveries import unpack_deliveries
from storepulse.sources.poll_archive import PollArchive
from storepulse.sources.reports import read_report_csv
from storepulse.sources.tables import read_table, read_tables
from storepulse.sources.versioned import write_snapshot

DATABASE_POLLS = build_schema(store=BIGINT, reported_state=STRING, polled_at=TIMESTAMP)


def load_store_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each delivered CSV file atomically and return the outcome per file."""
    return _load_warehouse(spark, data_dir, output, *schemas.LOAD_KEYS).ledger.read()


def load_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the three store tables and return their row counts before and after the load."""
    warehouse = _load_warehouse(spark, data_dir, output, *schemas.LOAD_KEYS)
    return warehouse.summary().select(
        "target_table",
        (F.col("table_rows") - F.col("rows_added")).alias("rows_before"),
        F.col("table_rows").alias("rows_after"),
    )


def load_polls_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the poll CSV files and return only the newly inserted polls."""
    return (
        _load_and_read_table(spark, data_dir, output, "store_status")
        .filter("added")
        .drop("added")
    )


def load_hours_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the business-hours CSV files and return the table; ``added`` flags new shifts."""
    return _load_and_read_table(spark, data_dir, output, "menu_hours")


def load_zones_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the time zone CSV files and return the table. Existing rows are never overwritten."""
    return _load_and_read_table(spark, data_dir, output, "store_timezone")


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every CSV line that would fail a load, so the sender can correct it."""
    invalid_lines = bad_lines(read_table(spark, data_dir, "csv_lines"))
    return write_snapshot(
        invalid_lines, output or new_scratch_path(spark, "quarantine")
    )


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all parseable polls from the delivered files, including files the loader would reject."""
    inbox = _unpack_deliveries(spark, data_dir, "store_status")
    return csv_files.scan_csv(spark, inbox, schemas.POLLS, skip_bad_lines=True)


def csv_to_published_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: ReportPeriods = PERIODS,
) -> DataFrame:
    """Load the delivered files, publish a report from the loaded tables, and read its CSV back."""
    output = output or new_scratch_path(spark, "store-job")
    warehouse_path = f"{output}/tables"
    inbox = _prepare_load(spark, data_dir, warehouse_path, *schemas.LOAD_KEYS)
    return read_report_csv(
        spark, load_and_publish(spark, inbox, warehouse_path, periods, output)
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the poll table after an insert-only merge of the feed, without writing anything."""
    polls, feed = read_tables(spark, data_dir, "store_status", "status_feed")
    return keyed.insert_if_absent(polls, feed.drop("received_at"), schemas.POLL_KEY)


def merge_feed_polls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append feed rows with new keys to a copy of the poll table and return the merged table."""
    table = PollTable(spark, output or new_scratch_path(spark, "polls"))
    table.seed(read_table(spark, data_dir, "store_status"))
    table.merge(read_table(spark, data_dir, "status_feed"))
    return table.read().drop("received_at")


def compact_poll_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the feed in six-hour batches, compact, and return row, load and file counts per date."""
    table = PollTable(spark, output or new_scratch_path(spark, "polls"))
    table.seed(read_table(spark, data_dir, "store_status"))
    return load_and_compact(table, read_table(spark, data_dir, "status_feed"))


def extract_period_polls(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: ReportPeriods = PERIODS,
) -> DataFrame:
    """Archive deduplicated polls by date, then read each period using partition pruning."""
    archive = PollArchive(spark, output or new_scratch_path(spark, "poll-archive"))
    archive.write(read_table(spark, data_dir, "store_status"))
    return archive.scan_periods(periods)


def scan_period(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the feed by date and return its late-arriving polls for the report week."""
    archive = PollArchive(spark, output or new_scratch_path(spark, "feed-archive"))
    archive.write(read_table(spark, data_dir, "status_feed"))
    return archive.scan_period(PERIODS.week)


def load_polls_into_database(
    spark: SparkSession, data_dir: str, url: str | None = None, table: str = "polls"
) -> DataFrame:
    """Write the polls to a new database table, then insert feed rows with new keys.

    Returns summary statistics per date for reconciliation.
    """
    polls, feed = read_tables(spark, data_dir, "store_status", "status_feed")
    database = jdbc.open_database(spark, url)
    _copy_to_database(polls, database, table, DATABASE_POLLS)
    jdbc.create_index(spark, database, table, ["store", "polled_at"])
    jdbc.insert_if_absent(feed.drop("received_at"), database, table, schemas.POLL_KEY)
    db_polls = jdbc.scan_table(
        spark, database, table, schemas.POLLS.names, split_on="timestamp_utc"
    )
    return db_polls.groupBy(utc_date("timestamp_utc").alias("poll_date")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("status") == "active").alias("active_rows"),
        F.count_if(F.col("status").isNull()).alias("null_status_rows"),
        F.count_distinct("store_id").alias("stores"),
        F.max("timestamp_utc").alias("last_poll_at"),
    )


def append_table(
    spark: SparkSession, data_dir: str, url: str | None = None, table: str = "shifts"
) -> DataFrame:
    """Bulk-insert the business hours into a new database table and return its contents.

    The target table uses different column names, so columns are mapped by position.
    """
    database = jdbc.open_database(spark, url)
    schema = build_schema(
        store=BIGINT, weekday=schemas.INT, opens=STRING, closes=STRING
    )
    _copy_to_database(
        read_table(spark, data_dir, "menu_hours"), database, table, schema
    )
    return jdbc.scan_table(spark, database, table, schema.names)


def scan_table(
    spark: SparkSession, data_dir: str, url: str | None = None, table: str = "zones"
) -> DataFrame:
    """Write the time zones to a new database table and read them back.

    The target table uses different column names, so columns are mapped by position.
    """
    database = jdbc.open_database(spark, url)
    schema = build_schema(store=BIGINT, zone_name=STRING)
    _copy_to_database(
        read_table(spark, data_dir, "store_timezone"), database, table, schema
    )
    return jdbc.scan_table(spark, database, table, schemas.ZONES.names)


def _unpack_deliveries(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Unpack the archived deliveries for ``tables`` into a new inbox and return its path."""
    inbox = new_scratch_path(spark, "inbox")
    lines = read_table(spark, data_dir, "csv_lines")
    unpack_deliveries(lines.filter(F.col("target_table").isin(*tables)), inbox)
    return inbox


def _prepare_load(
    spark: SparkSession, data_dir: str, warehouse_path: str, *tables: str
) -> str:
    """Seed the warehouse with ``tables``, unpack their deliveries, and return the inbox path."""
    seed_tables = {name: read_table(spark, data_dir, name) for name in tables}
    _, inbox = run_concurrently(
        spark,
        lambda: Warehouse(spark, warehouse_path).seed(**seed_tables),
        lambda: _unpack_deliveries(spark, data_dir, *tables),
    )
    return inbox


def _load_warehouse(
    spark: SparkSession, data_dir: str, output: str | None, *tables: str
) -> Warehouse:
    warehouse_path = output or new_scratch_path(spark, "warehouse")
    load_inbox(
        spark, _prepare_load(spark, data_dir, warehouse_path, *tables), warehouse_path
    )
    return Warehouse(spark, warehouse_path)


def _load_and_read_table(
    spark: SparkSession, data_dir: str, output: str | None, table: str
) -> DataFrame:
    df = _load_warehouse(spark, data_dir, output, table).tables[table].read()
    return df.withColumn("added", F.col("file_id").isNotNull()).drop("file_id")


def _copy_to_database(
    df: DataFrame, database: jdbc.Database, table: str, schema: StructType
) -> None:
    """Create ``table`` in the database and write ``df`` to it. Fails if the table exists."""
    jdbc.create_table(df.sparkSession, database, table, schema)
    jdbc.append_table(df, database, table)
