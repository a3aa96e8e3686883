"""Load files, publish reports, manage student records, and run streams and built-in queries."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from storepulse import queries, schemas
from storepulse.functions.clock import instant
from storepulse.functions.periods import Period, ReportPeriods
from storepulse.operators.matching import MatchMode
from storepulse.operators.report_series import get_covering_period
from storepulse.plans import loader, reporting, students
from storepulse.plans.poll_table import compact_poll_table
from storepulse.plans.student_service import StudentService
from storepulse.session import build_session, scratch_scope
from storepulse.sources.csv_files import read_text
from storepulse.sources.jdbc import open_database
from storepulse.sources.reports import (
    ReportNotFound,
    ReportRepository,
    write_report_csv,
)
from storepulse.sources.tables import StoreTables, read_store_tables
from storepulse.sources.versioned import TARGET_FILE_BYTES
from storepulse.streaming.counts import HourlyStoreCounts
from storepulse.streaming.job import read_parquet_stream
from storepulse.streaming.loading import FileLoader, PollLoader
from storepulse.streaming.monitoring import CurrentStatus, OutageAlerts, PollingSessions

type AddCommand = Callable[..., ArgumentParser]

PREVIEW_ROWS = 20

# CLI options that specify the location of the store tables.
LOCATION_OPTIONS = {
    "data": "a folder with one <table>.parquet per input table",
    "warehouse": "the folder of loaded tables",
    "jdbc": "the JDBC address of a database with the three store tables",
}

# Built-in query parameters exposed as CLI options.
QUERY_PARAMETERS = {
    "output": "the folder for the tables that the query writes",
    "as_of": "the moment that the query is about, in UTC",
    "url": "the JDBC address of the database that the query uses",
    "table": "the name of the database table that the query creates",
    "table_prefix": "what the names of the database tables that the query creates start with",
}

STREAMING_JOBS = {
    "load-polls": PollLoader,
    "hourly-counts": HourlyStoreCounts,
    "current-status": CurrentStatus,
    "outage-alerts": OutageAlerts,
    "polling-sessions": PollingSessions,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in queries.catalog().items():
            print(f"{name:30}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("storepulse").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    try:
        with scratch_scope():
            options.run(
                spark or build_session(f"storepulse {options.command}"), options
            )
    except (ReportNotFound, ValueError) as error:
        print(f"storepulse: {error}", file=sys.stderr)
        return 1
    return 0


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query on a directory of input tables."""
    query = queries.catalog()[options.name]
    kwargs = {
        name: value for name in QUERY_PARAMETERS if (value := getattr(options, name))
    }
    if unknown := kwargs.keys() - inspect.signature(query).parameters:
        raise ValueError(f"{options.name} takes no {' and no '.join(sorted(unknown))}")
    _save_or_preview(query(spark, options.data, **kwargs), options.save)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load one CSV file per given table, skipping duplicate keys. Fail if a file is rejected."""
    paths = {
        name: getattr(options, name)
        for name in schemas.LOAD_KEYS
        if getattr(options, name)
    }
    if options.jdbc:
        loader.load_database(spark, paths, open_database(spark, options.jdbc))
        return
    outcomes_df = loader.load_tables(spark, paths, options.warehouse)
    _preview(outcomes_df)
    if not outcomes_df.filter("outcome = 'rejected'").isEmpty():
        raise ValueError(
            f"A file was rejected; see the lines in {options.warehouse}/quarantine"
        )


def _load_inbox(spark: SparkSession, options: Namespace) -> None:
    """Load new inbox files once and show the latest ledger entries."""
    ledger_df = loader.load_inbox(spark, options.inbox, options.warehouse)
    _preview(ledger_df.orderBy("file_id", ascending=False))


def _watch_inbox(spark: SparkSession, options: Namespace) -> None:
    """Watch an inbox and load new files as they arrive."""
    stream_df = read_text(spark.readStream, options.inbox)
    FileLoader(spark, options.warehouse).start(
        stream_df, interval=options.every
    ).awaitTermination()


def _compact_tables(spark: SparkSession, options: Namespace) -> None:
    """Compact small files from previous loads and print the directories that can be expired."""
    if options.warehouse:
        obsolete_dirs = loader.Warehouse(spark, options.warehouse).compact(
            options.file_bytes
        )
    else:
        obsolete_dirs = compact_poll_table(
            spark, options.poll_table, options.file_bytes
        )
    print(*obsolete_dirs, sep="\n")


def _run_streaming_job(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a table from the poll feed."""
    job = STREAMING_JOBS[options.job](spark, options.output)
    feed_df = read_parquet_stream(spark, options.feed, schemas.STATUS_FEED)
    job.start(feed_df, interval=options.every).awaitTermination()
    _preview(job.read())


def _write_report(spark: SparkSession, options: Namespace) -> None:
    """Write the uptime report for the given week, day and hour."""
    periods = ReportPeriods.fixed(options.week, options.day, options.hour)
    tables = _load_store_tables(spark, options, periods)
    _output_report(
        reporting.run_report(tables, periods, options.output, options.mode), options.csv
    )


def _publish_report(spark: SparkSession, options: Namespace) -> None:
    """Publish the rolling uptime report and print its report id."""
    tables = _load_store_tables(spark, options, ReportPeriods.rolling(options.as_of))
    print(
        reporting.trigger_report(tables, options.as_of, options.reports, options.mode)
    )


def _backfill_reports(spark: SparkSession, options: Namespace) -> None:
    """Backfill missing hourly reports in a time range and print their ids."""
    tables = _load_store_tables(
        spark, options, [get_covering_period(options.first, options.last)]
    )
    report_ids = reporting.backfill_reports(
        tables, options.first, options.last, options.reports, options.mode
    )
    print(*report_ids, sep="\n")


def _fetch_report(spark: SparkSession, options: Namespace) -> None:
    """Show a published report or export it as CSV."""
    _output_report(
        ReportRepository(spark, options.reports).fetch(options.report_id), options.csv
    )


def _seed_students(spark: SparkSession, options: Namespace) -> None:
    """Seed the student table from existing records if the table does not exist."""
    records_df = spark.read.schema(schemas.STUDENTS).parquet(options.records)
    StudentService(spark, options.students).seed(records_df)


def _apply_requests(spark: SparkSession, options: Namespace) -> None:
    """Apply a request log to the student table idempotently and output a response per request."""
    requests_df = spark.read.schema(schemas.STUDENT_REQUESTS).parquet(options.requests)
    responses_df = StudentService(spark, options.students).apply(
        requests_df, options.batch_id
    )
    _save_or_preview(responses_df.orderBy("seq"), options.save)


def _list_students(spark: SparkSession, options: Namespace) -> None:
    """List the first 1,000 records of the student table."""
    _save_or_preview(
        StudentService(spark, options.students).list_records(), options.save
    )


def _get_student(spark: SparkSession, options: Namespace) -> None:
    """Show the student record with the given id. Fail if it does not exist."""
    student_df = StudentService(spark, options.students).look_up(options.id)
    if student_df.isEmpty():
        raise ValueError(f"There is no student {options.id}")
    _preview(student_df)


def _list_invalid_requests(spark: SparkSession, options: Namespace) -> None:
    """List invalid requests from all logs with their validation errors."""
    _save_or_preview(
        StudentService(spark, options.students).invalid.read(), options.save
    )


def _export_students(spark: SparkSession, options: Namespace) -> None:
    """Export the full student table as paginated JSON."""
    records_df = StudentService(spark, options.students).read()
    students.export_pages(records_df.select(*schemas.STUDENTS.names), options.json)


def _load_store_tables(
    spark: SparkSession, options: Namespace, periods: Sequence[Period]
) -> StoreTables:
    if options.jdbc:
        return reporting.read_database(
            spark, open_database(spark, options.jdbc), periods
        )
    if options.warehouse:
        return loader.Warehouse(spark, options.warehouse).read()
    return read_store_tables(spark, options.data)


def _output_report(report_df: DataFrame, csv_dir: str | None) -> None:
    if csv_dir:
        write_report_csv(report_df, csv_dir)
    else:
        _preview(report_df.orderBy("store_id"))


def _save_or_preview(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        _preview(df)


def _preview(df: DataFrame) -> None:
    df.show(PREVIEW_ROWS, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="storepulse", description=__doc__)
    parser.add_argument("--quiet", action="store_true", help="do not log progress")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *locations: str) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        if locations:
            group = command.add_mutually_exclusive_group(required=True)
            for location in locations:
                group.add_argument(f"--{location}", help=LOCATION_OPTIONS[location])
        return command

    _add_loading_commands(add_command)
    _add_report_commands(add_command)
    _add_student_commands(add_command)
    _add_query_command(add_command)
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _add_loading_commands(add_command: AddCommand) -> None:
    load = add_command("load", _load, "warehouse", "jdbc")
    for flag, table in zip(StoreTables._fields, schemas.LOAD_KEYS, strict=True):
        load.add_argument(
            f"--{flag}", dest=table, metavar="CSV", help=f"the file for {table}"
        )

    load_inbox = add_command("load-inbox", _load_inbox, "warehouse")
    watch = add_command("watch", _watch_inbox, "warehouse")
    for command in (load_inbox, watch):
        command.add_argument(
            "--inbox", required=True, help="holds target_table=<t>/file_id=<n>/"
        )

    compact = add_command("compact", _compact_tables)
    group = compact.add_mutually_exclusive_group(required=True)
    group.add_argument("--warehouse", help=LOCATION_OPTIONS["warehouse"])
    group.add_argument("--poll-table", help="the folder of a table that takes the feed")
    compact.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="target size"
    )

    follow = add_command("follow", _run_streaming_job)
    follow.add_argument("job", choices=STREAMING_JOBS)
    follow.add_argument(
        "--feed", required=True, help="the folder in which Parquet files arrive"
    )
    follow.add_argument(
        "--output", required=True, help="the job's tables and checkpoint"
    )
    for command in (watch, follow):
        command.add_argument(
            "--every", help="such as '1 minute'; by default, catch up and stop"
        )


def _add_report_commands(add_command: AddCommand) -> None:
    report = add_command("report", _write_report, *LOCATION_OPTIONS)
    report.add_argument(
        "--week", nargs=2, metavar=("FIRST", "LAST"), required=True, help="dates"
    )
    report.add_argument("--day", required=True, help="a UTC date")
    report.add_argument(
        "--hour", type=instant, required=True, help="the start of the hour"
    )
    report.add_argument(
        "--output", required=True, help="for the report and the rows set aside"
    )

    trigger = add_command("trigger", _publish_report, *LOCATION_OPTIONS)
    trigger.add_argument(
        "--as-of", type=instant, default=datetime.now(UTC), help="default: now"
    )
    backfill = add_command("backfill", _backfill_reports, *LOCATION_OPTIONS)
    for bound in ("first", "last"):
        backfill.add_argument(
            f"--{bound}", type=instant, required=True, help=f"the {bound} hour"
        )
    for command in (report, trigger, backfill):
        command.add_argument(
            "--mode",
            type=MatchMode,
            choices=list(MatchMode),
            default=MatchMode.INTENDED,
        )

    fetch = add_command("fetch", _fetch_report)
    fetch.add_argument(
        "--report-id", help="such as 20230125-070000; default: the newest"
    )
    for command in (report, fetch):
        command.add_argument("--csv", help="a new folder for the report as CSV")
    for command in (trigger, backfill, fetch):
        command.add_argument(
            "--reports", required=True, help="the folder of published reports"
        )


def _add_student_commands(add_command: AddCommand) -> None:
    seed = add_command("seed-students", _seed_students)
    seed.add_argument(
        "--records", required=True, help="the existing records, as Parquet"
    )
    apply = add_command("apply-requests", _apply_requests)
    apply.add_argument(
        "--requests", required=True, help="the log of requests, as Parquet"
    )
    apply.add_argument("--batch-id", required=True, help="a name that no other log has")
    export = add_command("export-students", _export_students)
    export.add_argument(
        "--json", required=True, help="gets a numbered folder for each export"
    )
    get = add_command("get-student", _get_student)
    get.add_argument("id", help="the record's id, exactly as stored")
    list_students = add_command("list-students", _list_students)
    list_invalid = add_command("invalid-requests", _list_invalid_requests)
    for command in (apply, list_students, list_invalid):
        command.add_argument(
            "--save", help="a new folder for the whole result, as Parquet"
        )
    for command in (seed, apply, export, get, list_students, list_invalid):
        command.add_argument(
            "--students", required=True, help="the folder of the student table"
        )


def _add_query_command(add_command: AddCommand) -> None:
    query = add_command("query", _run_query, "data")
    query.add_argument(
        "name", choices=queries.catalog(), metavar="name", help="see 'list'"
    )
    query.add_argument("--save", help="a new folder for the whole result, as Parquet")
    for name, help_text in QUERY_PARAMETERS.items():
        query.add_argument(f"--{name.replace('_', '-')}", help=help_text)
