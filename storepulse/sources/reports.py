"""Store finished reports by hourly report ID and export them as CSV."""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.periods import report_id
from storepulse.operators.uptime import REPORT_HEADERS, REPORT
from storepulse.schemas import STRING, build_schema
from storepulse.session import written
from storepulse.sources import csv_files, folders
from storepulse.sources.versioned import VersionedTable, partition_by_column

REPORT_WITH_ID = build_schema(build_schema(report_id=STRING), REPORT)
CSV_HEADERS = [REPORT_HEADERS.get(name, name) for name in REPORT.names]


class ReportNotFound(LookupError):
    """Raised when the requested report has not been published."""


class ReportRepository:
    """Published reports, each in a ``report_id=<yyyyMMdd-HH0000>`` partition under ``root``.

    An empty report still counts as published. Republishing an hour overwrites only that hour's
    partition.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = VersionedTable(
            spark, root, REPORT_WITH_ID, split=partition_by_column("report_id")
        )

    def publish(self, reports: DataFrame, report_ids: Collection[str]) -> None:
        """Atomically publish the reports identified by ``report_ids``."""
        self.table.append(reports, replacing=report_ids)

    def missing(self, report_ids: list[str]) -> list[str]:
        """Return the ``report_ids`` that have not been published."""
        published_ids = set(self.table.parts())
        return [
            requested_id
            for requested_id in report_ids
            if requested_id not in published_ids
        ]

    def fetch(self, requested_id: str | None = None) -> DataFrame:
        """Return the report with ``requested_id``, defaulting to the highest report ID."""
        published_ids = self.table.parts()
        if not published_ids:
            raise ReportNotFound(
                f"No report has been published at {self.table.path} yet"
            )
        if requested_id and requested_id not in published_ids:
            raise ReportNotFound(
                f"There is no report {requested_id} at {self.table.path}"
            )
        return self.table.read([requested_id or published_ids[-1]])

    def fetch_all(self) -> DataFrame:
        """Return the latest published version of every report."""
        return self.table.read()


def publish_report(report: DataFrame, root: str, as_of: str | datetime) -> str:
    """Publish ``report`` under the report ID for the hour of ``as_of`` and return that ID."""
    hourly_id = report_id(as_of)
    report_with_id_df = report.withColumn("report_id", F.lit(hourly_id))
    ReportRepository(report.sparkSession, root).publish(report_with_id_df, [hourly_id])
    return hourly_id


def read_latest_report(spark: SparkSession, root: str) -> DataFrame:
    """Read the published report for the latest hour, regardless of publication order."""
    return ReportRepository(spark, root).fetch()


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write a report to the new directory ``path`` as CSV part files sorted by store.

    Only the first part has the header, so concatenating the parts in name order gives one CSV file.
    """
    header_cols = (
        F.lit(header).alias(name) for name, header in zip(REPORT.names, CSV_HEADERS)
    )
    single_row_df = report.sparkSession.range(1, numPartitions=1)
    header_df = single_row_df.select(F.lit(None).alias("place"), *header_cols)
    string_cols = (F.col(name).cast("string") for name in REPORT.names)
    stores_df = report.select(F.struct("store_id").alias("place"), *string_cols)
    header_df.union(stores_df).orderBy(F.asc_nulls_first("place")).drop(
        "place"
    ).write.csv(path)


def publish_report_csv(report: DataFrame, root: str) -> str:
    """Publish the next version under ``root`` with :func:`write_report_csv` and return its path."""
    return folders.publish_version(
        report.sparkSession, root, partial(write_report_csv, report)
    )


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported CSV report into a DataFrame with the report schema."""
    lines_df = csv_files.read_text(spark.read, path)
    return csv_files.parse_csv_lines(
        lines_df.filter(F.col("line") != ",".join(CSV_HEADERS)), REPORT
    )


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported CSV report as ``line_no`` and ``line``: one header, then the store rows."""
    lines_df = csv_files.read_text(spark.read, path).withColumn("report", F.lit(path))
    indexed_df = written(csv_files.with_ordinals(lines_df), "report-lines")
    blocks_df = csv_files.compute_block_offsets(
        indexed_df, ["report"], parts_have_headers=False
    )
    # The header counts as a record here and records are numbered from 2, so subtract 1.
    return csv_files.add_line_numbers(indexed_df, blocks_df).selectExpr(
        "line_no - 1 AS line_no", "line"
    )
