"""Data quality audits for the report: misconfiguration, dropped polls, missing stores, late data."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.functions.periods import ReportPeriods
from storepulse.operators import audits
from storepulse.queries.defaults import PERIODS
from storepulse.sources.tables import read_store_tables, read_table, read_tables


def store_setup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, duplicate or malformed time zones and shifts per store."""
    return audits.audit_store_setup(*read_store_tables(spark, data_dir))


def poll_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per date, the stored polls the report can use and those dropped, by reason."""
    return audits.poll_drop_reasons(*read_store_tables(spark, data_dir))


def stores_missing_from_report(
    spark: SparkSession, data_dir: str, periods: ReportPeriods = PERIODS
) -> DataFrame:
    """Return known stores missing from the report, with the reason each has no match in a period."""
    return audits.find_stores_missing_from_report(
        *read_store_tables(spark, data_dir), periods
    )


def report_mode_comparison(
    spark: SparkSession, data_dir: str, periods: ReportPeriods = PERIODS
) -> DataFrame:
    """Compare each store's weekly metrics with their legacy equivalents."""
    return audits.compare_report_modes(
        *read_store_tables(spark, data_dir), periods.week
    )


def late_poll_restatement(
    spark: SparkSession, data_dir: str, periods: ReportPeriods = PERIODS
) -> DataFrame:
    """Return the stores whose weekly metrics change once late-arriving feed polls are loaded."""
    feed = read_table(spark, data_dir, "status_feed")
    return audits.find_late_poll_restatements(
        *read_store_tables(spark, data_dir), feed, periods.week
    )


def conflicting_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting polls per store and timestamp. The loader keeps one; the report counts all."""
    return audits.find_conflicting_polls(
        *read_tables(spark, data_dir, "store_status", "status_feed")
    )


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than three hours in which a store was not polled."""
    return audits.find_poll_gaps(read_table(spark, data_dir, "store_status"))
