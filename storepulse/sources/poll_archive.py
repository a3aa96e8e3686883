"""Poll archive partitioned by UTC date, so that period scans benefit from partition pruning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.frames import union_by_name
from storepulse.functions.clock import utc_date
from storepulse.functions.periods import Period
from storepulse.operators.keyed import deduplicate_rows
from storepulse.schemas import DATE, POLLS, build_schema
from storepulse.sources.versioned import VersionedTable, partition_by_date


class PollArchive:
    """Deduplicated polls partitioned by ``poll_date``, including those with null timestamps."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = build_schema(POLLS, poll_date=DATE)
        self.table = VersionedTable(
            spark, path, schema, split=partition_by_date("timestamp_utc")
        )

    def write(self, polls_df: DataFrame) -> None:
        """Overwrite the archive with the deduplicated rows of ``polls_df``."""
        deduplicated_df = deduplicate_rows(polls_df, POLLS)
        self.table.replace(
            deduplicated_df.withColumn("poll_date", utc_date("timestamp_utc"))
        )

    def scan_period(self, period: Period) -> DataFrame:
        """Read the polls within ``period``, scanning only its date partitions."""
        partition_filter = F.col("poll_date").between(
            period.first.date(), period.last.date()
        )
        return (
            self.table.read()
            .filter(partition_filter & period.contains())
            .drop("poll_date")
        )

    def scan_periods(self, periods: Sequence[Period]) -> DataFrame:
        """Return one row per period and matching poll, with the period name in ``period``."""
        period_dfs = (
            self.scan_period(p).select(F.lit(p.name).alias("period"), "*")
            for p in periods
        )
        return union_by_name(*period_dfs)
