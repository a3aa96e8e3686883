"""Build rolling reports for many consecutive hours in a single pass over the polls.

Consecutive reports overlap almost entirely, so polls are aggregated once per store and time bucket
(``tick``). A bucket is either an exact hour or the open interval between two hours. The counts for
each report period are then the difference between the running totals at its two boundaries.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import clock
from storepulse.functions.common import sum_where
from storepulse.functions.periods import (
    Period,
    ReportPeriods,
    previous_week_bounds,
    report_hour,
    report_id_column,
    trailing_bounds,
)
from storepulse.operators.calendars import match_raw_polls, build_store_calendars
from storepulse.operators.matching import MatchMode
from storepulse.operators.uptime import (
    COUNTS,
    PERIOD_NAMES,
    report_from_totals,
    status_counts,
)


def get_covering_period(first: str | datetime, last: str | datetime) -> Period:
    """Return the period covering all rolling reports for the hours ``first`` to ``last``.

    A report's week starts at the report's hour of day, so a later report can go back to midnight.
    """
    first_monday = ReportPeriods.rolling(first).week.first
    return Period("span", first_monday.replace(hour=0), report_hour(last))


def build_hourly_reports(
    polls: DataFrame,
    hours: DataFrame,
    zones: DataFrame,
    first: str | datetime,
    last: str | datetime,
    mode: MatchMode = MatchMode.INTENDED,
) -> DataFrame:
    """Build a rolling report, with a ``report_id``, for each hour from ``first`` to ``last``."""
    reports = Period("reports", report_hour(first), report_hour(last))
    totals = match_raw_polls(
        polls.filter(get_covering_period(first, last).contains()),
        build_store_calendars(hours, zones, mode),
        per_store=partial(_totals_by_report, reports=reports),
    )
    with_report_id = totals.withColumn("report_id", report_id_column("as_of"))
    return report_from_totals(with_report_id, ["report_id", "store_id"])


def _totals_by_report(matched: DataFrame, reports: Period) -> DataFrame:
    """Compute each period's matches, uptime and downtime per store and report hour ``as_of``."""
    buckets = status_counts(
        matched, ["store_id", _time_bucket("timestamp_utc").alias("tick")]
    )
    window = Window.partitionBy("store_id").orderBy("tick")
    signed = {
        count: F.col("sign") * F.zeroifnull(F.sum(count).over(window))
        for count in COUNTS
    }
    period_totals = (
        sum_where(F.col("period") == period, count).alias(f"{count}_last_{period}")
        for period in PERIOD_NAMES
        for count in COUNTS
    )
    return (
        _with_boundary_rows(buckets, reports)
        .withColumns(signed)
        .filter("as_of IS NOT NULL")
        .groupBy("store_id", "as_of")
        .agg(*period_totals)
    )


def _time_bucket(ts: Column | str) -> Column:
    """Return ``2h`` at exactly hour ``h``, which two periods share, and ``2h + 1`` within it."""
    return clock.time_bucket(ts, clock.HOUR) * 2 + (~clock.is_on_the_hour(ts)).cast(
        "long"
    )


def _with_boundary_rows(buckets: DataFrame, reports: Period) -> DataFrame:
    """Add a row with null counts for each period boundary of each report a store can appear in.

    A store needs a match in a report's last hour. Each bucket therefore generates rows for the
    reports whose last hour contains it, unless the store's previous bucket already covers them.
    """
    bucket, hour = F.col("tick"), F.col("hour")
    prev_bucket = F.lag(bucket).over(Window.partitionBy("store_id").orderBy(bucket))
    last_covered_hour = F.greatest(F.floor(prev_bucket / 2) + 1, F.ceil(bucket / 2) - 1)
    null_and_report_hours = F.array(
        F.lit(None), F.floor(bucket / 2), F.floor(bucket / 2) + 1
    )
    source_row_counts = {count: F.when(hour.isNull(), F.col(count)) for count in COUNTS}
    return (
        buckets.withColumn("asked_until", last_covered_hour)
        .withColumn("hour", F.explode(null_and_report_hours))
        .withColumn("as_of", F.timestamp_seconds(hour * clock.HOUR))
        .filter(
            hour.isNull() | ((hour > F.col("asked_until")) & reports.contains("as_of"))
        )
        .select(
            "*", F.inline_outer(F.when(hour.isNotNull(), _period_boundaries("as_of")))
        )
        .withColumns({"tick": F.coalesce("edge", bucket), **source_row_counts})
    )


def _period_boundaries(as_of: str) -> Column:
    """Return each period's preceding and last buckets, with the signs for their running totals."""
    bounds = {
        "week": previous_week_bounds(as_of),
        "day": trailing_bounds(as_of, 24),
        "hour": trailing_bounds(as_of, 1),
    }
    return F.array(
        *(
            F.struct(
                F.lit(period).alias("period"),
                F.lit(sign).alias("sign"),
                bucket.alias("edge"),
            )
            for period, (first, last) in bounds.items()
            for sign, bucket in ((-1, _time_bucket(first) - 1), (1, _time_bucket(last)))
        )
    )
