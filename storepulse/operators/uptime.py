"""Build the uptime report by counting matches per store over a week, a day and an hour.

Each match represents one hour. Uptime counts active matches and downtime counts inactive ones.
A match with any other status counts towards neither, but still keeps its store in the report.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.common import sum_where
from storepulse.functions.periods import (
    Period,
    ReportPeriods,
    hours_to_minutes,
    in_any_period,
)
from storepulse.operators.calendars import match_polls
from storepulse.operators.matching import MatchMode
from storepulse.schemas import BIGINT, build_schema

PERIOD_NAMES = ReportPeriods._fields
COUNTS = ("matches", "uptime", "downtime")

# Maps each report metric to its header in the exported CSV file.
REPORT_HEADERS = {
    "uptime_last_week": "uptime_last_week(in hours)",
    "downtime_last_week": "downtime_last_week(in hours)",
    "uptime_last_day": "uptime_last_day(in hours)",
    "downtime_last_day": "downtime_last_day(in hours)",
    "uptime_last_hour": "uptime_last_hour(in minutes)",
    "downtime_last_hour": "downtime_last_hour(in minutes)",
}
REPORT = build_schema(store_id=BIGINT, **dict.fromkeys(REPORT_HEADERS, BIGINT))
TOTALS = build_schema(
    store_id=BIGINT,
    **{f"{count}_last_{period}": BIGINT for period in PERIOD_NAMES for count in COUNTS},
)


def status_counts(
    matched: DataFrame, keys: Sequence[Column | str] = ("store_id",)
) -> DataFrame:
    """Aggregate matched polls by ``keys`` into ``matches``, ``uptime`` and ``downtime``."""
    sums = (F.sum(weight).alias(count) for count, weight in _count_increments().items())
    return matched.groupBy(*keys).agg(*sums)


def compute_period_totals(matched: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Compute each store's matches, uptime and downtime per period, in wide format and one pass."""
    weights = _count_increments()
    period_filters = {period.name: period.contains() for period in periods}
    sums = (
        sum_where(in_period, weight).alias(f"{count}_last_{period}")
        for period, in_period in period_filters.items()
        for count, weight in weights.items()
    )
    return matched.groupBy("store_id").agg(*sums)


def report_from_totals(
    totals: DataFrame, keys: Sequence[str] = ("store_id",)
) -> DataFrame:
    """Keep stores with a match in every period and convert the last-hour metrics to minutes."""
    min_matches = F.least(*(f"matches_last_{period}" for period in PERIOD_NAMES))
    in_minutes = {
        name: hours_to_minutes(F.col(name))
        for name in ("uptime_last_hour", "downtime_last_hour")
    }
    return (
        totals.filter(min_matches > 0)
        .withColumns(in_minutes)
        .select(*keys, *REPORT_HEADERS)
    )


def uptime_report(
    polls: DataFrame,
    hours: DataFrame,
    zones: DataFrame,
    periods: ReportPeriods,
    mode: MatchMode = MatchMode.INTENDED,
) -> DataFrame:
    """Compute each store's uptime and downtime within local business hours for the three periods.

    The polls are scanned once, with the period filters pushed down to the source.
    """
    matched = match_polls(polls.filter(in_any_period(periods)), hours, zones, mode)
    return report_from_totals(compute_period_totals(matched, periods))


def period_uptime(
    polls: DataFrame,
    hours: DataFrame,
    zones: DataFrame,
    periods: Sequence[Period],
    mode: MatchMode = MatchMode.INTENDED,
) -> DataFrame:
    """Return one row per store and period with a match, even if its other periods have none."""

    def build_metrics_struct(period: Period) -> Column:
        matches, uptime, downtime = (
            F.col(f"{count}_last_{period.name}") for count in COUNTS
        )
        if period.unit == "minutes":
            uptime = hours_to_minutes(uptime)
            downtime = hours_to_minutes(downtime)
        return F.struct(
            F.lit(period.name).alias("period"),
            F.lit(period.unit).alias("unit"),
            matches.alias("matches"),
            uptime.alias("uptime"),
            downtime.alias("downtime"),
        )

    matched = match_polls(polls.filter(in_any_period(periods)), hours, zones, mode)
    return (
        compute_period_totals(matched, periods)
        .select("store_id", F.inline(F.array(*map(build_metrics_struct, periods))))
        .filter(F.col("matches") > 0)
    )


def label_period(metrics: DataFrame, period: Period) -> DataFrame:
    """Select one period from :func:`period_uptime` and alias its metrics to the report headers."""
    metric_columns = (
        F.col(metric).alias(REPORT_HEADERS[f"{metric}_last_{period.name}"])
        for metric in ("uptime", "downtime")
    )
    return metrics.filter(F.col("period") == period.name).select(
        "store_id", *metric_columns
    )


def join_periods(week: DataFrame, day: DataFrame, hour: DataFrame) -> DataFrame:
    """Join separately computed periods into a report, keeping only stores present in all three."""
    return week.join(day, "store_id").join(hour, "store_id")


def sort_report(report: DataFrame) -> DataFrame:
    """Sort the report by ascending store id."""
    return report.orderBy("store_id")


def _count_increments() -> dict[str, Column]:
    """Return expressions for one matched poll's contribution to each count."""
    matches = F.col("matches")
    return {
        "matches": matches,
        "uptime": matches * F.col("status_active"),
        "downtime": matches * F.col("status_inactive"),
    }
