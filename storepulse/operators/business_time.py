"""Uptime and outage metrics based on elapsed time during business hours.

The report counts each poll as one hour. These metrics instead use actual durations within the
intervals from :func:`storepulse.operators.business_hours.build_open_intervals_utc`.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.frames import union_by_name
from storepulse.functions.clock import HOUR, MICROS, MINUTE, add_seconds, micros_between
from storepulse.functions.common import sum_where
from storepulse.functions.periods import Period
from storepulse.operators.business_hours import build_open_intervals_utc
from storepulse.operators.intervals import overlap_join
from storepulse.operators.outages import find_outages_in_period
from storepulse.operators.polls import (
    apply_per_store_timeline,
    filter_time_range,
    filter_valid_polls,
)
from storepulse.session import keeps_only_its_result, written

MICROS_PER_MINUTE = MINUTE * MICROS

# Hours repeat weekly, so a store closes within this time of opening, even across clock changes.
MAX_OPEN_DURATION = timedelta(days=15)


def compute_time_weighted_uptime(
    polls: DataFrame,
    hours: DataFrame,
    zones: DataFrame,
    period: Period,
    max_fill_seconds: int = 2 * HOUR,
) -> DataFrame:
    """Compute each store's open minutes in ``period`` and how many of them it was up or down.

    A poll's status is forward-filled until the store's next poll, for at most ``max_fill_seconds``.
    """
    open_intervals = _materialize_open_intervals(hours, zones, period)
    polls_in_range = filter_time_range(
        polls, period.first - timedelta(seconds=max_fill_seconds), period.last
    )
    timeline = apply_per_store_timeline(
        polls_in_range, lambda df, order: order.with_next(df, next_poll="timestamp_utc")
    )
    status_intervals = timeline.select(
        "store_id",
        "is_active",
        F.col("timestamp_utc").alias("begins"),
        F.least("next_poll", add_seconds("timestamp_utc", max_fill_seconds)).alias(
            "ends"
        ),
    )

    # Union the open intervals with a null status so the same aggregation also sums open minutes.
    open_rows = open_intervals.withColumnsRenamed(
        {"opens_at": "begins", "closes_at": "ends"}
    )
    is_active = F.col("is_active")
    duration_micros = micros_between("begins", "ends")
    agg_exprs = (
        (sum_where(condition, duration_micros) / MICROS_PER_MINUTE).alias(
            f"{metric}_minutes"
        )
        for metric, condition in (
            ("open", is_active.isNull()),
            ("up", is_active),
            ("down", ~is_active),
        )
    )
    return (
        union_by_name(overlap_join(status_intervals, open_intervals), open_rows)
        .groupBy("store_id")
        .agg(*agg_exprs)
    )


def compute_outage_business_impact(
    polls: DataFrame, hours: DataFrame, zones: DataFrame, period: Period
) -> DataFrame:
    """Return outages that overlap business hours in ``period``, omitting purely off-hours ones.

    ``lost_minutes`` is the total overlap and ``openings_hit`` is the number of open intervals
    affected. An ongoing outage is assumed to extend beyond the period.
    """
    lost_minutes = F.sum(micros_between("begins", "ends")) / MICROS_PER_MINUTE
    return (
        overlap_join(
            _clip_outages_to_period(polls, period),
            _materialize_open_intervals(hours, zones, period),
        )
        .groupBy("store_id", "started_at", "ended_at")
        .agg(F.count("*").alias("openings_hit"), lost_minutes.alias("lost_minutes"))
    )


@keeps_only_its_result
def late_openings(
    polls: DataFrame, hours: DataFrame, zones: DataFrame, period: Period
) -> DataFrame:
    """Find scheduled openings in ``period`` at which the store was still offline.

    An opening is late if an outage is in progress at ``opens_at`` and the first poll from then on
    confirms it. ``up_at`` is the first active poll before closing, even if after the period ends,
    and ``minutes_late`` is the delay until then. Both are null if the store is down until closing.
    """
    # Look back one second to distinguish real openings from intervals clipped at the period start.
    extended_period = Period(
        period.name,
        period.first - timedelta(seconds=1),
        period.last + MAX_OPEN_DURATION,
    )
    openings = _materialize_open_intervals(hours, zones, extended_period).filter(
        period.contains("opens_at")
    )
    up_at = F.when(F.col("ended_at") < F.col("closes_at"), F.col("ended_at")).alias(
        "up_at"
    )
    offline_openings = written(
        overlap_join(_clip_outages_to_period(polls, period), openings)
        .filter("started_at <= opens_at")
        .select(
            "store_id",
            "opens_at",
            F.least("ended_at", "closes_at").alias("closes_at"),
            up_at,
        ),
        "offline-openings",
    )
    poll_time = F.col("timestamp_utc")
    poll_bounds = {
        "begins": poll_time,
        "ends": F.timestamp_micros(F.unix_micros(poll_time) + 1),
    }
    inactive_polls = (
        filter_valid_polls(polls.filter(extended_period.contains()))
        .filter("NOT is_active")
        .withColumns(poll_bounds)
    )
    confirmed = (
        overlap_join(inactive_polls, offline_openings)
        .select("store_id", "opens_at", "up_at")
        .distinct()
    )
    minutes_late = micros_between("opens_at", "up_at") / MICROS_PER_MINUTE
    return confirmed.withColumn("minutes_late", minutes_late)


def _clip_outages_to_period(polls: DataFrame, period: Period) -> DataFrame:
    """Materialize outages with their bounds clipped to ``period`` as ``begins`` and ``ends``."""
    start = F.lit(period.first)
    end = F.lit(period.end)
    clipped_bounds = {
        "begins": F.greatest("started_at", start),
        "ends": F.least("ended_at", end),
    }
    outages = (
        find_outages_in_period(polls, period)
        .withColumns(clipped_bounds)
        .filter("begins < ends")
    )
    return written(outages, "outages")


def _materialize_open_intervals(
    hours: DataFrame, zones: DataFrame, period: Period
) -> DataFrame:
    return written(
        build_open_intervals_utc(hours, zones, period.first, period.end),
        "open-intervals",
    )
