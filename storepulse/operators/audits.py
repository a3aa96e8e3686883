"""Data quality audits that explain which rows the report counts, drops or double-counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.frames import union_by_name
from storepulse.functions import clock
from storepulse.functions.common import sum_where
from storepulse.functions.localtime import DEFAULT_ZONE, is_iana_zone, local_hour_number
from storepulse.functions.periods import Period, in_any_period
from storepulse.operators.calendars import (
    CALENDAR_SIZE_FACTOR,
    count_matches,
    match_raw_polls,
    match_polls,
    shifts_at,
    build_store_calendars,
)
from storepulse.operators.keyed import find_new_rows, deduplicate_rows
from storepulse.operators.matching import MatchMode
from storepulse.operators.polls import ACTIVE, INACTIVE, TIMESTAMP_COLUMNS, has_poll_key
from storepulse.operators.shifts import deduplicate_shifts
from storepulse.operators.skew import apply_per_key, apply_per_key_with_lookup
from storepulse.operators.uptime import compute_period_totals, status_counts


def audit_store_setup(
    polls: DataFrame, hours: DataFrame, zones: DataFrame
) -> DataFrame:
    """Count each store's distinct polls, time zone rows and shifts, and its data quality issues."""
    zone = F.col("timezone_str")
    poll_counts = _count_distinct_polls(polls, {"polls": F.lit(True)})
    zone_counts = deduplicate_rows(zones, schemas.ZONES).select(
        "store_id",
        F.lit(1).alias("zone_rows"),
        zone.isNull().cast("int").alias("null_zones"),
        (~is_iana_zone(zone)).cast("int").alias("unknown_zones"),
    )
    return _sum_counts_by_store(poll_counts, zone_counts, _count_shifts(hours))


def poll_drop_reasons(
    polls: DataFrame, hours: DataFrame, zones: DataFrame
) -> DataFrame:
    """Count all raw polls by UTC date and by their outcome in the report (``fate``)."""
    calendars = build_store_calendars(hours, zones)
    with_calendar = apply_per_key_with_lookup(
        polls,
        calendars,
        "store_id",
        _deduplicate_and_join_calendars,
        CALENDAR_SIZE_FACTOR,
        TIMESTAMP_COLUMNS,
    )

    store_zones = F.coalesce("zones", F.array(F.lit(DEFAULT_ZONE)))
    matches_per_zone = F.transform(_local_hours(store_zones), shifts_at)
    matches = F.aggregate("per_zone", F.lit(0), lambda acc, x: acc + F.zeroifnull(x))
    outcome = (
        F.when(~has_poll_key(), "incomplete")
        .when(F.size("per_zone") == 0, "unknown_zone")
        .when(F.array_max("per_zone").isNull(), "no_shift")
        .when(F.col("matches") == 0, "outside_hours")
        .when(~F.col("status").isin(ACTIVE, INACTIVE).eqNullSafe(True), "other_status")
        .when(F.col("matches") == 1, "counted_once")
        .otherwise("counted_repeatedly")
    )
    counts_by_outcome = F.create_map("fate", "polls", F.lit("repeat"), "repeats")
    return (
        with_calendar.withColumn("per_zone", matches_per_zone)
        .withColumn("matches", matches)
        .groupBy(
            clock.utc_date("timestamp_utc").alias("poll_date"), outcome.alias("fate")
        )
        .agg(F.count("*").alias("polls"), F.sum(F.col("copies") - 1).alias("repeats"))
        .select("poll_date", F.explode(counts_by_outcome).alias("fate", "row_count"))
        .groupBy("poll_date", "fate")
        .agg(F.sum("row_count").alias("row_count"))
        .filter(F.col("row_count") > 0)
    )


def find_stores_missing_from_report(
    polls: DataFrame, hours: DataFrame, zones: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Return each known store and period with no matches, with its poll count and ``reason``."""
    period_polls = polls.filter(in_any_period(periods) & has_poll_key())
    totals = compute_period_totals(match_polls(period_polls, hours, zones), periods)
    store_counts = _sum_counts_by_store(
        totals.select(
            "store_id", *(f"matches_last_{period.name}" for period in periods)
        ),
        _count_distinct_polls(
            period_polls, {f"polls_{p.name}": p.contains() for p in periods}
        ),
        hours.select("store_id", F.lit(1).alias("shift_rows")),
        polls.select("store_id"),
        zones.select("store_id"),
    )
    period_structs = (
        F.struct(
            F.lit(period.name).alias("period"),
            F.col(f"polls_{period.name}").alias("polls"),
            F.col(f"matches_last_{period.name}").alias("matches"),
        )
        for period in periods
    )
    reason = (
        F.when(F.col("polls") == 0, "not_polled")
        .when(F.col("shift_rows") == 0, "no_hours")
        .otherwise("no_match")
    )
    return (
        store_counts.select(
            "store_id", "shift_rows", F.inline(F.array(*period_structs))
        )
        .filter(F.col("matches") == 0)
        .select("store_id", "period", "polls", reason.alias("reason"))
    )


def compare_report_modes(
    polls: DataFrame, hours: DataFrame, zones: DataFrame, period: Period
) -> DataFrame:
    """Compare each store's uptime and downtime in ``period`` under intended and legacy matching."""
    is_legacy = F.col("is_legacy")
    both_calendars = union_by_name(
        build_store_calendars(hours, zones, MatchMode.INTENDED).withColumn(
            "is_legacy", F.lit(False)
        ),
        build_store_calendars(hours, zones, MatchMode.AS_WRITTEN).withColumn(
            "is_legacy", F.lit(True)
        ),
    )
    matched = match_raw_polls(polls.filter(period.contains()), both_calendars)
    agg_exprs = (
        sum_where(condition, metric).alias(prefix + metric)
        for prefix, condition in (("", ~is_legacy), ("old_", is_legacy))
        for metric in ("uptime", "downtime")
    )
    return (
        status_counts(matched, ["store_id", is_legacy])
        .groupBy("store_id")
        .agg(*agg_exprs)
        .withColumn(
            "differs", F.expr("uptime <> old_uptime OR downtime <> old_downtime")
        )
    )


def find_late_poll_restatements(
    polls: DataFrame,
    hours: DataFrame,
    zones: DataFrame,
    feed: DataFrame,
    period: Period,
) -> DataFrame:
    """Return before and after metrics for stores whose ``period`` totals ``feed`` would change."""
    in_scope = period.contains() & has_poll_key()
    stored_polls = polls.filter(in_scope)
    late_polls = find_new_rows(
        stored_polls,
        feed.filter(in_scope).select(*schemas.POLLS.names),
        schemas.POLL_KEY,
    )
    calendars = build_store_calendars(hours, zones)
    baseline = _aggregate_uptime(match_raw_polls(stored_polls, calendars), "before")
    increments = _aggregate_uptime(count_matches(late_polls, calendars), "gained")
    return (
        _sum_counts_by_store(baseline, increments)
        .filter("uptime_gained + downtime_gained > 0")
        .selectExpr(
            "store_id",
            "uptime_before",
            "downtime_before",
            "uptime_before + uptime_gained AS uptime_after",
            "downtime_before + downtime_gained AS downtime_after",
        )
    )


def find_conflicting_polls(polls: DataFrame, feed: DataFrame) -> DataFrame:
    """Find (store, timestamp) keys with multiple statuses, including null, across both tables."""
    stored_polls, feed_polls = (
        df.filter(has_poll_key()).select(
            *schemas.POLLS.names, F.lit(is_stored).alias("is_stored")
        )
        for df, is_stored in ((polls, True), (feed, False))
    )
    return apply_per_key(
        stored_polls.unionByName(feed_polls), ["store_id"], _find_status_conflicts
    )


def find_poll_gaps(
    polls: DataFrame, max_gap_seconds: int = 3 * clock.HOUR
) -> DataFrame:
    """Find intervals longer than ``max_gap_seconds`` in which a store was not polled.

    A gap that extends to the latest poll across all stores is ``ongoing``. A gap cannot fit within
    a time bucket of ``max_gap_seconds``, so only each bucket's first and last polls are shuffled.
    """
    keyed_polls = polls.filter(has_poll_key())
    latest_timestamp = keyed_polls.select(F.max("timestamp_utc")).scalar()
    next_poll = F.lead("first_poll").over(
        Window.partitionBy("store_id").orderBy("first_poll")
    )

    def find_candidate_gaps(df: DataFrame) -> DataFrame:
        buckets = df.groupBy(
            "store_id", clock.time_bucket("timestamp_utc", max_gap_seconds)
        ).agg(
            F.min("timestamp_utc").alias("first_poll"),
            F.max("timestamp_utc").alias("gap_start"),
        )
        return buckets.withColumn("next_poll", next_poll)

    return (
        apply_per_key(keyed_polls, ["store_id"], find_candidate_gaps)
        .withColumn("gap_end", F.coalesce("next_poll", latest_timestamp))
        .filter(
            clock.micros_between("gap_start", "gap_end")
            > max_gap_seconds * clock.MICROS
        )
        .select(
            "store_id",
            "gap_start",
            "gap_end",
            clock.whole_seconds_between("gap_start", "gap_end").alias("gap_seconds"),
            F.col("next_poll").isNull().alias("ongoing"),
        )
    )


def diff_reports(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Return stores that ``entered``, ``left``, or got ``worse`` or ``better`` between two reports.

    Compares ``downtime_last_day``, which is null for a store that is absent from a report.
    """
    before = F.col("downtime_before")
    after = F.col("downtime_after")
    change = (
        F.when(before.isNull(), "entered")
        .when(after.isNull(), "left")
        .when(after > before, "worse")
        .otherwise("better")
    )
    old_downtime, new_downtime = (
        report.select(
            "store_id", F.col("downtime_last_day").alias(f"downtime_{suffix}")
        )
        for report, suffix in ((old_report, "before"), (new_report, "after"))
    )
    changed = old_downtime.join(new_downtime, "store_id", "full").filter(
        ~before.eqNullSafe(after)
    )
    return changed.select("store_id", change.alias("change"), before, after)


def _deduplicate_and_join_calendars(
    polls: DataFrame, calendars: DataFrame
) -> DataFrame:
    """Deduplicate polls, counting occurrences in ``copies``, and left join the store calendars."""
    distinct_polls = polls.groupBy(*schemas.POLLS.names).agg(
        F.count("*").alias("copies")
    )
    return distinct_polls.join(calendars, "store_id", "left")


def _local_hours(zones: Column) -> Column:
    """Return an array of the poll's local hour number in each of ``zones``."""

    def to_local_hour(zone: Column) -> Column:
        return local_hour_number("timestamp_utc", zone)

    # transform does not support codegen, so bypass it in the common single-zone case.
    local_hours = F.transform(zones, to_local_hour)
    return F.when(
        F.size(zones) == 1, F.array(to_local_hour(F.get(zones, 0)))
    ).otherwise(local_hours)


def _sum_counts_by_store(*count_dfs: DataFrame) -> DataFrame:
    """Sum counts by store, using a union and partial aggregation in place of an outer join."""
    combined = union_by_name(*count_dfs)
    sum_exprs = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in combined.columns
        if name != "store_id"
    )
    return (
        combined.filter(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(*sum_exprs)
    )


def _count_distinct_polls(
    polls: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Count each store's distinct polls that meet each condition, one column per condition name."""
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]

    def deduplicate_and_count(df: DataFrame) -> DataFrame:
        return deduplicate_rows(df, schemas.POLLS).groupBy("store_id").agg(*count_exprs)

    return apply_per_key(polls, ["store_id"], deduplicate_and_count)


def _aggregate_uptime(matched: DataFrame, suffix: str) -> DataFrame:
    """Aggregate uptime and downtime per store, appending ``suffix`` to both column names."""
    metric_cols = (
        F.col(metric).alias(f"{metric}_{suffix}") for metric in ("uptime", "downtime")
    )
    return status_counts(matched).select("store_id", *metric_cols)


def _find_status_conflicts(polls: DataFrame) -> DataFrame:
    return (
        polls.groupBy(*schemas.POLLS.names)
        .agg(
            F.max("is_stored").alias("is_stored"),
            F.max(~F.col("is_stored")).alias("is_fed"),
        )
        .groupBy(*schemas.POLL_KEY)
        .agg(
            F.count("*").alias("statuses"),
            F.count_if("is_stored").alias("stored_statuses"),
            F.count_if("is_fed").alias("feed_statuses"),
            (F.count_if(F.col("status").isin(ACTIVE, INACTIVE)) == 2).alias(
                "up_and_down"
            ),
        )
        .filter(F.col("statuses") > 1)
    )


def _count_shifts(hours: DataFrame) -> DataFrame:
    """Count total, malformed, overnight and overlapping shifts per store, day and start time."""
    opens, closes = MatchMode.INTENDED.shift_bounds()
    is_valid = (F.col("day").between(0, 6) & (opens + closes).isNotNull()).eqNullSafe(
        True
    )
    shifts = deduplicate_shifts(hours).withColumns(
        {"opens": opens, "closes": closes, "is_good": is_valid}
    )

    opens, closes, is_valid = F.col("opens"), F.col("closes"), F.col("is_good")

    def null_unless_same_day(col_name: str) -> Column:
        return F.when(is_valid & (opens <= closes), F.col(col_name)).alias(col_name)

    by_opening = shifts.groupBy(
        "store_id", null_unless_same_day("day"), null_unless_same_day("opens")
    ).agg(
        F.count("*").alias("shifts"),
        F.count_if(~is_valid).alias("bad_shifts"),
        F.count_if(is_valid & (closes < opens)).alias("overnight_shifts"),
        F.max(closes).alias("closes"),
    )
    # Shifts with the same start overlap; check the rest against the day's earlier and next shifts.
    day_window = Window.partitionBy("store_id", "day").orderBy("opens")
    has_overlap = opens.isNotNull() & (
        (F.col("shifts") > 1)
        | (
            F.max(closes).over(day_window.rowsBetween(Window.unboundedPreceding, -1))
            >= opens
        )
        | (F.lead(opens).over(day_window) <= closes)
    )
    overlap_count = F.when(has_overlap, F.col("shifts")).alias("overlapping_shifts")
    return by_opening.select(
        "store_id", "shifts", "bad_shifts", "overnight_shifts", overlap_count
    )
