"""Infer missing time zones and business hours, given that closed stores are often inactive."""

import json
from collections import defaultdict
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.frames import literal_map
from storepulse.functions import clock
from storepulse.functions.common import sum_where
from storepulse.functions.localtime import is_iana_zone, local_hour_number, utc_offset
from storepulse.models.smoothing import smoothed_mean
from storepulse.operators.business_hours import normalize_business_hours
from storepulse.operators.calendars import CALENDAR_SIZE_FACTOR, apply_with_home_zone
from storepulse.operators.intervals import merge_intervals
from storepulse.operators.polls import store_timeline, filter_valid_polls
from storepulse.operators.skew import apply_per_key_with_lookup
from storepulse.session import keeps_only_its_result, written

QUARTER_HOUR = 15 * clock.MINUTE
EVIDENCE_COLUMNS = ("open_up", "open_down", "closed_up", "closed_down")


def get_listed_zones(zones: DataFrame) -> DataFrame:
    """Return the ``listed_zone`` of each store that has exactly one distinct IANA zone."""
    zone = F.col("timezone_str")
    return (
        zones.filter(F.col("store_id").isNotNull() & is_iana_zone(zone))
        .groupBy("store_id")
        .agg(F.when(F.min(zone) == F.max(zone), F.min(zone)).alias("listed_zone"))
        .filter(F.col("listed_zone").isNotNull())
    )


@keeps_only_its_result
def infer_store_timezone(
    polls: DataFrame, hours: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return each polled store's ``listed_zone`` and the ``predicted_zone`` inferred from its polls.

    The model is a two-component mixture: a store either adheres to its business hours, and is then
    mostly down while closed, or it does not. Stores with a listed zone are the training set for the
    zone priors, the share of adherent stores and their up/down rates. Each store gets its most
    probable zone. All fitted statistics are counts, so a store's own contribution is subtracted
    exactly to give a leave-one-out prediction.

    Polls are pre-aggregated by quarter hour of the week before any zone is scored, and zones with
    the same UTC offsets across all polls are scored together.
    """
    stores = polls.filter(F.col("store_id").isNotNull()).select("store_id").distinct()
    stores = written(stores.join(get_listed_zones(zones), "store_id", "left"), "stores")
    listed_zone = F.col("listed_zone")
    zone = F.col("zone")
    # At most one row per IANA zone, so it is safe to collect.
    zone_counts = dict(
        stores.filter(listed_zone.isNotNull()).groupBy(listed_zone).count().collect()
    )
    if not zone_counts:
        return stores.withColumn("predicted_zone", F.lit(None).cast("string"))

    # Most common zone first.
    zone_names = sorted(
        zone_counts, key=lambda name: (zone_counts[name], name), reverse=True
    )
    changes, zones_by_clock = _group_zones_by_offsets(polls, zone_names)
    clocks = (
        F.struct(F.lit(i).alias("clock"), F.lit(clock_zones).alias("zones"))
        for i, clock_zones in enumerate(zones_by_clock.values())
    )
    aggregate_by_clock = partial(
        _aggregate_evidence, changes=changes, clocks=list(zones_by_clock)
    )
    evidence = apply_per_key_with_lookup(
        polls,
        _build_open_quarter_masks(hours),
        "store_id",
        aggregate_by_clock,
        CALENDAR_SIZE_FACTOR,
    )
    candidates = written(
        stores.select("*", F.inline(F.array(*clocks))).withColumn(
            "is_listed", F.array_contains("zones", listed_zone)
        )
        # Leaving out one store can put the second zone ahead of the first, but never the third.
        .withColumn("zones", F.slice("zones", 1, 2))
        .join(evidence, ["store_id", "clock"], "left")
        .fillna(0, EVIDENCE_COLUMNS),
        "zone-trials",
    )

    closed_down = F.col("closed_down")
    closed_up = F.col("closed_up")
    is_train = F.col("is_listed") & (closed_down + closed_up > 0)
    is_adherent = is_train & (closed_down > closed_up)
    count_exprs = {
        "teachers": is_train.cast("long"),
        "followers": is_adherent.cast("long"),
    }
    count_exprs |= {name: F.when(is_adherent, F.col(name)) for name in EVIDENCE_COLUMNS}
    totals = candidates.agg(*(F.sum(expr) for expr in count_exprs.values())).first()
    # Leave-one-out: a store contributes only under its listed zone, and that contribution is
    # subtracted for all of its candidates. Add-one smoothing avoids rates of exactly 0 or 1.
    train_counts = {
        name: (total or 0)
        - F.zeroifnull(F.sum(expr).over(Window.partitionBy("store_id")))
        + 1
        for (name, expr), total in zip(count_exprs.items(), totals, strict=True)
    }

    n_other_stores = literal_map(zone_counts, "BIGINT")[zone] - zone.eqNullSafe(
        listed_zone
    ).cast("int")
    score = F.log(n_other_stores) + F.col("likelihood")
    best = F.max(F.when(n_other_stores > 0, F.struct(score, zone)))
    return (
        candidates.withColumn("likelihood", _log_likelihood(train_counts))
        .withColumn("zone", F.explode("zones"))
        .groupBy("store_id", listed_zone)
        .agg(best["zone"].alias("predicted_zone"))
    )


@keeps_only_its_result
def infer_business_hours(
    polls: DataFrame, hours: DataFrame, zones: DataFrame
) -> DataFrame:
    """Infer whole-hour shifts for polled stores that have no business hours.

    The features for each local hour of a store's week are its activity level and whether the store
    has any quiet hours. Stores with known hours are used to estimate the probability that such an
    hour is open. Hours with a probability of at least 0.5 are merged into shifts that can be loaded
    as is; ``confidence`` is their mean probability of being open.
    """
    weekly_activity = apply_with_home_zone(
        polls, zones, before=store_timeline, after=_compute_weekly_activity
    )
    activity = written(weekly_activity, "activity")
    middle_of_hour = (F.col("day") * 24 + F.col("hour")) * 4 + 2
    features = ["has_quiet_hours", "activity", "hour"]
    is_open = _is_open(middle_of_hour).cast("int")
    p_open = smoothed_mean(F.col("activity") / 10, [(features[:2], 10), (features, 10)])
    # At most 2 * 11 * 24 rows, so it is safe to broadcast.
    model = (
        activity.join(_build_open_quarter_masks(hours), "store_id", "left")
        .groupBy(*features)
        .agg(F.sum(is_open).alias("total"), F.count(is_open).alias("cases"))
        .select(*features, p_open.alias("chance"))
    )
    open_hours = (
        activity.join(hours.select("store_id").distinct(), "store_id", "left_anti")
        .join(F.broadcast(model), features)
        .filter(F.col("chance") >= 0.5)
        .withColumn("last_hour", F.col("hour"))
    )
    confidence = F.round(F.avg("chance"), 3).alias("confidence")
    return merge_intervals(
        open_hours, ["store_id", "day"], "hour", "last_hour", confidence, max_gap=1
    ).select(
        "store_id",
        "day",
        F.format_string("%02d:00:00", "hour").alias("start_time_local"),
        F.format_string("%02d:59:59", "last_hour").alias("end_time_local"),
        "confidence",
    )


def _build_open_quarter_masks(hours: DataFrame) -> DataFrame:
    """Build each store's weekly ``open_quarters`` mask: a byte per quarter hour, ``1`` if open."""
    midnight = F.col("day") * clock.DAY
    bounds = (
        F.round((midnight + F.col(f"{bound}_second")) / QUARTER_HOUR)
        .cast("int")
        .alias(bound)
        for bound in ("start", "end")
    )

    def extend_mask(acc: Column, interval: Column) -> Column:
        return F.rpad(F.rpad(acc, interval["start"], "0"), interval["end"], "1")

    intervals = F.sort_array(F.collect_set(F.struct(*bounds)))
    mask = F.aggregate(intervals, F.lit(""), extend_mask).cast("binary")
    return (
        normalize_business_hours(hours)
        .groupBy("store_id")
        .agg(mask.alias("open_quarters"))
    )


def _is_open(quarter_of_week: Column) -> Column:
    position = (quarter_of_week + 1).cast("int")
    return F.substring("open_quarters", position, 1) == F.lit(b"1")


def _group_zones_by_offsets(
    polls: DataFrame, zones: list[str]
) -> tuple[list[int], dict[tuple, list[str]]]:
    """Return the polled quarter hours where any zone's UTC offset changes, and ``zones`` by clock.

    The changes split time into periods. A *clock* is a tuple of one UTC offset per period, and maps
    to the zones that have those offsets, in input order.
    """
    offsets = F.transform(
        F.lit(zones), lambda zone: utc_offset(F.col("quarter") * QUARTER_HOUR, zone)
    )
    # The global sort and the collect are both bounded by the date range, not by the poll count.
    periods = sorted(
        filter_valid_polls(polls)
        .select(clock.time_bucket("timestamp_utc", QUARTER_HOUR).alias("quarter"))
        .distinct()
        .withColumn("offsets", offsets)
        .withColumn("before", F.lag("offsets").over(Window.orderBy("quarter")))
        .filter("offsets IS DISTINCT FROM before")
        .collect()
    )
    zones_by_clock = defaultdict(list)
    for i, zone in enumerate(zones):
        zones_by_clock[tuple(period.offsets[i] for period in periods)].append(zone)
    return [period.quarter for period in periods[1:]], zones_by_clock


def _aggregate_evidence(
    polls: DataFrame, open_quarters: DataFrame, changes: list[int], clocks: list[tuple]
) -> DataFrame:
    """Compute the ``EVIDENCE_COLUMNS`` counts per store and ``clock``, an index into ``clocks``.

    Each polled quarter hour counts once, as open or closed and as up or down. Counts are aggregated
    by time of week within each period, then evaluated once per distinct UTC offset.
    """
    quarter = F.col("quarter")
    period = F.col("stretch")
    is_open = F.col("is_open")
    past_changes = F.filter(
        F.lit(changes).cast("array<long>"), lambda change: change <= quarter
    )
    offsets_by_period = F.from_json(
        F.lit(json.dumps(list(zip(*clocks)))), "ARRAY<ARRAY<BIGINT>>"
    )
    offsets = F.get(offsets_by_period, period)
    utc_second = F.pmod(
        quarter * QUARTER_HOUR + clock.EPOCH_WEEKDAY * clock.DAY, clock.WEEK
    )
    local_second = F.pmod(F.col("second") + F.col("offset"), clock.WEEK)
    counts = (
        sum_where(cond, status)
        for cond in (is_open, ~is_open)
        for status in ("up", "down")
    )
    return (
        filter_valid_polls(polls)
        .groupBy(
            "store_id",
            clock.time_bucket("timestamp_utc", QUARTER_HOUR).alias("quarter"),
        )
        .agg(F.max("is_active").alias("is_active"))
        .groupBy(
            "store_id",
            F.size(past_changes).alias("stretch"),
            utc_second.alias("second"),
        )
        .agg(
            F.count_if("is_active").alias("up"),
            F.count_if(~F.col("is_active")).alias("down"),
        )
        .join(open_quarters, "store_id")
        .withColumn("offset", F.explode(F.array_distinct(offsets)))
        .withColumn("is_open", _is_open(local_second / QUARTER_HOUR))
        .groupBy("store_id", period, "offset")
        .agg(
            *(
                count.alias(name)
                for name, count in zip(EVIDENCE_COLUMNS, counts, strict=True)
            )
        )
        .select("*", F.posexplode(offsets).alias("clock", "its_offset"))
        .filter("offset = its_offset")
        .groupBy("store_id", "clock")
        .agg(*(F.sum(name).alias(name) for name in EVIDENCE_COLUMNS))
    )


def _log_likelihood(train_counts: dict[str, Column]) -> Column:
    """Return the log-likelihood of a store's evidence, marginalized over adherence to its hours."""

    def log_probability(
        up: Column, down: Column, up_weight: Column, down_weight: Column
    ) -> Column:
        total_weight = up_weight + down_weight
        return up * F.log(up_weight / total_weight) + down * F.log(
            down_weight / total_weight
        )

    open_up, open_down, closed_up, closed_down = map(F.col, EVIDENCE_COLUMNS)
    up = open_up + closed_up
    down = open_down + closed_down
    p_adherent = train_counts["followers"] / (train_counts["teachers"] + 1)
    ll_adherent = (
        F.log(p_adherent)
        + log_probability(
            open_up, open_down, train_counts["open_up"], train_counts["open_down"]
        )
        + log_probability(
            closed_up,
            closed_down,
            train_counts["closed_up"],
            train_counts["closed_down"],
        )
    )
    ll_nonadherent = F.log(1 - p_adherent) + log_probability(up, down, up + 1, down + 1)
    return F.greatest(ll_adherent, ll_nonadherent) + F.log1p(
        F.exp(-F.abs(ll_adherent - ll_nonadherent))
    )


def _compute_weekly_activity(timeline: DataFrame) -> DataFrame:
    """Compute each polled store's ``activity`` score (0 to 10) per local ``day`` and ``hour``."""
    local_hour = local_hour_number("timestamp_utc", F.col("timezone_str"))
    hour_of_week = clock.weekday_from_epoch_hour(local_hour) * 24 + clock.hour_of_day(
        local_hour
    )
    shares = F.map_from_entries(F.collect_list(F.struct("at", "share")))
    share = F.col("shares")[F.col("at")]
    stats = (
        timeline.groupBy("store_id", hour_of_week.alias("at"))
        .agg(F.avg(F.col("is_active").cast("int")).cast("decimal(8, 7)").alias("share"))
        .groupBy("store_id")
        .agg(shares.alias("shares"))
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(7 * 24 - 1))))
        .select(
            "store_id",
            (F.col("at") / 24).cast("int").alias("day"),
            (F.col("at") % 24).alias("hour"),
            share.alias("total"),
            share.isNotNull().cast("int").alias("cases"),
        )
    )
    levels = [
        (["store_id"], 1),
        (["store_id", "hour"], 0.5),
        (["store_id", "hour", "day"], 0.5),
    ]
    min_activity = F.min("activity").over(Window.partitionBy("store_id"))
    return (
        stats.withColumn(
            "activity", F.round(smoothed_mean(F.lit(1.0), levels) * 10).cast("int")
        )
        .withColumn("has_quiet_hours", min_activity == 0)
        .drop("total", "cases")
    )
