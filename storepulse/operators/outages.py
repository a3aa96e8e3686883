"""Store outage analysis: start times, durations and correlated failures.

Business hours are ignored. Only polls whose status is exactly active or inactive are used. They are
deduplicated by store and timestamp, with active taking precedence.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.frames import union_by_name
from storepulse.functions import clock
from storepulse.functions.clock import HOUR, MICROS, MINUTE
from storepulse.functions.periods import Period
from storepulse.operators.calendars import apply_with_home_zone
from storepulse.operators.components import linked_groups
from storepulse.operators.intervals import merge_intervals
from storepulse.operators.medians import compute_exact_medians
from storepulse.operators.ordered import TOTAL, KeyedWindow, SlicedWindow
from storepulse.operators.polls import (
    ACTIVE,
    INACTIVE,
    apply_per_store_timeline,
    latest_poll_aggregates,
    status_name,
    store_timeline,
    filter_valid_polls,
    with_previous_poll,
)
from storepulse.operators.skew import lookup_join, apply_per_key, repartition_if_large
from storepulse.session import keeps_only_its_result, written


def find_outage_runs(polls: DataFrame, leading: int = 1) -> DataFrame:
    """Return each store's maximal runs of consecutive inactive polls.

    ``leading_polls`` holds the timestamps of a run's first ``leading`` polls, ``inactive_polls`` is
    the run length, and ``ended_at`` is the timestamp of the next active poll, if any.
    """

    def find_inactive_runs(timeline: DataFrame, window: KeyedWindow) -> DataFrame:
        runs = _find_runs_within_slices(timeline, window, leading)
        if isinstance(window, SlicedWindow):
            runs = _merge_runs_across_slices(runs, window, leading)
        return runs.filter(~F.col("is_active")).select(
            "store_id",
            "leading_polls",
            F.col("timestamp_utc").alias("started_at"),
            "ended_at",
            F.col("polls").alias("inactive_polls"),
        )

    return apply_per_store_timeline(polls, find_inactive_runs)


def outage_episodes(polls: DataFrame) -> DataFrame:
    """Return one row per outage, from its first inactive poll to the next active poll.

    Gaps in polling do not end an outage.
    """
    duration = clock.whole_seconds_between("started_at", "ended_at")
    return (
        find_outage_runs(polls)
        .drop("leading_polls")
        .withColumn("duration_seconds", duration)
    )


def find_outages_in_period(polls: DataFrame, period: Period) -> DataFrame:
    """Return ``store_id``, ``started_at`` and ``ended_at`` for outages that overlap ``period``.

    Only polls within the period are sorted. The rest are aggregated to at most two per store: the
    start of an outage already in progress when the period begins, and the first active poll after
    the period ends.
    """
    timestamp = F.col("timestamp_utc")
    is_active = F.col("is_active")
    is_before = timestamp < period.first
    is_after = timestamp > period.last
    last_active_before = F.max(F.when(is_before, timestamp))
    first_active_after = F.min(F.when(is_after, timestamp))
    active_outside_period = (
        filter_valid_polls(polls)
        .filter(is_active & (is_before | is_after))
        .groupBy("store_id")
    )
    active_bounds = written(
        active_outside_period.agg(
            last_active_before.alias("was_up"), first_active_after.alias("is_up")
        ),
        "period-edges",
    )
    ongoing_outages = (
        lookup_join(
            filter_valid_polls(polls).filter(~is_active & is_before),
            active_bounds,
            ["store_id"],
            "left",
        )
        .filter(F.isnull("was_up") | (timestamp > F.col("was_up")))
        .groupBy("store_id")
        .agg(F.min(timestamp).alias("timestamp_utc"), F.lit(INACTIVE).alias("status"))
    )
    recoveries = active_bounds.withColumns(
        {"timestamp_utc": F.col("is_up"), "status": F.lit(ACTIVE)}
    )
    combined_polls = union_by_name(
        written(ongoing_outages, "under-way"),
        polls.filter(period.contains()),
        recoveries,
    )
    return find_outage_runs(combined_polls).select("store_id", "started_at", "ended_at")


@keeps_only_its_result
def store_recovery_times(polls: DataFrame) -> DataFrame:
    """Compute outage frequency and recovery time statistics, in minutes, for each polled store."""
    recovery_minutes = clock.micros_between("started_at", "ended_at") / (
        MINUTE * MICROS
    )
    outages = written(
        outage_episodes(polls).select(
            "store_id", "started_at", recovery_minutes.alias("minutes")
        ),
        "outages",
    )
    medians = compute_exact_medians(outages, ["store_id"], "minutes")
    start_span_micros = clock.micros_between(F.min("started_at"), F.max("started_at"))
    mean_minutes_between = F.try_divide(
        start_span_micros / (MINUTE * MICROS), F.count("started_at") - 1
    )
    return (
        union_by_name(outages, medians, filter_valid_polls(polls).select("store_id"))
        .groupBy("store_id")
        .agg(
            F.count("started_at").alias("outages"),
            F.avg("minutes").alias("mean_recovery_minutes"),
            F.max("median").alias("median_recovery_minutes"),
            F.max("minutes").alias("max_recovery_minutes"),
            mean_minutes_between.alias("mean_minutes_between"),
        )
    )


def peak_concurrent_outages(polls: DataFrame) -> DataFrame:
    """Return each UTC date's peak number of stores down at a poll time, and when it first occurred.

    Each status change adjusts the count by one. The running count is computed within time slices,
    then each slice is offset by the net change of all preceding slices.
    """
    timestamp = F.col("timestamp_utc")
    poll_date = clock.utc_date("timestamp_utc")
    timeline = apply_per_store_timeline(polls, with_previous_poll)
    delta = F.coalesce("was_active", F.lit(True)).cast("int") - F.col("is_active").cast(
        "int"
    )
    # A peak can only start at a status change or at the first poll of a date.
    is_first_of_day = ~clock.utc_date("previous_at").eqNullSafe(poll_date)
    slice_peaks = (
        timeline.filter((delta != 0) | is_first_of_day)
        .groupBy(timestamp)
        .agg(F.sum(delta).alias("change"))
        .withColumn("slice", clock.time_bucket(timestamp, MINUTE))
        .withColumn(
            "rise", F.sum("change").over(Window.partitionBy("slice").orderBy(timestamp))
        )
        .groupBy("slice")
        .agg(
            F.sum("change").alias("change"),
            _max_with_earliest_time(F.col("rise"), timestamp).alias("peak"),
        )
    )
    with_offsets = SlicedWindow(
        keys=[], order=["slice"], slice="poll_date"
    ).with_preceding(
        slice_peaks.withColumn("poll_date", clock.utc_date("peak.at")),
        TOTAL,
        down_before=F.col("change"),
    )
    peak = _max_with_earliest_time(
        F.col("down_before") - F.col("peak.depth"), F.col("peak.at")
    )
    return with_offsets.groupBy("poll_date").agg(
        (-peak["depth"]).alias("peak_stores_down"), peak["at"].alias("peak_at")
    )


def build_hourly_status_grid(polls: DataFrame, max_age: int = 2 * HOUR) -> DataFrame:
    """Forward-fill each store's status to every whole UTC hour between its first and last poll.

    The status is ``unknown`` where the latest poll is more than ``max_age`` seconds old.
    """
    past_the_hour = (~clock.is_on_the_hour("timestamp_utc")).cast("long")
    ceil_hour = clock.time_bucket("timestamp_utc", HOUR) + past_the_hour
    next_poll_hour = F.lead("mark").over(Window.partitionBy("store_id").orderBy("mark"))
    last_effective_hour = F.coalesce(
        next_poll_hour - 1, clock.time_bucket("last_poll_at", HOUR)
    )

    def get_effective_polls(df: DataFrame) -> DataFrame:
        """Return each store's latest poll as of the whole hours from ``mark`` to ``last_mark``."""
        latest = df.groupBy("store_id", ceil_hour.alias("mark")).agg(
            *latest_poll_aggregates()
        )
        return latest.withColumn("last_mark", last_effective_hour).filter(
            "mark <= last_mark"
        )

    is_fresh = clock.micros_between("last_poll_at", "hour_utc") <= max_age * MICROS
    status = F.when(is_fresh, status_name(F.col("is_active"))).otherwise("unknown")
    return (
        apply_per_key(filter_valid_polls(polls), ["store_id"], get_effective_polls)
        .withColumn("hour", F.explode(F.sequence("mark", "last_mark")))
        .withColumn("hour_utc", F.timestamp_seconds(F.col("hour") * HOUR))
        .select("store_id", "hour_utc", "last_poll_at", status.alias("status"))
    )


def find_zone_wide_incidents(
    polls: DataFrame, zones: DataFrame, min_stores: int = 3, min_share: float = 0.75
) -> DataFrame:
    """Find runs of hours where a time zone's count and share of down stores meet both thresholds.

    A store is down in an hour if its last poll in that hour is inactive.
    """
    down_count = F.col("down")
    is_down = ~F.col("is_active")
    flagged_hours = (
        _get_hourly_store_status(polls, zones)
        .groupBy("timezone_str", "hour")
        .agg(F.count_if(is_down).alias("down"), F.count("*").alias("polled"))
        .filter(
            (down_count >= min_stores) & (down_count >= min_share * F.col("polled"))
        )
        .withColumns({"begins": F.col("hour"), "ends": F.col("hour") + 1})
    )
    incidents = merge_intervals(
        flagged_hours,
        ["timezone_str"],
        "begins",
        "ends",
        F.max(down_count).alias("peak_stores_down"),
    )
    exploded_hours = F.explode(F.sequence("begins", F.col("ends") - 1))
    incident_hours = written(
        incidents.withColumn("hour", exploded_hours), "incident-hours"
    )

    # The second pass shuffles only the polls that fall in an incident hour.
    in_incident_hour = clock.time_bucket("timestamp_utc", HOUR) == F.col("hour")
    # Safe to broadcast: at most 8,784 rows per year of polls, regardless of the number of stores.
    distinct_hours = F.broadcast(incident_hours.select("hour").distinct())
    stores_down = _get_hourly_store_status(
        polls.join(distinct_hours, in_incident_hour, "left_semi"), zones
    ).filter(is_down)
    return (
        lookup_join(stores_down, incident_hours, ["timezone_str", "hour"])
        .groupBy(*incidents.columns)
        .agg(F.count_distinct("store_id").alias("stores_affected"))
        .select(
            "timezone_str",
            F.timestamp_seconds(F.col("begins") * HOUR).alias("started_at"),
            F.timestamp_seconds(F.col("ends") * HOUR).alias("ended_at"),
            "peak_stores_down",
            "stores_affected",
        )
    )


def find_anomalous_store_days(
    polls: DataFrame, min_days: int = 7, min_excess: int = 4, mad_multiplier: float = 3
) -> DataFrame:
    """Find days on which a store's downtime was far above its daily median.

    The excess must be at least ``min_excess`` hours and more than ``mad_multiplier`` times the
    median absolute deviation (MAD).
    """
    excess = F.col("down_hours") - F.col("usual_hours")
    is_anomalous = (excess >= min_excess) & (excess > mad_multiplier * F.col("spread"))
    store_days = apply_per_key(polls, ["store_id"], _daily_downtime_with_baseline)
    return store_days.filter((F.col("days") >= min_days) & is_anomalous).drop("days")


def find_shared_failure_groups(polls: DataFrame) -> DataFrame:
    """Find connected components of stores, linked by inactive polls at the same microsecond.

    Polls exactly on the hour are ignored, since scheduled polls share those timestamps anyway.
    """
    failures = filter_valid_polls(polls).filter(
        ~F.col("is_active") & ~clock.is_on_the_hour("timestamp_utc")
    )
    edges = failures.select("store_id", F.unix_micros("timestamp_utc")).toDF(
        "node", "link"
    )
    return linked_groups(edges.distinct()).withColumnRenamed("node", "store_id")


def _find_runs_within_slices(
    timeline: DataFrame, window: KeyedWindow, leading: int
) -> DataFrame:
    """Return the first poll of each same-status run in a slice, with the run's length and end."""
    is_active = F.col("is_active")
    timestamp = F.col("timestamp_utc")
    position = F.col("place")
    slice_window = window.within_slice()
    whole_slice = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lookahead_times = [
        timestamp,
        *(F.lead(timestamp, offset).over(slice_window) for offset in range(1, leading)),
    ]
    window_columns = {
        "place": F.row_number().over(slice_window),
        "slice_polls": F.count("*").over(whole_slice),
        "continues": F.lag(is_active).over(slice_window).eqNullSafe(is_active),
        "upcoming": F.array(*lookahead_times),
    }
    next_run_position = F.coalesce(
        F.lead(position).over(slice_window), F.col("slice_polls") + 1
    )
    leading_count = F.least("polls", F.lit(leading)).cast("int")
    return (
        timeline.withColumns(window_columns)
        .filter(~F.col("continues"))
        .withColumns(
            {
                "polls": next_run_position - position,
                "ended_at": F.lead(timestamp).over(slice_window),
            }
        )
        .withColumn("leading_polls", F.slice("upcoming", 1, leading_count))
    )


def _merge_runs_across_slices(
    partial_runs: DataFrame, window: SlicedWindow, leading: int
) -> DataFrame:
    """Merge runs split by slice boundaries. Only a slice's first and last runs can be affected."""
    is_active = F.col("is_active")
    timestamp = F.col("timestamp_utc")
    lane_window = window.within_lane("lane")
    is_boundary = (F.col("place") == 1) | F.col("ended_at").isNull()
    follows_boundary = F.lag("ended_at").over(lane_window).isNull()
    continues_run = follows_boundary & F.lag(is_active).over(lane_window).eqNullSafe(
        is_active
    )
    polls_before = F.sum("polls").over(lane_window) - F.col("polls")
    run_columns = {
        "ended_at": F.coalesce("ended_at", F.lead(timestamp).over(lane_window)),
        "polls_before": polls_before,
        "run": F.when(~continues_run, polls_before),
    }
    leading_candidates = F.when(
        F.col("polls_before") - F.col("run") < leading, F.col("leading_polls")
    )
    leading_polls = F.slice(
        F.sort_array(F.flatten(F.collect_list(leading_candidates))), 1, leading
    )
    has_ended = F.count("ended_at") == F.count("*")
    runs_with_lane = partial_runs.withColumn("lane", window.lane(is_boundary))
    return (
        repartition_if_large(runs_with_lane, *window.keys, "lane", tasks=window.tasks)
        .withColumns(run_columns)
        .withColumn("run", F.max("run").over(lane_window))
        .groupBy("store_id", "lane", "run", is_active)
        .agg(
            F.min(timestamp).alias("timestamp_utc"),
            leading_polls.alias("leading_polls"),
            F.when(has_ended, F.max("ended_at")).alias("ended_at"),
            F.sum("polls").alias("polls"),
        )
    )


def _daily_downtime_with_baseline(polls: DataFrame) -> DataFrame:
    """Compute ``down_hours`` per store and day, along with the store's baseline.

    The baseline is the day count (``days``), median (``usual_hours``) and MAD (``spread``).
    """
    hour = clock.hour_of_day(clock.time_bucket("timestamp_utc", HOUR))
    hour_bit = F.call_function("shiftleft", (~F.col("is_active")).cast("int"), hour)
    deviation = F.abs(F.col("down_hours") - F.col("usual_hours"))
    # There is one row per date, so window partitions stay small even for hot keys.
    store_window = Window.partitionBy("store_id")
    return (
        store_timeline(polls)
        .groupBy("store_id", clock.utc_date("timestamp_utc").alias("poll_date"))
        .agg(F.bit_count(F.bit_or(hour_bit)).cast("long").alias("down_hours"))
        .withColumn("days", F.count("*").over(store_window))
        .withColumn("usual_hours", F.median("down_hours").over(store_window))
        .withColumn("spread", F.median(deviation).over(store_window))
    )


def _get_hourly_store_status(polls: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the time zone and latest ``is_active`` value for each store and polled ``hour``."""
    hour = clock.time_bucket("timestamp_utc", HOUR).alias("hour")

    def get_latest_per_hour(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("store_id", hour)
            .agg(*latest_poll_aggregates())
            .drop("last_poll_at")
        )

    return apply_with_home_zone(
        filter_valid_polls(polls), zones, before=get_latest_per_hour
    )


def _max_with_earliest_time(value: Column, timestamp: Column) -> Column:
    """Aggregate to a struct of the negated maximum (``depth``) and its earliest time (``at``)."""
    return F.min(F.struct((-value).alias("depth"), timestamp.alias("at")))
