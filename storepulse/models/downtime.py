"""Predict downtime from each store's history, and cluster stores by downtime pattern."""

from datetime import datetime, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import clock
from storepulse.functions.clock import HOUR, MICROS
from storepulse.functions.localtime import local_hour_number
from storepulse.functions.periods import report_hour
from storepulse.models.smoothing import smoothed_mean
from storepulse.operators.calendars import apply_with_home_zone
from storepulse.operators.polls import (
    apply_per_store_timeline,
    store_timeline,
    with_previous_poll,
)
from storepulse.operators.skew import (
    lookup_join,
    apply_per_key,
    repartition_if_large,
    estimate_task_count,
)
from storepulse.session import keeps_only_its_result, written

# A poll older than this is a poor predictor of the next one.
STALE_AFTER_SECONDS = 6 * HOUR


@keeps_only_its_result
def predict_poll_inactive(polls: DataFrame, train_until: str | datetime) -> DataFrame:
    """Return ``is_inactive`` and the predicted ``p_inactive`` for polls from ``train_until`` on.

    The model is a Markov chain: the probability of being inactive given the previous poll. It is
    estimated across all stores, then refined per store, then per store and hour of day. The counts
    are exact, so predictions are deterministic.
    """
    poll_ts = F.col("timestamp_utc")
    timeline = apply_per_store_timeline(polls, with_previous_poll)
    is_recent = (
        clock.micros_between("previous_at", poll_ts) <= STALE_AFTER_SECONDS * MICROS
    )
    examples = written(
        timeline.select(
            "store_id",
            poll_ts,
            (~F.col("is_active")).alias("is_inactive"),
            F.when(is_recent, F.col("was_active").cast("int"))
            .otherwise(-1)
            .alias("previous"),
            clock.hour_of_day(clock.time_bucket(poll_ts, HOUR)).alias("hour"),
        ),
        "examples",
    )

    keys = ["store_id", "previous", "hour"]
    is_train = poll_ts < clock.instant(train_until)
    counts = examples.groupBy(*keys).agg(
        F.count_if(is_train & F.col("is_inactive")).alias("total"),
        F.count_if(is_train).alias("cases"),
    )
    # Three rows, one per previous state: active, inactive, and no recent poll.
    fleet_rates = counts.groupBy("previous").agg(
        ((F.sum("total") + 1) / (F.sum("cases") + 2)).alias("fleet_rate")
    )
    rate = smoothed_mean(F.col("fleet_rate"), [(keys[:2], 2), (keys, 2)])
    n_tasks = estimate_task_count(examples)
    by_store = repartition_if_large(counts, "store_id", tasks=n_tasks)
    model = by_store.join(F.broadcast(fleet_rates), "previous").select(
        *keys, rate.alias("p_inactive")
    )
    return lookup_join(examples.filter(~is_train), model, keys, tasks=n_tasks).select(
        "store_id", poll_ts, "is_inactive", "p_inactive"
    )


def forecast_hourly_downtime(
    polls: DataFrame, train_until: str | datetime, hours_ahead: int = 72
) -> DataFrame:
    """Return the actual and forecast inactive share per store and hour after ``train_until``.

    Only stores seen in training are included. The forecast is the store's mean share, refined by
    hour of day and then by hour of week.
    """
    start = report_hour(train_until)
    poll_ts = F.col("timestamp_utc")
    in_horizon = (poll_ts >= start) & (poll_ts < start + timedelta(hours=hours_ahead))
    hour = F.col("hour")
    start_hour = int(start.timestamp()) // HOUR
    seasonal_cols = {
        "hour_of_day": clock.hour_of_day(hour),
        "weekday": clock.weekday_from_epoch_hour(hour),
    }
    keys = ["store_id", *seasonal_cols]

    def aggregate_by_hour_of_week(history: DataFrame) -> DataFrame:
        # Sum as decimals so the result does not depend on row order.
        total = F.sum(F.col("share").cast("decimal(8, 7)")).alias("total")
        grouped = (
            _compute_hourly_inactive_shares(history)
            .withColumns(seasonal_cols)
            .groupBy(*keys)
        )
        return grouped.agg(total, F.count("*").alias("cases"))

    stats = written(
        apply_per_key(
            polls.filter(poll_ts < start), ["store_id"], aggregate_by_hour_of_week
        ),
        "weekly-shares",
    )
    horizon = F.explode(
        F.sequence(F.lit(start_hour), F.lit(start_hour + hours_ahead - 1))
    )
    targets = (
        stats.select("store_id")
        .distinct()
        .withColumn("hour", horizon)
        .withColumns(seasonal_cols)
    )
    forecast = smoothed_mean(F.lit(0.5), [(keys[:1], 0.1), (keys[:2], 1), (keys, 4)])
    return (
        stats.unionByName(targets, allowMissingColumns=True)
        .repartition("store_id")
        .withColumn("forecast_share", forecast)
        .filter(hour.isNotNull())
        .join(
            _compute_hourly_inactive_shares(polls.filter(in_horizon)),
            ["store_id", "hour"],
            "left",
        )
        .select(
            "store_id",
            F.timestamp_seconds(hour.cast("long") * HOUR).alias("hour_start"),
            F.col("share").alias("actual_share"),
            "forecast_share",
        )
    )


def build_downtime_profiles(polls: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each store's ``polls`` count and ``profile``, its inactive share per local hour (0-23)."""
    return apply_with_home_zone(
        polls, zones, before=store_timeline, after=_aggregate_profiles
    )


def cluster_downtime_profiles(
    polls: DataFrame, zones: DataFrame, n_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Run k-means on :func:`build_downtime_profiles`; ``distance`` is to the cluster centroid."""
    profiles = written(build_downtime_profiles(polls, zones), "profiles")
    if profiles.isEmpty():
        assigned = profiles.withColumn("cluster", F.lit(0))
    else:
        vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
        k_means = KMeans(k=n_clusters, seed=seed, maxIter=100, predictionCol="cluster")
        assigned = k_means.fit(vectors).transform(vectors)

    centroid = F.array(*(F.avg(F.col("profile")[hour]) for hour in range(24)))
    # One row per cluster, so it is safe to broadcast.
    centroids = assigned.groupBy("cluster").agg(centroid.alias("mean"))
    squared_diffs = F.zip_with("profile", "mean", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assigned.join(F.broadcast(centroids), "cluster").select(
        "store_id", "polls", "cluster", distance.alias("distance")
    )


def _aggregate_profiles(timeline: DataFrame) -> DataFrame:
    hour = clock.hour_of_day(local_hour_number("timestamp_utc", F.col("timezone_str")))
    shares = F.map_from_entries(F.collect_list(F.struct("hour", "share")))
    all_hours = F.sequence(F.lit(0), F.lit(23))
    return (
        timeline.groupBy("store_id", hour.alias("hour"))
        .agg(
            F.avg((~F.col("is_active")).cast("int")).alias("share"),
            F.count("*").alias("polls"),
        )
        .groupBy("store_id")
        .agg(F.sum("polls").alias("polls"), shares.alias("shares"))
        .withColumn(
            "profile",
            F.transform(all_hours, lambda h: F.zeroifnull(F.col("shares")[h])),
        )
        .drop("shares")
    )


def _compute_hourly_inactive_shares(polls: DataFrame) -> DataFrame:
    """Compute the ``share`` of inactive polls per store and UTC ``hour``, omitting empty hours."""
    return (
        store_timeline(polls)
        .groupBy("store_id", clock.time_bucket("timestamp_utc", HOUR).alias("hour"))
        .agg(F.avg((~F.col("is_active")).cast("int")).alias("share"))
    )
