"""Approximate aggregations using mergeable sketches whose size does not grow with the row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import clock
from storepulse.operators.calendars import with_home_zone
from storepulse.operators.ordered import apply_in_key_order, with_time_slices
from storepulse.operators.polls import BY_STORE_AND_TIME, INACTIVE, has_poll_key
from storepulse.operators.skew import estimate_task_count
from storepulse.schemas import POLL_KEY

# 2^14 registers give distinct counts with a standard error below one percent.
SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def build_daily_store_sketches(polls: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the ``polled`` and ``down`` stores per UTC ``poll_date``."""
    store_id = F.col("store_id")
    inactive_store_id = F.when(F.col("status") == INACTIVE, store_id)
    return (
        polls.filter(has_poll_key())
        .groupBy(clock.utc_date("timestamp_utc").alias("poll_date"))
        .agg(
            F.hll_sketch_agg(store_id, SKETCH_PRECISION).alias("polled"),
            F.hll_sketch_agg(inactive_store_id, SKETCH_PRECISION).alias("down"),
        )
    )


def estimate_stores_down_by_grain(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct polled and down stores by day, week and overall."""
    day = F.col("poll_date")
    period_starts = {
        "day": day,
        "week": F.date_sub(day, F.weekday(day)),
        "all": F.lit(None).cast("date"),
    }
    grains = (
        F.struct(F.lit(grain).alias("grain"), start.alias("start"))
        for grain, start in period_starts.items()
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"stores_{name}")
        for name in ("polled", "down")
    )
    return (
        sketches.select("*", F.inline(F.array(*grains)))
        .groupBy("grain", "start")
        .agg(F.coalesce("start", F.min(day)).alias("period_start"), *estimates)
        .drop("start")
    )


def estimate_poll_interval_quantiles(polls: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the ``intervals`` between each store's polls and estimate quantiles per time zone."""
    timeline = apply_in_key_order(
        polls.filter(has_poll_key()).select(*POLL_KEY),
        BY_STORE_AND_TIME,
        lambda df, order: order.with_previous(df, previous_at="timestamp_utc"),
        with_time_slices,
        prepare=lambda df: df.distinct(),
    )
    interval_seconds = (
        clock.micros_between("previous_at", "timestamp_utc") / clock.MICROS
    )
    return (
        with_home_zone(
            timeline.filter(F.col("previous_at").isNotNull()),
            zones,
            estimate_task_count(polls),
        )
        .groupBy("timezone_str")
        .agg(
            F.count("*").alias("intervals"),
            *_quantile_columns(interval_seconds, (10, 50, 90, 99)),
        )
    )


def estimate_feed_lateness_quantiles(
    feed: DataFrame, late_threshold_seconds: int = 2 * clock.HOUR
) -> DataFrame:
    """Return the row count, late row count and approximate delay quantiles per arrival hour."""
    delay_micros = clock.micros_between("timestamp_utc", "received_at")
    return (
        feed.filter(F.col("timestamp_utc").isNotNull())
        .groupBy(clock.floor_to_hour("received_at").alias("received_hour"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(delay_micros > late_threshold_seconds * clock.MICROS).alias(
                "late_rows"
            ),
            *_quantile_columns(delay_micros / clock.MICROS, (50, 90, 99)),
        )
    )


def find_popular_cities(requests: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return lowercased city names that make up at least ``min_share`` of requests with a city.

    A frequent-items sketch selects a few hundred candidates and a second pass counts only those,
    so the long tail of rare names is never shuffled.
    """
    city_names = requests.filter(F.col("city").isNotNull()).select(
        F.lower("city").alias("city_name")
    )
    # The sketch holds at most 2 / min_share names.
    candidates = city_names.freqItems(["city_name"], min_share / 2).select(
        F.explode("city_name_freqItems").alias("city_name")
    )
    total_requests = city_names.select(F.count("*")).scalar()
    return (
        city_names.join(F.broadcast(candidates), "city_name", "left_semi")
        .groupBy("city_name")
        .agg(F.count("*").alias("requests"))
        .filter(F.try_divide("requests", total_requests) >= min_share)
    )


def _quantile_columns(seconds: Column, percentiles: Sequence[int]) -> list[Column]:
    """Build ``p<percentile>_seconds`` aggregate columns that share a single quantile sketch."""
    quantiles = F.percentile_approx(
        seconds, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return [
        quantiles[index].alias(f"p{percentile}_seconds")
        for index, percentile in enumerate(percentiles)
    ]
