"""Count the shifts that match each poll with a single lookup join.

Time zones and shifts are pre-aggregated into one *calendar* row per store. Polls then need one
join instead of two, and the cost per poll is independent of the store's number of shifts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.functions.clock import HOUR, hour_of_day, weekday_from_epoch_hour
from storepulse.functions.common import evaluate_once
from storepulse.functions.localtime import DEFAULT_ZONE, is_iana_zone, local_hour_number
from storepulse.operators.matching import MatchMode
from storepulse.operators.polls import (
    TIMESTAMP_COLUMNS,
    has_poll_key,
    add_status_indicators,
)
from storepulse.operators.shifts import deduplicate_shifts
from storepulse.operators.skew import Step, lookup_join, apply_per_key_with_lookup

# A calendar row can reach 1 KB, several times Spark's size estimate for its schema.
CALENDAR_SIZE_FACTOR = 4


def build_store_calendars(
    hours: DataFrame, zones: DataFrame, mode: MatchMode = MatchMode.INTENDED
) -> DataFrame:
    """Build one bounded-size row per store that has a time zone row or a well-formed shift.

    ``zones`` lists the IANA time zones used to localize its polls, once per distinct zone row.
    ``shifts_by_hour`` maps each weekday with a well-formed shift to an array of 24 counts: the
    number of shifts that match each local hour.
    """
    mode = MatchMode(mode)
    zone = F.col("timezone_str")
    zone_rows = zones.select(
        "store_id",
        F.when(is_iana_zone(zone), zone).alias("zone"),
        zone.isNull().alias("is_blank"),
    )
    # Null for a store with no time zone rows.
    has_null_zone = F.max("is_blank")
    valid_zones = F.sort_array(F.collect_set("zone"))
    use_fallback = F.coalesce(has_null_zone, F.lit(not mode.needs_zone_row))
    return (
        _count_shifts_by_weekday(hours, mode)
        .unionByName(zone_rows, allowMissingColumns=True)
        .filter(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            F.when(use_fallback, F.array_append(valid_zones, mode.fallback_zone))
            .otherwise(valid_zones)
            .alias("zones"),
            F.map_from_entries(F.collect_list("weekday")).alias("shifts_by_hour"),
        )
    )


def shifts_at(local_hour: Column) -> Column:
    """Return the joined calendar's shift count at a local hour number; null if the day has none."""
    return F.get(
        F.col("shifts_by_hour")[weekday_from_epoch_hour(local_hour)],
        hour_of_day(local_hour),
    )


def count_matches(distinct_polls: DataFrame, calendars: DataFrame) -> DataFrame:
    """Count shift ``matches`` per poll and store time zone, dropping rows with no match.

    Also adds ``timezone_str``, ``local_hour_number`` and the status indicators.
    """
    keyed_polls = distinct_polls.filter(has_poll_key())
    return _apply_calendars(
        lookup_join(keyed_polls, calendars, ["store_id"], bulk=CALENDAR_SIZE_FACTOR)
    )


def match_polls(
    polls: DataFrame,
    hours: DataFrame,
    zones: DataFrame,
    mode: MatchMode = MatchMode.INTENDED,
) -> DataFrame:
    """Compute the result of :func:`count_matches` directly from the three raw tables."""
    return match_raw_polls(polls, build_store_calendars(hours, zones, mode))


def match_raw_polls(
    polls: DataFrame, calendars: DataFrame, per_store: Step = lambda matched: matched
) -> DataFrame:
    """Deduplicate polls and match them as in :func:`count_matches`, shuffling each only once.

    ``per_store`` is a final transform whose grouping and window keys must all include the store.
    When the calendars are too large to broadcast, it reuses the same shuffle.
    """

    def deduplicate_and_match(
        polls_subset: DataFrame, calendars_subset: DataFrame
    ) -> DataFrame:
        return per_store(
            _apply_calendars(polls_subset.distinct().join(calendars_subset, "store_id"))
        )

    keyed_polls = polls.filter(has_poll_key()).select(*schemas.POLLS.names)
    return apply_per_key_with_lookup(
        keyed_polls,
        calendars,
        "store_id",
        deduplicate_and_match,
        CALENDAR_SIZE_FACTOR,
        TIMESTAMP_COLUMNS,
    )


def home_zones(zones: DataFrame) -> DataFrame:
    """Return the alphabetically first IANA ``timezone_str`` for each store that has one."""
    valid_zones = zones.filter(
        F.col("store_id").isNotNull() & is_iana_zone(F.col("timezone_str"))
    )
    return valid_zones.groupBy("store_id").agg(
        F.min("timezone_str").alias("timezone_str")
    )


def with_home_zone(df: DataFrame, zones: DataFrame, num_tasks: int = 1) -> DataFrame:
    """Add a single ``timezone_str`` per store, for analyses that count each store once."""
    joined = lookup_join(df, home_zones(zones), ["store_id"], "left", tasks=num_tasks)
    return joined.fillna({"timezone_str": DEFAULT_ZONE})


def apply_with_home_zone(
    polls: DataFrame, zones: DataFrame, before: Step, after: Step = lambda df: df
) -> DataFrame:
    """Run the :func:`with_home_zone` join between two per-store steps that can share a shuffle."""

    def transform_and_join(
        polls_subset: DataFrame, zones_subset: DataFrame
    ) -> DataFrame:
        joined = before(polls_subset).join(zones_subset, "store_id", "left")
        return after(joined.fillna({"timezone_str": DEFAULT_ZONE}))

    return apply_per_key_with_lookup(
        polls, home_zones(zones), "store_id", transform_and_join
    )


def _apply_calendars(joined: DataFrame) -> DataFrame:
    local_hour = local_hour_number("timestamp_utc", F.col("timezone_str"))
    return (
        add_status_indicators(joined)
        .withColumn("timezone_str", F.explode("zones"))
        .withColumn("local_hour_number", evaluate_once(local_hour))
        .withColumn("matches", shifts_at(F.col("local_hour_number")))
        .filter("matches > 0")
        .drop("zones", "shifts_by_hour")
    )


def _count_shifts_by_weekday(hours: DataFrame, mode: MatchMode) -> DataFrame:
    """Return up to seven rows per store, each with a ``weekday`` struct of hourly shift counts."""
    opens, closes = mode.shift_bounds()
    counts_sql = ", ".join(
        f"count_if({hour * HOUR} BETWEEN opens AND closes)" for hour in range(24)
    )
    return (
        deduplicate_shifts(hours)
        .withColumns({"opens": opens, "closes": closes})
        .filter(
            F.col("day").between(0, 6) & (F.col("opens") + F.col("closes")).isNotNull()
        )
        .groupBy("store_id", "day")
        .agg(F.expr(f"array({counts_sql})").cast("array<int>").alias("shifts"))
        .select("store_id", F.struct("day", "shifts").alias("weekday"))
    )
