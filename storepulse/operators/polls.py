"""Selecting status polls and reading their status."""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.periods import Period
from storepulse.operators.ordered import (
    KeyedWindow,
    apply_in_key_order,
    with_time_slices,
)

ACTIVE = "active"
INACTIVE = "inactive"

BY_STORE_AND_TIME = KeyedWindow(keys=["store_id"], order=["timestamp_utc"])

# What tells the polls of one store apart.
TIMESTAMP_COLUMNS = ("timestamp_utc",)


def filter_time_range(
    polls: DataFrame, first: str | datetime, last: str | datetime
) -> DataFrame:
    """The polls between two instants, both inclusive."""
    return polls.filter(Period.of_instants("range", first, last).contains())


def filter_date_range(
    polls: DataFrame, first: str | date, last: str | date
) -> DataFrame:
    """The polls of a range of UTC dates; the whole last day counts."""
    return polls.filter(Period.of_dates("range", first, last).contains())


def filter_date(polls: DataFrame, day: str | date) -> DataFrame:
    """The polls of one UTC date."""
    return filter_date_range(polls, day, day)


def add_status_indicators(polls: DataFrame) -> DataFrame:
    """Add ``status_active`` and ``status_inactive`` as 0 or 1. Any other status is neither."""
    status = F.col("status")
    return polls.withColumns(
        {
            f"status_{name}": status.eqNullSafe(name).cast("int")
            for name in (ACTIVE, INACTIVE)
        }
    )


def has_poll_key() -> Column:
    """Whether a poll names both its store and its instant."""
    return F.col("store_id").isNotNull() & F.col("timestamp_utc").isNotNull()


def filter_valid_polls(polls: DataFrame) -> DataFrame:
    """The placed polls that say exactly active or inactive, with that as ``is_active``."""
    return polls.filter(has_poll_key() & F.col("status").isin(ACTIVE, INACTIVE)).select(
        "store_id", "timestamp_utc", (F.col("status") == ACTIVE).alias("is_active")
    )


def store_timeline(polls: DataFrame) -> DataFrame:
    """:func:`up_or_down` with one row per store and instant; active wins a conflict."""
    return _deduplicate_by_timestamp(filter_valid_polls(polls))


def apply_per_store_timeline(
    polls: DataFrame, analyse: Callable[[DataFrame, KeyedWindow], DataFrame]
) -> DataFrame:
    """``analyse`` each store's :func:`store_timeline` in time order, however busy the store."""
    return apply_in_key_order(
        filter_valid_polls(polls),
        BY_STORE_AND_TIME,
        analyse,
        with_time_slices,
        _deduplicate_by_timestamp,
    )


def with_previous_poll(timeline: DataFrame, order: KeyedWindow) -> DataFrame:
    """An analysis that adds ``was_active`` and ``previous_at``, from the store's previous poll."""
    return order.with_previous(
        timeline, was_active="is_active", previous_at="timestamp_utc"
    )


def latest_poll_aggregates() -> list[Column]:
    """Aggregates for the latest of a group of :func:`up_or_down` rows; active wins a tie.

    They are named ``last_poll_at`` and ``is_active``. Time and status travel as one integer, which
    keeps the aggregation in a hash table, where the maximum of a struct would sort the input.
    """
    latest = F.max(F.unix_micros("timestamp_utc") * 2 + F.col("is_active").cast("long"))
    return [
        F.timestamp_micros(F.shiftright(latest, 1)).alias("last_poll_at"),
        (latest.bitwiseAND(1) == 1).alias("is_active"),
    ]


def status_name(is_active: Column) -> Column:
    """``is_active`` as the status text."""
    return F.when(is_active, ACTIVE).otherwise(INACTIVE)


def _deduplicate_by_timestamp(polls: DataFrame) -> DataFrame:
    return polls.groupBy("store_id", "timestamp_utc").agg(
        F.max("is_active").alias("is_active")
    )
