"""Interval merging and interval overlap joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.clock import DAY, time_bucket
from storepulse.operators.skew import lookup_join


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    *aggregates: Column,
    max_gap: int = 0,
) -> DataFrame:
    """Merge each key's numeric intervals that overlap or are at most ``max_gap`` apart.

    Uses a window partitioned by key, with no skew handling. Callers pre-aggregate to one row per
    key and time unit, so partition size is bounded by the time range rather than the data volume.
    """
    window = Window.partitionBy(*keys).orderBy(start)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        max_previous_end.isNull() | (F.col(start) - max_previous_end > max_gap),
        F.col(start),
    )
    return (
        df.withColumn("_opens", group_start)
        .withColumn("_merged", F.max("_opens").over(window))
        .groupBy(*keys, "_merged")
        .agg(F.max(end).alias(end), *aggregates)
        .withColumnRenamed("_merged", start)
    )


def overlap_join(spans: DataFrame, open_intervals: DataFrame) -> DataFrame:
    """Join each span to the overlapping open intervals of the same store.

    Each span (``begins`` to ``ends``) is clipped to the interval (``opens_at`` to ``closes_at``).
    An equi-join on store and UTC day limits comparisons to the few intervals on the span's own
    days. To avoid duplicates, a pair is kept only for the day on which its overlap begins.
    """
    intervals_by_day = _explode_by_day(open_intervals, "opens_at", "closes_at")
    overlap = {
        "begins": F.greatest("begins", "opens_at"),
        "ends": F.least("ends", "closes_at"),
    }
    return (
        lookup_join(
            _explode_by_day(spans, "begins", "ends"),
            intervals_by_day,
            ["store_id", "_day"],
        )
        .withColumns(overlap)
        .filter(
            (F.col("begins") < F.col("ends"))
            & (time_bucket("begins", DAY) == F.col("_day"))
        )
        .drop("_day")
    )


def _explode_by_day(df: DataFrame, start: str, end: str) -> DataFrame:
    days = F.sequence(time_bucket(start, DAY), time_bucket(end, DAY))
    return df.withColumn("_day", F.explode(days))
