"""Exact medians for arbitrarily large groups."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.operators.skew import lookup_join
from storepulse.session import written

BANDS = 256
MAX_VALUES_PER_SORT = 100_000


def compute_exact_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` of ``column`` for each key with a non-null value.

    For an even count, the median is the mean of the two middle values.

    Spark's built-in ``median`` holds all of a key's distinct values in one task's memory. This
    function instead counts the values and repeatedly buckets each key's value range until the one
    or two buckets containing the middle values are small. Only those buckets' values are sorted.
    """
    value = F.col(column)
    frequency = F.col("copies")
    count_below = F.col("below")
    value_counts = (
        df.filter(value.isNotNull())
        .groupBy(*keys, column)
        .agg(F.count("*").alias("copies"))
    )
    range_stats = (
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.count("*").alias("values"),
    )

    def filter_to_ranges(ranges: DataFrame) -> DataFrame:
        return lookup_join(value_counts, ranges, keys).filter(
            value.between(F.col("low"), F.col("high"))
        )

    def select_median_buckets(buckets: DataFrame, order_by: str) -> DataFrame:
        """Keep buckets containing the median rank, setting ``below`` to the preceding row count."""
        cumulative_count = F.sum(frequency).over(
            Window.partitionBy(*keys, count_below).orderBy(order_by)
        )
        ranked = buckets.withColumn("below", count_below + cumulative_count - frequency)
        return ranked.filter(
            F.col("half").between(count_below, count_below + frequency)
        )

    initial_ranks = (F.sum(frequency) / 2).alias("half"), F.lit(0).cast("long").alias(
        "below"
    )
    ranges = written(
        value_counts.groupBy(*keys).agg(*initial_ranks, *range_stats), "median-ranges"
    )
    is_large = F.col("values") > MAX_VALUES_PER_SORT
    while not ranges.filter(is_large).isEmpty():
        by_bucket = filter_to_ranges(ranges.filter(is_large)).groupBy(
            *keys, "half", count_below, _bucket_index(value)
        )
        narrowed = select_median_buckets(
            by_bucket.agg(F.sum(frequency).alias("copies"), *range_stats), "low"
        )
        ranges = written(
            ranges.filter(~is_large).union(narrowed[ranges.columns]), "median-ranges"
        )

    middle_values = select_median_buckets(filter_to_ranges(ranges), column)
    return middle_values.groupBy(*keys).agg(
        (F.min(value) / 2 + F.max(value) / 2).alias("median")
    )


def _bucket_index(value: Column) -> Column:
    """Return the bucket index of ``value`` between ``low`` and ``high``, which may be infinite."""
    max_float = sys.float_info.max
    scaled_value, scaled_low, scaled_high = (
        F.greatest(F.least(column, F.lit(max_float)), F.lit(-max_float)) / 2
        for column in (value, "low", "high")
    )
    return F.floor((scaled_value - scaled_low) / (scaled_high - scaled_low) * BANDS)
