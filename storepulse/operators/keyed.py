"""Deduplication and insert-only merges by key."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse import jvm
from storepulse.functions.clock import DAY, time_bucket
from storepulse.schemas import TIMESTAMP

# The Bloom filter has one row per 64-bit word. Cap the keys per word to limit false positives.
BYTES_PER_WORD = 24
MAX_KEYS_PER_WORD = 32

# Maximum number of ranges in a time filter. Above this, ranges are merged across the shortest gaps.
MAX_TIME_RANGES = 16


def deduplicate_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in ``schema`` and drop exact duplicates. Other columns are ignored."""
    return df.select(*schema.names).distinct()


def find_new_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], prefer: Sequence[str] = ()
) -> DataFrame:
    """Return one row of ``batch`` for each key that is not in ``target``.

    Duplicates resolve to the first row in ascending order of ``prefer``, then the other columns,
    nulls first. Key comparison is null-safe, so rerunning after inserting the result finds nothing.

    Uses a single aggregation in which existing keys sort before new rows. Both sides are partially
    aggregated to one row per key before the only shuffle, however many duplicates a key has.
    """
    time_keys = [key for key in keys if batch.schema[key].dataType == TIMESTAMP]
    sort_columns = [
        *prefer,
        *(name for name in batch.columns if name not in (*keys, *prefer)),
    ]
    stored_keys = _prune_stored_keys(target.select(*keys), batch, time_keys).withColumn(
        "_is_new", F.lit(False)
    )
    return (
        batch.withColumn("_is_new", F.lit(True))
        .unionByName(stored_keys, allowMissingColumns=True)
        # Spark sorts fastest when the leading key has high cardinality.
        .groupBy(*time_keys, *(key for key in keys if key not in time_keys))
        .agg(F.min(F.struct("_is_new", *sort_columns)).alias("_winner"))
        .select(*keys, "_winner.*")
        .filter("_is_new")
        .select(*batch.columns)
    )


def insert_if_absent(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], prefer: Sequence[str] = ()
) -> DataFrame:
    """Return ``target`` plus one ``batch`` row per new key, with ``added`` flagging the inserts."""
    new_rows = find_new_rows(target, batch, keys, prefer).select(*target.columns)
    existing_rows = target.withColumn("added", F.lit(False))
    return existing_rows.unionByName(new_rows.withColumn("added", F.lit(True)))


def _prune_stored_keys(
    stored_keys: DataFrame, batch: DataFrame, time_keys: Sequence[str]
) -> DataFrame:
    """Filter ``stored_keys`` to those that may be in ``batch``, with no false negatives.

    Reads only the time range that the batch covers on each date, and null timestamps only if the
    batch has any. Then applies a Bloom filter of the batch's keys, sized to the broadcast
    threshold. The Bloom filter is skipped if the batch exceeds its capacity.
    """
    timestamp = F.col(time_keys[0]) if time_keys else F.lit(None).cast(TIMESTAMP)
    aggregates = (
        F.count("*"),
        F.unix_micros(F.min(timestamp)),
        F.unix_micros(F.max(timestamp)),
    )
    # Collects only one row per calendar date.
    daily_stats = batch.groupBy(time_bucket(timestamp, DAY)).agg(*aggregates).collect()
    stored_keys = stored_keys.filter(
        _in_time_ranges(timestamp, [row[2:] for row in daily_stats])
    )
    row_count = sum(row[1] for row in daily_stats)
    num_words = jvm.get_broadcast_threshold(batch.sparkSession) // BYTES_PER_WORD
    if row_count >= num_words * MAX_KEYS_PER_WORD:
        return stored_keys

    # Cast to common types, since equal values of different types can hash differently.
    common_schema = stored_keys.union(batch.select(*stored_keys.columns)).schema
    word_index, bitmask = _bloom_position(
        [F.col(key.name).cast(key.dataType) for key in common_schema], num_words
    )
    bloom_filter = batch.select(word_index.alias("_word"), bitmask.alias("_bits"))
    if row_count > num_words:
        bloom_filter = bloom_filter.groupBy("_word").agg(
            F.bit_or("_bits").alias("_bits")
        )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return stored_keys.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _bloom_position(keys: Sequence[Column], num_words: int) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of the two bits it sets in that word."""
    one = F.lit(1).cast("long")
    first_bit, second_bit = (
        F.call_function("shiftleft", one, F.hash(F.lit(seed), *keys)) for seed in (1, 2)
    )
    return F.pmod(F.xxhash64(*keys), num_words), first_bit.bitwiseOR(second_bit)


def _in_time_ranges(timestamp: Column, ranges: list[tuple]) -> Column:
    """Build a predicate for disjoint, inclusive microsecond ranges. A null range matches nulls."""
    non_null_ranges = sorted(
        time_range for time_range in ranges if time_range[0] is not None
    )
    predicates = [timestamp.isNull()] if len(non_null_ranges) < len(ranges) else []
    if non_null_ranges:
        gaps = [
            (previous[1], current[0]) for previous, current in pairwise(non_null_ranges)
        ]
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[
            : MAX_TIME_RANGES - 1
        ]
        bounds = sorted(
            [
                non_null_ranges[0][0],
                *(bound for gap in widest_gaps for bound in gap),
                non_null_ranges[-1][1],
            ]
        )
        timestamp_bounds = [F.timestamp_micros(F.lit(bound)) for bound in bounds]
        predicates += map(
            timestamp.between, timestamp_bounds[::2], timestamp_bounds[1::2]
        )
    return reduce(or_, predicates, F.lit(False))
