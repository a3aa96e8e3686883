"""Late-data handling and bounded-state deduplication for the live poll feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.clock import HOUR, MICROS, micros_between
from storepulse.operators.polls import has_poll_key

ALLOWED_LATENESS = 2 * HOUR

# Maximum number of salt buckets in the first deduplication stage.
DEDUP_BUCKETS = 256


def is_late() -> Column:
    """Return whether a row arrived more than ``ALLOWED_LATENESS`` after its event time."""
    return micros_between("timestamp_utc", "received_at") > ALLOWED_LATENESS * MICROS


def on_time(feed_df: DataFrame) -> DataFrame:
    """Keep rows that have a store ID and timestamp and are not late."""
    return feed_df.filter(has_poll_key() & ~is_late())


def deduplicate_on_time(feed_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Drop late rows and deduplicate the stream by ``key_cols``, which must include the timestamp.

    With only an event-time watermark, a single future-dated poll would advance it and cause valid
    polls to be dropped. Spark uses the minimum watermark in a query, so a second watermark on
    arrival time, from a branch that emits no rows, caps it. The feed must be in arrival order.

    A single ``dropDuplicates`` would shuffle all duplicates of a row to one task, so a first stage
    salts the key by input partition. The salt does not affect the result.
    """
    delay = f"{ALLOWED_LATENESS + 1} seconds"
    polls_df = on_time(feed_df).withWatermark("timestamp_utc", delay)
    arrival_watermark_df = feed_df.withWatermark("received_at", delay).filter(
        "received_at IS NULL"
    )
    return (
        polls_df.unionByName(arrival_watermark_df)
        .withColumn("group", F.spark_partition_id() % DEDUP_BUCKETS)
        .dropDuplicates([*key_cols, "group"])
        .drop("group")
        .dropDuplicates(list(key_cols))
    )


def compute_batch_watermark(batch_df: DataFrame) -> Column:
    """Return the earliest event time an on-time poll can have after this non-empty batch."""
    (max_arrival_micros,) = batch_df.agg(F.unix_micros(F.max("received_at"))).first()
    return F.timestamp_micros(F.lit(max_arrival_micros - ALLOWED_LATENESS * MICROS))
