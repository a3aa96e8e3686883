"""Tests that results stay correct when some tasks are recomputed and other task output is reused.

Spark recovers from executor loss this way. A plan with nondeterministic partitioning then
drops some rows and duplicates others.
"""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tests.building import collect_tuples


def collect_before_and_after_shuffle_loss(df: DataFrame) -> tuple[list[str], list[str]]:
    """Collect ``df``, unregister every other map output in each shuffle, and collect it again.

    Rows are returned as strings so that NaN values compare equal.
    """
    sc = df.sparkSession.sparkContext._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    first_shuffle_id = sc.newShuffleId()
    # Add a shuffle so that the query's own final stage is also only partially recomputed.
    shuffled_df = df.repartition(2, F.xxhash64(*df.columns))
    before = sorted(map(repr, collect_tuples(shuffled_df)))
    for shuffle_id in filter(
        tracker.containsShuffle, range(first_shuffle_id, sc.newShuffleId())
    ):
        map_statuses = list(tracker.shuffleStatuses().apply(shuffle_id).mapStatuses())
        for map_index in range(0, len(map_statuses), 2):
            tracker.unregisterMapOutput(
                shuffle_id, map_index, map_statuses[map_index].location()
            )
    return before, sorted(map(repr, collect_tuples(shuffled_df)))


def test_shuffle_loss_corrupts_results_with_nondeterministic_partitioning(spark):
    random_salt = F.expr("java_method('java.lang.Math', 'random')")
    salted_df = spark.range(0, 1000, numPartitions=4).withColumn("salt", random_salt)
    before, after = collect_before_and_after_shuffle_loss(
        salted_df.repartition(4, "salt").drop("salt")
    )
    assert before != after
