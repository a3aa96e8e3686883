"""Tests that skew-safe operators return the same rows as their standard equivalents."""

import math
from collections import Counter
from random import Random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storepulse.operators.components import linked_groups
from storepulse.operators.intervals import merge_intervals, overlap_join
from storepulse.operators.medians import compute_exact_medians
from storepulse.operators.ordered import (
    LAST_NON_NULL,
    TOTAL,
    KeyedWindow,
    apply_in_key_order,
    with_time_slices,
)
from storepulse.operators.skew import hot_key_filter, lookup_join
from tests.building import (
    assert_rows,
    at,
    get_physical_plan,
    settings,
    table,
    collect_tuples,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where about a third of the keys are 0 and another third are null."""
    rng = Random(3)
    rows = [
        (rng.choice([0, None, rng.randrange(60)]), n, rng.choice([None, None, n % 17]))
        for n in range(1500)
    ]
    return table(spark, "key INT, n INT, value BIGINT", rows)


def max_partition_fraction(df) -> float:
    sizes = Counter(collect_tuples(df.select(F.spark_partition_id()))).values()
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_standard_join(spark, skewed, as_if_large, how):
    lookup_df = table(
        spark, "key INT, label STRING", [(0, "a"), (0, "b"), (5, "c"), (None, "d")]
    )
    assert_rows(
        lookup_join(skewed, lookup_df, ["key"], how),
        collect_tuples(skewed.join(lookup_df, "key", how)),
    )


def test_salted_lookup_join_spreads_hot_keys_across_partitions(
    spark, skewed, as_if_large
):
    lookup_df = table(spark, "key INT, label STRING", [(0, "a")])
    for hot_key_df in (skewed.filter("key = 0"), skewed.filter("key IS NULL")):
        assert max_partition_fraction(hot_key_df.join(lookup_df, "key", "left")) == 1
        assert (
            max_partition_fraction(lookup_join(hot_key_df, lookup_df, ["key"], "left"))
            < 0.5
        )


def test_lookup_join_broadcasts_only_small_tables(spark, skewed):
    small_df, large_df = (
        spark.range(n).select(F.col("id").cast("int").alias("key")) for n in (9, 10**9)
    )
    assert "_salt" not in get_physical_plan(
        lookup_join(skewed, small_df, ["key"], "left")
    )
    assert "SortMergeJoin" in get_physical_plan(
        lookup_join(skewed, large_df, ["key"], "left")
    )


def test_hot_key_is_detected_by_sampling(spark):
    id_col = F.col("id")
    df = spark.range(300_000).select(
        id_col, F.when(id_col % 3 == 0, 0).otherwise(id_col % 1000).alias("key")
    )
    assert_rows(df.filter(hot_key_filter(df, ["key"])).select("key").distinct(), [(0,)])

    hot_key_df = df.filter("key = 0")
    lookup_df = spark.range(1000).toDF("key")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        sizes = collect_tuples(
            lookup_join(hot_key_df, lookup_df, ["key"])
            .groupBy(F.spark_partition_id())
            .count()
        )
    assert len(sizes) > 2
    assert sum(size for _, size in sizes) == hot_key_df.count()


def analyse_in_key_order(input_df, width):
    def add_window_columns(df, window):
        df = window.with_next(window.with_previous(df, before="value"), after="value")
        df = window.with_preceding(df, LAST_NON_NULL, known=F.col("value"))
        return window.with_preceding(df, TOTAL, total=F.col("value"))

    def add_slices(df):
        return df.withColumn("slice", F.floor(F.col("n") / width))

    return apply_in_key_order(
        input_df, KeyedWindow(["key"], ["n"]), add_window_columns, add_slices
    )


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_sliced_windows_match_standard_windows(skewed, as_if_large, width):
    value_col = F.col("value")
    window = Window.partitionBy("key").orderBy("n")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        F.lag(value_col).over(window),
        F.lead(value_col).over(window),
        F.last(value_col, ignorenulls=True).over(preceding_window),
        F.zeroifnull(F.sum(value_col).over(preceding_window)),
    )
    assert_rows(analyse_in_key_order(skewed, width), collect_tuples(expected_df))


def test_sliced_window_spreads_hot_key_across_partitions(skewed, as_if_large):
    assert (
        max_partition_fraction(
            analyse_in_key_order(skewed.filter("key = 0"), 60).filter("total >= 0")
        )
        < 0.5
    )


def test_non_hot_keys_are_shuffled_once(skewed):
    assert get_physical_plan(analyse_in_key_order(skewed, 60)).count("Exchange") == 1


def test_oversized_time_slice_is_split(spark, as_if_large):
    burst_df = spark.range(4000).selectExpr("timestamp_micros(id) AS timestamp_utc")
    slices = [row[1] for row in sorted(collect_tuples(with_time_slices(burst_df)))]
    assert slices == sorted(slices) and max(map(slices.count, set(slices))) < 400


@pytest.mark.parametrize("values_per_sort", [1000, 10])
def test_exact_medians(spark, monkeypatch, values_per_sort):
    monkeypatch.setattr(
        "storepulse.operators.medians.MAX_VALUES_PER_SORT", values_per_sort
    )
    rng = Random(5)
    values_by_key = {
        "one": [2.5],
        "far apart": [-1e300, 1e-300],
        "ties": [1.0, 1.0, 2.0, 2.0],
        "close": [3 + rng.random() / 1e6 for _ in range(100)],
        "outliers": [-math.inf, 1e308, 1e9, *(rng.random() for _ in range(51))],
        "two heaps": [offset + rng.random() for offset in (0, 1e6) for _ in range(40)],
        "wide": [rng.gauss(0, 1000) for _ in range(301)],
    }
    rows = [
        (key, value)
        for key, values in values_by_key.items()
        for value in [*values, None]
    ]
    medians_df = compute_exact_medians(
        table(spark, "key STRING, value DOUBLE", rows), ["key"], "value"
    )
    assert_rows(
        medians_df, [(key, median(values)) for key, values in values_by_key.items()]
    )


def test_merges_adjacent_and_nested_intervals(spark):
    rows = [(1, 0, 10), (1, 2, 3), (1, 10, 12), (1, 13, 14), (1, 13, 14), (2, 5, 6)]
    merged_df = merge_intervals(
        table(spark, "key INT, a INT, b INT", rows), ["key"], "a", "b"
    )
    assert_rows(merged_df, [(1, 0, 12), (1, 13, 14), (2, 5, 6)])


def test_overlap_join_matches_brute_force(spark):
    rng = Random(9)

    def make_random_interval():
        start = rng.randrange(0, 120, 6)
        hours = (start, start + rng.choice([0, 6, 18, 24, 60]))
        return rng.choice([1, 1, 2, None]), *(
            at("2023-01-20", hours=hour) for hour in hours
        )

    spans, intervals = (
        [make_random_interval() for _ in range(size)] for size in (80, 20)
    )
    expected = [
        (store_id, max(start, opens_at), min(end, closes_at), opens_at, closes_at)
        for store_id, start, end in spans
        for other_store_id, opens_at, closes_at in intervals
        if store_id
        and store_id == other_store_id
        and max(start, opens_at) < min(end, closes_at)
    ]
    joined_df = overlap_join(
        table(spark, "store_id INT, begins TIMESTAMP, ends TIMESTAMP", spans),
        table(
            spark, "store_id INT, opens_at TIMESTAMP, closes_at TIMESTAMP", intervals
        ),
    )
    assert_rows(joined_df, expected)


def test_connected_components_handle_long_chains_and_high_degree_links(spark):
    chain = Random(7).sample(range(1000, 2000), 300)
    edges = [(node, link + step) for link, node in enumerate(chain) for step in (0, 1)]
    edges += [(node, -1) for node in range(500)] + [(5000, -2), (5000, -2)]
    components_df = linked_groups(table(spark, "node BIGINT, link BIGINT", edges))
    assert_rows(
        components_df,
        [(n, min(chain), 300) for n in chain] + [(n, 0, 500) for n in range(500)],
    )
