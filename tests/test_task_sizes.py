"""Tests that task count, not task size, grows with the input, regardless of session partitions."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from storepulse import queries, schemas
from storepulse.operators import skew
from storepulse.operators.availability import downtime_by_local_hour
from storepulse.operators.calendars import match_polls
from storepulse.operators.matching import join_business_hours
from storepulse.operators.ordered import SLICE_SECONDS_CONF
from storepulse.operators.polls import apply_per_store_timeline, with_previous_poll
from storepulse.sources.tables import read_store_tables, read_table
from tests.building import (
    make_arrow_table,
    assert_rows,
    at,
    get_physical_plan,
    settings,
    collect_tuples,
)
from tests.comparing import assert_equals_sql, get_reference_sql

STORES = 80
POLLS_PER_STORE = 84
BUSY_POLLS = 5000
ROWS_PER_TASK = 500
SMALL_TASK_SETTINGS = {skew.ROWS_PER_TASK: str(ROWS_PER_TASK), skew.HOT_KEY_ROWS: "100"}
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

QUERIES = [
    "filter_business_hours",
    "join_business_hours",
    "infer_store_timezone",
    "downtime_by_local_hour",
    "trailing_week_availability",
    "status_counts",
    "hours_to_minutes",
    "daily_store_uptime",
    "refresh_daily_uptime",
    "poll_drop_reasons",
    "outage_episodes",
    "predict_poll_inactive",
    "store_recovery_times",
    "peak_concurrent_outages",
    "approx_poll_intervals",
    "sort_report",
]


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory):
    """Write tables for always-open stores polled hourly, plus hot store 0, polled every minute."""

    def make_poll(store_id, minute):
        status = "active" if (minute // 180 + store_id) % 4 else "inactive"
        return (
            store_id,
            status,
            at("2023-01-22", minutes=minute, microseconds=7919 * store_id),
        )

    hourly_polls = [
        make_poll(n + 1, 60 * hour)
        for n in range(STORES)
        for hour in range(POLLS_PER_STORE)
    ]
    store_ids = range(STORES + 1)
    tables = {
        "store_status": hourly_polls
        + [make_poll(0, minute) for minute in range(BUSY_POLLS)],
        "menu_hours": [
            (n, day, "00:00:00", "23:59:59") for n in store_ids for day in range(7)
        ],
        "store_timezone": [(n, "America/Denver") for n in store_ids],
        "status_feed": [(*make_poll(1, 30), at("2023-01-26"))],
    }
    data_dir = tmp_path_factory.mktemp("fleet")
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(schemas.TABLES[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def runs(request, spark, fleet_dir):
    """Map each selected query to a future that verifies its rows and returns tasks per stage."""
    session = spark.newSession()
    tracker = spark.sparkContext.statusTracker()
    for key, value in SMALL_TASK_SETTINGS.items():
        session.conf.set(key, value)

    def run_query(name):
        spark.sparkContext.setJobGroup(name, "with small tasks")
        query = queries.catalog()[name]
        if sql := get_reference_sql().get(name):
            assert_equals_sql(query(session, fleet_dir), fleet_dir, sql)
        else:
            assert_rows(
                query(session, fleet_dir), collect_tuples(query(spark, fleet_dir))
            )
        jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(name)))
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return [stage.numTasks for stage in stages if stage]

    selected_tests = (
        item for item in request.session.items if "runs" in item.fixturenames
    )
    query_names = [
        item.callspec.params["name"]
        for item in selected_tests
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture
def small_tasks(spark):
    with settings(spark, SMALL_TASK_SETTINGS):
        yield


def assert_small_tasks(df, expected_count):
    """Assert ``df`` has ``expected_count`` rows and no partition exceeds ``2 * ROWS_PER_TASK``."""
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == expected_count
    assert max(partition_sizes) <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_match_polls_limits_partition_size(spark, fleet_dir, small_tasks, threshold):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        matched_df = match_polls(*read_store_tables(spark, fleet_dir))
        assert_small_tasks(matched_df, STORES * POLLS_PER_STORE + BUSY_POLLS)


def test_skips_repartition_when_secondary_key_is_also_skewed(spark, small_tasks):
    df = spark.range(5000).selectExpr(
        "0 AS key", "id AS n", "least(id, 10) AS mostly_ten"
    )
    assert skew.estimate_skew(df, ["key"], ["n"]).finer_tasks == 10
    assert skew.estimate_skew(df, ["key"], ["mostly_ten"]).finer_tasks == 1


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_join_business_hours_limits_partition_size(
    spark, fleet_dir, small_tasks, threshold
):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        joined_df = join_business_hours(*read_store_tables(spark, fleet_dir))
        assert_small_tasks(joined_df, STORES * POLLS_PER_STORE + BUSY_POLLS)


def test_timeline_ordering_limits_partition_size(spark, fleet_dir, small_tasks):
    polls_df = read_table(spark, fleet_dir, "store_status")
    with settings(spark, {SLICE_SECONDS_CONF: "3600"}):
        timeline_df = apply_per_store_timeline(polls_df, with_previous_poll)
    expected_count = STORES * (POLLS_PER_STORE - 1) + BUSY_POLLS - 1
    assert_small_tasks(timeline_df.filter("previous_at IS NOT NULL"), expected_count)


def test_non_broadcast_lookup_join_limits_partition_size(spark, small_tasks):
    df = spark.range(10_000).selectExpr("id % 1000 AS key", "id")
    lookup_df = spark.range(1000).toDF("key")
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        joined_df = skew.lookup_join(
            df, lookup_df, ["key"], tasks=skew.estimate_task_count(df)
        )
        assert_small_tasks(joined_df, 10_000)


def test_store_aggregation_reuses_partitioning_from_poll_matching(
    spark, fleet_dir, small_tasks
):
    polls_df, hours_df, zones_df = read_store_tables(spark, fleet_dir)
    plan = get_physical_plan(
        downtime_by_local_hour(polls_df.filter("store_id > 0"), hours_df, zones_df)
    )
    plan_above_poll_scan = plan[: plan.index("FileScan")]
    assert plan_above_poll_scan.count("Exchange hashpartitioning(store_id") == 1
