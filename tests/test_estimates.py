"""Tests that sketch estimates stay within their error bounds of the exact results."""

import math

import pytest

from storepulse.queries import estimates
from storepulse.queries import shared_sql as sql
from tests.building import collect_tuples
from tests.comparing import connect


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, query):
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def assert_quantiles(quantiles, probabilities, sorted_values):
    """Assert that each quantile estimate has a rank error of at most 0.5%."""
    n = len(sorted_values)
    for estimate, probability in zip(quantiles, probabilities, strict=True):
        min_rank = math.floor((probability - 0.005) * n)
        max_rank = math.ceil((probability + 0.005) * n) + 1
        assert (
            sorted_values[max(min_rank, 1) - 1]
            <= estimate
            <= sorted_values[min(max_rank, n) - 1]
        )


def test_distinct_store_counts_are_within_error_bounds(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        f"""WITH {sql.STORED_POLLS_CTE},
        placed AS (FROM stored WHERE store_id IS NOT NULL AND timestamp_utc IS NOT NULL)
        SELECT grain, start::DATE, count(DISTINCT store_id),
               count(DISTINCT store_id) FILTER (WHERE {sql.IS_INACTIVE})
        FROM (SELECT *, unnest(['day', 'week', 'all']) AS grain,
                     unnest([timestamp_utc, date_trunc('week', timestamp_utc),
                             (SELECT min(timestamp_utc) FROM placed)]) AS start FROM placed)
        GROUP BY ALL""",
    )
    actual = sorted(collect_tuples(estimates.approx_stores_down(spark, data_dir)))
    for estimate, exact in zip(actual, sorted(expected), strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.03)


def test_poll_interval_quantiles_are_within_error_bounds(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        f"""WITH {sql.STORED_POLLS_CTE}, {sql.PRIMARY_ZONES_CTE},
        instants AS (SELECT DISTINCT store_id, epoch_us(timestamp_utc) AS t FROM stored),
        gaps AS (SELECT *, t - lag(t) OVER (PARTITION BY store_id ORDER BY t) AS gap FROM instants)
        SELECT {sql.PRIMARY_ZONE}, list(gap / 1e6 ORDER BY gap) FROM gaps
        LEFT JOIN home_zones USING (store_id) WHERE store_id IS NOT NULL AND gap > 0 GROUP BY 1""",
    )
    actual = sorted(collect_tuples(estimates.approx_poll_intervals(spark, data_dir)))
    for (zone, count, *quantiles), (expected_zone, intervals) in zip(
        actual, sorted(expected), strict=True
    ):
        assert (zone, count) == (expected_zone, len(intervals))
        assert_quantiles(quantiles, (0.1, 0.5, 0.9, 0.99), intervals)


def test_feed_lateness_quantiles_are_within_error_bounds(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        f"""WITH {sql.FEED_CTE}
        SELECT epoch(date_trunc('hour', received_at)),
               list_sort(list((epoch_us(received_at) - epoch_us(timestamp_utc)) / 1e6))
        FROM feed WHERE timestamp_utc IS NOT NULL GROUP BY 1""",
    )
    actual = sorted(collect_tuples(estimates.approx_feed_lateness(spark, data_dir)))
    for (hour, count, late_count, *quantiles), (epoch_seconds, delays) in zip(
        actual, sorted(expected), strict=True
    ):
        assert (hour.timestamp(), count) == (epoch_seconds, len(delays))
        assert late_count == sum(delay > 7200 for delay in delays)
        assert_quantiles(quantiles, (0.5, 0.9, 0.99), delays)


def test_popular_cities_are_found_and_counted_exactly(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """SELECT lower(city), count(*) AS n FROM city_requests WHERE city IS NOT NULL
        GROUP BY 1 QUALIFY 200 * n >= sum(n) OVER ()""",
    )
    assert sorted(
        collect_tuples(estimates.approx_popular_cities(spark, data_dir))
    ) == sorted(expected)
