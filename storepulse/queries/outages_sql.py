"""DuckDB SQL equivalents of the queries in :mod:`storepulse.queries.outages`."""

from storepulse.queries import shared_sql as sql

_TIMELINE_CTES = f"{sql.STORED_POLLS_CTE}, {sql.timeline()}"

OUTAGE_RUNS_CTE = """runs AS (
    SELECT store_id,
           list(timestamp_utc ORDER BY timestamp_utc) FILTER (WHERE NOT is_active) AS polls,
           max(timestamp_utc) FILTER (WHERE is_active) AS ended_at
    FROM (
        SELECT *,
               sum(is_active::INT) OVER (PARTITION BY store_id ORDER BY timestamp_utc DESC) AS run
        FROM timeline)
    GROUP BY store_id, run HAVING NOT bool_and(is_active))"""

HOURLY_STATUS_GRID = f"""WITH {_TIMELINE_CTES},
grid AS (
    SELECT store_id, unnest(generate_series(
        date_trunc('hour', min(timestamp_utc)), max(timestamp_utc), INTERVAL 1 HOUR)) AS hour_utc
    FROM timeline GROUP BY store_id)
SELECT g.store_id, hour_utc, timestamp_utc AS last_poll_at,
       CASE WHEN hour_utc > timestamp_utc + INTERVAL 2 HOUR THEN 'unknown'
            WHEN is_active THEN 'active' ELSE 'inactive' END AS status
FROM grid g ASOF JOIN timeline t ON g.store_id = t.store_id AND hour_utc >= timestamp_utc"""

OUTAGE_EPISODES = f"""WITH {_TIMELINE_CTES}, {OUTAGE_RUNS_CTE}
SELECT store_id, polls[1] AS started_at, ended_at, len(polls) AS inactive_polls,
       (epoch_us(ended_at) - epoch_us(polls[1])) // 1000000 AS duration_seconds
FROM runs"""

STORE_RECOVERY_TIMES = f"""WITH {_TIMELINE_CTES}, {OUTAGE_RUNS_CTE},
outages AS (
    SELECT store_id, epoch_us(polls[1]) AS began, (epoch_us(ended_at) - began) / 6e7 AS minutes,
           (began - lag(began) OVER (PARTITION BY store_id ORDER BY began)) / 6e7 AS since_last
    FROM runs)
SELECT store_id, count(began) AS outages, avg(minutes) AS mean_recovery_minutes,
       median(minutes) AS median_recovery_minutes, max(minutes) AS max_recovery_minutes,
       avg(since_last) AS mean_minutes_between
FROM (SELECT DISTINCT store_id FROM timeline) LEFT JOIN outages USING (store_id) GROUP BY 1"""

PEAK_CONCURRENT_OUTAGES = f"""WITH {_TIMELINE_CTES}, {OUTAGE_RUNS_CTE},
steps AS (
    SELECT timestamp_utc AS t, 0 AS step FROM timeline
    UNION ALL SELECT polls[1], 1 FROM runs
    UNION ALL SELECT ended_at, -1 FROM runs WHERE ended_at IS NOT NULL),
levels AS (SELECT t, sum(sum(step)) OVER (ORDER BY t) AS down FROM steps GROUP BY t)
SELECT t::DATE AS poll_date, down::BIGINT AS peak_stores_down, t AS peak_at FROM levels
QUALIFY row_number() OVER (PARTITION BY t::DATE ORDER BY down DESC, t) = 1"""

ZONE_WIDE_INCIDENTS = f"""WITH {_TIMELINE_CTES}, {sql.PRIMARY_ZONES_CTE},
store_hours AS (
    SELECT {sql.PRIMARY_ZONE} AS timezone_str, store_id, date_trunc('hour', timestamp_utc) AS t,
           NOT arg_max(is_active, timestamp_utc) AS is_down
    FROM timeline LEFT JOIN home_zones USING (store_id) GROUP BY ALL),
bad_hours AS (
    SELECT timezone_str, t, {sql.count("is_down")} AS down,
           t - to_hours(row_number() OVER (PARTITION BY timezone_str ORDER BY t)) AS run
    FROM store_hours GROUP BY timezone_str, t HAVING down >= 3 AND 4 * down >= 3 * count(*))
SELECT timezone_str, min(t) AS started_at, max(t) + INTERVAL 1 HOUR AS ended_at,
       max(down) AS peak_stores_down, count(DISTINCT store_id) AS stores_affected
FROM bad_hours JOIN store_hours USING (timezone_str, t) WHERE is_down GROUP BY timezone_str, run"""

UNUSUAL_STORE_DAYS = f"""WITH {_TIMELINE_CTES},
store_days AS (
    SELECT store_id, timestamp_utc::DATE AS poll_date,
           count(DISTINCT hour(timestamp_utc)) FILTER (WHERE NOT is_active) AS down_hours
    FROM timeline GROUP BY ALL),
usual AS (
    SELECT store_id, median(down_hours) AS usual_hours FROM store_days
    GROUP BY 1 HAVING count(*) >= 7)
SELECT *, median(abs(down_hours - usual_hours)) OVER (PARTITION BY store_id) AS spread
FROM store_days JOIN usual USING (store_id)
QUALIFY down_hours - usual_hours >= 4 AND down_hours - usual_hours > 3 * spread"""

SHARED_FAILURE_GROUPS = f"""WITH RECURSIVE {sql.STORED_POLLS_CTE},
holdings AS (
    SELECT DISTINCT store_id AS node, timestamp_utc AS link FROM stored
    WHERE {sql.IS_INACTIVE} AND store_id IS NOT NULL
        AND timestamp_utc <> date_trunc('hour', timestamp_utc)),
{sql.CONNECTED_COMPONENTS_CTES}
SELECT node AS store_id, group_id, group_size FROM linked_groups WHERE group_size > 1"""
