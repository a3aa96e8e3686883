"""DuckDB SQL queries that reproduce the final results of :mod:`storepulse.queries.streams`."""

from storepulse.queries import shared_sql as sql
from storepulse.queries.loading_sql import LOAD_CTES
from storepulse.queries.outages_sql import OUTAGE_RUNS_CTE
from storepulse.queries.reports_sql import UPTIME_REPORT
from storepulse.queries.students_sql import REPLAY_STUDENT_REQUESTS
from storepulse.queries.weather_sql import WEATHER_AT_REQUEST_TIME

_ON_TIME_CTES = f"""{sql.FEED_CTE},
on_time AS (
    SELECT DISTINCT store_id, status, timestamp_utc FROM feed
    WHERE store_id IS NOT NULL AND received_at <= timestamp_utc + INTERVAL 2 HOUR)"""

STREAM_LOAD_POLLS = f"""WITH {sql.STORED_POLLS_CTE}, {sql.FEED_CTE},
{sql.new_polls("received_at, status NULLS FIRST")}
SELECT store_id, timestamp_utc, status, received_at FROM new_polls"""

STREAM_LOAD_CSV_FILES = f"""WITH {LOAD_CTES}
SELECT target_table, {sql.count("outcome = 'loaded'")} AS files_loaded,
       {sql.count("outcome = 'rejected'")} AS files_rejected,
       coalesce(sum(ledger.rows_added), 0)::BIGINT AS rows_added,
       (rows_before + coalesce(sum(ledger.rows_added), 0))::BIGINT AS table_rows
FROM sizes LEFT JOIN ledger USING (target_table) GROUP BY target_table, rows_before"""

STREAM_UPTIME_REPORT = UPTIME_REPORT

STREAM_HOURLY_STORE_COUNTS = f"""WITH {sql.FEED_CTE},
polls AS (
    SELECT store_id, status, timestamp_utc,
           min(received_at) > timestamp_utc + INTERVAL 2 HOUR AS is_late
    FROM feed WHERE store_id IS NOT NULL AND timestamp_utc IS NOT NULL GROUP BY 1, 2, 3)
SELECT store_id, date_trunc('hour', timestamp_utc) AS hour_start,
       {sql.count(f"NOT is_late AND {sql.IS_ACTIVE}")} AS active_polls,
       {sql.count(f"NOT is_late AND {sql.IS_INACTIVE}")} AS inactive_polls,
       {sql.count("NOT is_late")} - active_polls - inactive_polls AS other_polls,
       {sql.count("is_late")} AS late_polls
FROM polls GROUP BY 1, 2"""

STREAM_TRAILING_DAY_BY_ZONE = f"""WITH {_ON_TIME_CTES}, {sql.PRIMARY_ZONES_CTE}
SELECT {sql.PRIMARY_ZONE} AS timezone_str,
       date_trunc('hour', timestamp_utc) + to_hours(ahead) AS window_end,
       {sql.count(sql.IS_ACTIVE)} AS active_polls, {sql.count(sql.IS_INACTIVE)} AS inactive_polls,
       active_polls / count(*) AS availability
FROM on_time LEFT JOIN home_zones USING (store_id), range(1, 25) AS hours(ahead)
WHERE {sql.IS_ACTIVE} OR {sql.IS_INACTIVE} GROUP BY 1, 2"""

STREAM_CURRENT_STATUS = f"""WITH {sql.STORED_POLLS_CTE}, {sql.FEED_CTE},
{sql.timeline("(FROM stored UNION ALL BY NAME FROM feed)")}
SELECT store_id, if(arg_max(is_active, timestamp_utc), 'active', 'inactive') AS status,
       max(timestamp_utc) AS last_poll_at,
       max(timestamp_utc) FILTER (WHERE is_active) AS last_active_at
FROM timeline GROUP BY 1"""

STREAM_OUTAGE_ALERTS = f"""WITH {_ON_TIME_CTES}, {sql.timeline("on_time")}, {OUTAGE_RUNS_CTE}
SELECT store_id, polls[1] AS down_since, polls[3] AS raised_at, ended_at AS cleared_at
FROM runs WHERE len(polls) >= 3"""

STREAM_POLLING_SESSIONS = f"""WITH {_ON_TIME_CTES},
instants AS (
    SELECT store_id, timestamp_utc AS t, lag(t) OVER (PARTITION BY store_id ORDER BY t) AS previous
    FROM (SELECT DISTINCT store_id, timestamp_utc FROM on_time)),
numbered AS (
    SELECT *, {sql.count("t > previous + INTERVAL 3 HOUR")} OVER (PARTITION BY store_id ORDER BY t)
           AS breaks
    FROM instants)
SELECT store_id, min(t) AS first_poll_at, max(t) AS last_poll_at, count(*) AS polls
FROM numbered GROUP BY store_id, breaks"""

STREAM_STUDENT_REQUESTS = REPLAY_STUDENT_REQUESTS

STREAM_CITY_WEATHER = f"""
SELECT request_id, obs_id, observed_at, temperature FROM city_requests
LEFT JOIN (FROM ({WEATHER_AT_REQUEST_TIME}) WHERE observed_at >= requested_at - INTERVAL 1 HOUR)
    USING (request_id)"""
