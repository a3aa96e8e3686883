"""DuckDB SQL equivalents of the queries in :mod:`storepulse.queries.report_steps`."""

from storepulse.queries import shared_sql as sql
from storepulse.queries.reports_sql import LOCALIZE_POLLS, UPTIME_REPORT

FILTER_TIME_RANGE = (
    f"WITH {sql.STORED_POLLS_CTE} SELECT * FROM stored WHERE {sql.IN_HOUR}"
)
FILTER_DATE_RANGE = (
    f"WITH {sql.STORED_POLLS_CTE} SELECT * FROM stored WHERE {sql.IN_WEEK}"
)
FILTER_DATE = f"WITH {sql.STORED_POLLS_CTE} SELECT * FROM stored WHERE {sql.IN_DAY}"
DISTINCT_ROWS = f"WITH {sql.STORED_POLLS_CTE} SELECT DISTINCT * FROM stored"

STATUS_INDICATORS = f"""WITH {sql.STORED_POLLS_CTE}
SELECT *, if({sql.IS_ACTIVE}, 1, 0) AS status_active, if({sql.IS_INACTIVE}, 1, 0) AS status_inactive
FROM stored"""

DEFAULT_TIMEZONE = """
SELECT store_id, coalesce(timezone_str, 'America/Chicago') AS timezone_str FROM store_timezone"""

JOIN_TIMEZONES = f"""WITH {sql.STORED_POLLS_CTE}
SELECT * EXCLUDE (local_time), {sql.IS_IANA} AS known_zone FROM ({sql.localized_polls()})"""

TO_LOCAL_TIME = f"WITH {sql.STORED_POLLS_CTE} {sql.localized_polls()}"

LOCAL_WEEKDAY = f"""
SELECT timezone_str, local_weekday, count(*) AS polls FROM ({LOCALIZE_POLLS}) GROUP BY ALL"""

LOCAL_HOUR = f"""
SELECT timezone_str, local_hour, count(*) AS polls FROM ({LOCALIZE_POLLS}) GROUP BY ALL"""

PARSE_TIME_OF_DAY = f"""
SELECT *, {sql.seconds_of_day("start_time_local")} AS start_second,
       {sql.seconds_of_day("end_time_local")} AS end_second
FROM menu_hours"""

JOIN_BUSINESS_HOURS = f"""
SELECT p.store_id, status, timestamp_utc, timezone_str, day, local_hour,
       start_second AS opens, end_second AS closes
FROM ({LOCALIZE_POLLS}) p
JOIN (SELECT DISTINCT * FROM ({PARSE_TIME_OF_DAY})) h
    ON h.store_id = p.store_id AND day = local_weekday"""

FILTER_BUSINESS_HOURS = f"""
SELECT * FROM ({JOIN_BUSINESS_HOURS}) WHERE local_hour * 3600 BETWEEN opens AND closes"""

STATUS_COUNTS = f"""WITH {sql.MATCHES_CTES}
SELECT store_id, count(*) AS matches, {sql.UPTIME_AGGREGATES} FROM matches GROUP BY 1"""

HOURS_TO_MINUTES = f"""
SELECT store_id, uptime * 60 AS uptime_minutes, downtime * 60 AS downtime_minutes
FROM ({STATUS_COUNTS})"""

LABEL_PERIOD = f"""WITH {sql.MATCHES_CTES}
SELECT store_id, {sql.count(sql.IS_ACTIVE)} AS "uptime_last_week(in hours)",
       {sql.count(sql.IS_INACTIVE)} AS "downtime_last_week(in hours)"
FROM matches WHERE {sql.IN_WEEK} GROUP BY 1"""

JOIN_PERIODS = f"""
SELECT store_id,
       uptime_last_week AS "uptime_last_week(in hours)",
       downtime_last_week AS "downtime_last_week(in hours)",
       uptime_last_day AS "uptime_last_day(in hours)",
       downtime_last_day AS "downtime_last_day(in hours)",
       uptime_last_hour AS "uptime_last_hour(in minutes)",
       downtime_last_hour AS "downtime_last_hour(in minutes)"
FROM ({UPTIME_REPORT})"""

SORT_REPORT = f"{UPTIME_REPORT} ORDER BY store_id"

TRAILING_BOUNDS = f"""WITH {sql.FEED_CTE}
SELECT *, date_trunc('hour', received_at) - INTERVAL 1 HOUR AS hour_from,
       date_trunc('hour', received_at) - INTERVAL 24 HOUR AS day_from,
       date_trunc('hour', received_at) AS until
FROM feed"""

PREVIOUS_WEEK_BOUNDS = f"""WITH {sql.FEED_CTE}
SELECT *, date_trunc('hour', received_at) - to_days(isodow(received_at)::INT + 6) AS week_from,
       week_from + INTERVAL 6 DAY AS week_until,
       coalesce(timestamp_utc BETWEEN week_from AND week_until, false) AS restates_week
FROM feed"""
