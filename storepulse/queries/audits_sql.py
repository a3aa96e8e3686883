"""DuckDB SQL equivalents of the queries in :mod:`storepulse.queries.audits`."""

from storepulse.queries import shared_sql as sql
from storepulse.queries.report_steps_sql import PARSE_TIME_OF_DAY

_STORES_CTE = """stores AS (
    SELECT store_id FROM (
        SELECT store_id FROM store_status UNION SELECT store_id FROM menu_hours
        UNION SELECT store_id FROM store_timezone)
    WHERE store_id IS NOT NULL)"""

STORE_SETUP_AUDIT = f"""WITH {_STORES_CTE},
zones AS (SELECT DISTINCT * FROM store_timezone),
shifts AS (
    SELECT DISTINCT *,
           coalesce(day BETWEEN 0 AND 6 AND start_second + end_second >= 0, false) AS is_good
    FROM ({PARSE_TIME_OF_DAY})),
daytime AS (SELECT * FROM shifts WHERE is_good AND start_second <= end_second),
overlapping AS (
    SELECT a.* FROM daytime a SEMI JOIN daytime b
        ON a.store_id = b.store_id AND a.day = b.day
        AND a.start_second <= b.end_second AND b.start_second <= a.end_second
        AND (a.start_second <> b.start_second OR a.end_second <> b.end_second))
SELECT store_id,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM store_status) WHERE store_id = s.store_id)
        AS polls,
    (SELECT count(*) FROM zones WHERE store_id = s.store_id) AS zone_rows,
    (SELECT count(*) FROM zones WHERE store_id = s.store_id AND timezone_str IS NULL) AS null_zones,
    (SELECT count(*) FROM zones WHERE store_id = s.store_id AND NOT {sql.IS_IANA}) AS unknown_zones,
    (SELECT count(*) FROM shifts WHERE store_id = s.store_id) AS shifts,
    (SELECT count(*) FROM shifts WHERE store_id = s.store_id AND NOT is_good) AS bad_shifts,
    (SELECT count(*) FROM shifts
     WHERE store_id = s.store_id AND is_good AND end_second < start_second) AS overnight_shifts,
    (SELECT count(*) FROM overlapping WHERE store_id = s.store_id) AS overlapping_shifts
FROM stores s"""

POLL_DROP_REASONS = f"""WITH {sql.STORED_POLLS_CTE},
counted AS (SELECT *, count(*) AS copies FROM stored GROUP BY ALL),
shifts AS (SELECT DISTINCT * FROM ({PARSE_TIME_OF_DAY}) WHERE start_second + end_second >= 0),
judged AS (
    SELECT p.store_id, status, timestamp_utc, copies, count(local_time) AS known_zones,
           count(day) AS shifts,
           {sql.count("hour(local_time) * 3600 BETWEEN start_second AND end_second")} AS matches
    FROM ({sql.localized_polls("counted")}) p
    LEFT JOIN shifts h ON h.store_id = p.store_id AND day = isodow(local_time) - 1
    GROUP BY ALL),
fates AS (
    SELECT timestamp_utc, 1 AS n, CASE
        WHEN store_id IS NULL OR timestamp_utc IS NULL THEN 'incomplete'
        WHEN known_zones = 0 THEN 'unknown_zone'
        WHEN shifts = 0 THEN 'no_shift'
        WHEN matches = 0 THEN 'outside_hours'
        WHEN status IS NULL OR status NOT IN ('active', 'inactive') THEN 'other_status'
        WHEN matches = 1 THEN 'counted_once' ELSE 'counted_repeatedly' END AS fate
    FROM judged
    UNION ALL SELECT timestamp_utc, copies - 1, 'repeat' FROM counted WHERE copies > 1)
SELECT timestamp_utc::DATE AS poll_date, fate, sum(n)::BIGINT AS row_count
FROM fates GROUP BY ALL"""

STORES_MISSING_FROM_REPORT = f"""WITH {sql.MATCHES_CTES}, {_STORES_CTE},
polled AS (
    SELECT store_id, period, count(*) AS n FROM (SELECT DISTINCT * FROM stored), {sql.PERIOD_NAMES}
    WHERE {sql.IN_PERIOD} GROUP BY ALL),
unmatched AS (
    SELECT store_id, period FROM stores, {sql.PERIOD_NAMES}
    EXCEPT SELECT store_id, period FROM matches, {sql.PERIOD_NAMES} WHERE {sql.IN_PERIOD})
SELECT store_id, period, coalesce(n, 0) AS polls,
       CASE WHEN n IS NULL THEN 'not_polled'
            WHEN store_id IN (SELECT store_id FROM menu_hours) THEN 'no_match'
            ELSE 'no_hours' END AS reason
FROM unmatched LEFT JOIN polled USING (store_id, period)"""

REPORT_MODE_COMPARISON = f"""WITH {sql.MATCHES_CTES},
both_modes AS (
    SELECT *, false AS is_old FROM matches
    UNION ALL SELECT *, true FROM ({sql.matches(legacy=True)}))
SELECT store_id,
       {sql.count(f"NOT is_old AND {sql.IS_ACTIVE}")} AS uptime,
       {sql.count(f"NOT is_old AND {sql.IS_INACTIVE}")} AS downtime,
       {sql.count(f"is_old AND {sql.IS_ACTIVE}")} AS old_uptime,
       {sql.count(f"is_old AND {sql.IS_INACTIVE}")} AS old_downtime,
       uptime <> old_uptime OR downtime <> old_downtime AS differs
FROM both_modes WHERE {sql.IN_WEEK} GROUP BY store_id"""

LATE_POLL_RESTATEMENT = f"""WITH {sql.MATCHES_CTES}, {sql.FEED_CTE}, {sql.new_polls("status NULLS FIRST")},
merged AS (FROM stored UNION ALL SELECT * EXCLUDE (received_at) FROM new_polls),
published AS (SELECT store_id, {sql.UPTIME_AGGREGATES} FROM matches WHERE {sql.IN_WEEK} GROUP BY 1),
restated AS (
    SELECT store_id, {sql.UPTIME_AGGREGATES} FROM ({sql.matches("merged")}) WHERE {sql.IN_WEEK} GROUP BY 1)
SELECT store_id, coalesce(p.uptime, 0) AS uptime_before, coalesce(p.downtime, 0) AS downtime_before,
       r.uptime AS uptime_after, r.downtime AS downtime_after
FROM restated r LEFT JOIN published p USING (store_id)
WHERE uptime_before <> uptime_after OR downtime_before <> downtime_after"""

CONFLICTING_POLLS = f"""WITH {sql.STORED_POLLS_CTE}, {sql.FEED_CTE}
SELECT store_id, timestamp_utc, count(DISTINCT [status]) AS statuses,
       count(DISTINCT [status]) FILTER (WHERE received_at IS NULL) AS stored_statuses,
       count(DISTINCT [status]) FILTER (WHERE received_at IS NOT NULL) AS feed_statuses,
       {sql.count(sql.IS_ACTIVE)} > 0 AND {sql.count(sql.IS_INACTIVE)} > 0 AS up_and_down
FROM (FROM stored UNION ALL BY NAME FROM feed)
WHERE store_id IS NOT NULL AND timestamp_utc IS NOT NULL GROUP BY ALL HAVING statuses > 1"""

POLL_GAPS = f"""WITH {sql.STORED_POLLS_CTE},
instants AS (
    SELECT DISTINCT store_id, timestamp_utc FROM stored
    WHERE store_id IS NOT NULL AND timestamp_utc IS NOT NULL),
pairs AS (
    SELECT store_id, timestamp_utc AS gap_start, max(timestamp_utc) OVER () AS newest,
           lead(timestamp_utc) OVER (PARTITION BY store_id ORDER BY timestamp_utc) AS next_poll
    FROM instants)
SELECT store_id, gap_start, coalesce(next_poll, newest) AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
       next_poll IS NULL AS ongoing
FROM pairs WHERE gap_end > gap_start + INTERVAL 3 HOUR"""
