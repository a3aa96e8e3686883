"""DuckDB SQL equivalents of the queries in :mod:`storepulse.queries.availability`."""

from storepulse.queries import shared_sql as sql
from storepulse.queries.outages_sql import OUTAGE_RUNS_CTE
from storepulse.queries.report_steps_sql import PARSE_TIME_OF_DAY


def _merged(table: str, keys: str) -> str:
    """Build SQL that merges overlapping or adjacent intervals ``(a, b)`` per key.

    Uses a sweep line: a running count of the intervals open at each endpoint.
    """
    return f"""
        SELECT {keys}, point AS a, lead(point) OVER (PARTITION BY {keys} ORDER BY point) AS b
        FROM (
            SELECT {keys}, point, sum(step) AS change,
                   sum(sum(step)) OVER (PARTITION BY {keys} ORDER BY point) AS depth
            FROM (SELECT *, unnest([a, b]) AS point, unnest([1, -1]) AS step FROM {table})
            WHERE a < b GROUP BY {keys}, point)
        WHERE change <> 0 AND depth IN (0, change) QUALIFY depth > 0"""


_MERGED_SHIFTS_CTES = f"""
shifts AS (
    SELECT store_id, day, start_second AS s, if(end_second = 86399, 86400, end_second) AS e
    FROM ({PARSE_TIME_OF_DAY})
    WHERE store_id IS NOT NULL AND day BETWEEN 0 AND 6 AND start_second <> end_second),
day_pieces AS (
    SELECT store_id, day, s AS a, if(e < s, 86400, e) AS b FROM shifts
    UNION ALL SELECT store_id, (day + 1) % 7, 0, e FROM shifts WHERE e < s),
stretches AS ({_merged("day_pieces", "store_id, day")})"""


def _open_intervals_ctes(start: str, end: str) -> str:
    """Build the CTEs defining ``intervals``, each store's open intervals in epoch seconds.

    Uses 15-minute buckets because the UTC offset is constant within each one.
    """
    return f"""{_MERGED_SHIFTS_CTES}, {sql.PRIMARY_ZONES_CTE},
    zoned AS (
        SELECT s.*, {sql.PRIMARY_ZONE} AS zone FROM stretches s LEFT JOIN home_zones USING (store_id)),
    quarters AS (
        SELECT zone, epoch(t)::BIGINT AS utc_second, timezone(zone, timezone('UTC', t)) AS clock,
               isodow(clock) - 1 AS day, epoch(clock::TIME)::BIGINT AS local_second
        FROM (SELECT DISTINCT zone FROM zoned),
             range(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 15 MINUTE) AS grid(t)),
    utc_pieces AS (
        SELECT store_id, utc_second + greatest(z.a - local_second, 0) AS a,
               utc_second + least(z.b - local_second, 900) AS b
        FROM zoned z JOIN quarters USING (zone, day)),
    intervals AS ({_merged("utc_pieces", "store_id")})"""


NORMALIZE_BUSINESS_HOURS = f"""WITH {_MERGED_SHIFTS_CTES}
SELECT store_id, day, a AS start_second, b AS end_second FROM stretches"""

OPEN_INTERVALS_UTC = f"""WITH {_open_intervals_ctes("2022-10-24", "2023-01-30")}
SELECT store_id, make_timestamp(a * 1000000) AS opens_at, make_timestamp(b * 1000000) AS closes_at,
       b - a AS open_seconds
FROM intervals"""

TIME_WEIGHTED_UPTIME = f"""WITH {_open_intervals_ctes("2023-01-15", "2023-01-26")},
{sql.STORED_POLLS_CTE}, {sql.timeline()},
held AS (
    SELECT store_id, is_active, epoch_us(timestamp_utc) AS begins,
           epoch_us(least(timestamp_utc + INTERVAL 2 HOUR,
               lead(timestamp_utc) OVER (PARTITION BY store_id ORDER BY timestamp_utc))) AS ends
    FROM timeline),
overlap AS (
    SELECT store_id, is_active, least(ends, b * 1000000) - greatest(begins, a * 1000000) AS micros
    FROM held JOIN intervals USING (store_id) WHERE micros > 0),
measured AS (
    SELECT store_id, sum(micros) FILTER (WHERE is_active) AS up,
           sum(micros) FILTER (WHERE NOT is_active) AS down
    FROM overlap GROUP BY 1)
SELECT store_id, open_minutes, coalesce(up, 0) / 6e7 AS up_minutes,
       coalesce(down, 0) / 6e7 AS down_minutes
FROM (SELECT store_id, sum(b - a) / 60 AS open_minutes FROM intervals GROUP BY 1)
LEFT JOIN measured USING (store_id)"""

OUTAGE_BUSINESS_IMPACT = f"""WITH {_open_intervals_ctes("2023-01-15", "2023-01-26")},
{sql.STORED_POLLS_CTE}, {sql.timeline()}, {OUTAGE_RUNS_CTE},
overlap AS (
    SELECT store_id, polls[1] AS started_at, ended_at,
           least(epoch_us(ended_at), b * 1000000) - greatest(epoch_us(started_at), a * 1000000)
               AS micros
    FROM runs JOIN intervals USING (store_id) WHERE micros > 0)
SELECT store_id, started_at, ended_at, count(*) AS openings_hit, sum(micros) / 6e7 AS lost_minutes
FROM overlap GROUP BY ALL"""

LATE_OPENINGS = f"""WITH {_open_intervals_ctes("2023-01-14", "2023-02-10")},
{sql.STORED_POLLS_CTE}, {sql.timeline()},
found_down AS (
    SELECT store_id, make_timestamp(a * 1000000) AS opens_at,
           min(timestamp_utc) FILTER (WHERE is_active) AS up_at
    FROM timeline JOIN intervals USING (store_id)
    WHERE epoch_us(timestamp_utc) BETWEEN a * 1000000 AND b * 1000000 - 1
    GROUP BY store_id, a HAVING NOT arg_min(is_active, timestamp_utc)),
openings AS (
    SELECT f.* FROM found_down f
    ASOF JOIN timeline t ON f.store_id = t.store_id AND f.opens_at >= t.timestamp_utc
    WHERE NOT t.is_active AND opens_at < TIMESTAMP '2023-01-26')
SELECT *, (epoch_us(up_at) - epoch_us(opens_at)) / 6e7 AS minutes_late
FROM openings WHERE opens_at >= TIMESTAMP '2023-01-15'"""

DAILY_STORE_UPTIME = f"""WITH {sql.MATCHES_CTES}
SELECT store_id, local_time::DATE AS local_date, count(*) AS matches, {sql.UPTIME_AGGREGATES}
FROM matches GROUP BY ALL"""

REFRESH_DAILY_UPTIME = f"""WITH {sql.STORED_POLLS_CTE}, {sql.FEED_CTE},
{sql.new_polls("received_at, status NULLS FIRST")},
merged AS (FROM stored UNION ALL BY NAME FROM new_polls)
SELECT store_id, timestamp_utc::DATE AS poll_date, {sql.UPTIME_AGGREGATES},
       count(received_at) > 0 AS refreshed
FROM ({sql.matches("merged")}) GROUP BY ALL"""

TRAILING_WEEK_AVAILABILITY = f"""WITH {sql.MATCHES_CTES},
daily AS (
    SELECT store_id, timestamp_utc::DATE AS poll_date, {sql.UPTIME_AGGREGATES} FROM matches GROUP BY ALL),
pairs AS (
    SELECT store_id, a.poll_date, a.poll_date - b.poll_date AS age, b.uptime, b.downtime
    FROM daily a JOIN daily b USING (store_id) WHERE age BETWEEN 0 AND 13)
SELECT store_id, poll_date,
       (sum(uptime) FILTER (WHERE age < 7))::BIGINT AS uptime_7d,
       (sum(downtime) FILTER (WHERE age < 7))::BIGINT AS downtime_7d,
       uptime_7d / nullif(uptime_7d + downtime_7d, 0) AS availability,
       sum(uptime) FILTER (WHERE age >= 7)
           / nullif(sum(uptime + downtime) FILTER (WHERE age >= 7), 0) AS previous_availability
FROM pairs GROUP BY store_id, poll_date"""

WORST_STORES_BY_ZONE = f"""WITH {sql.MATCHES_CTES}
SELECT timezone_str,
       row_number() OVER (PARTITION BY timezone_str ORDER BY downtime DESC, uptime, store_id)::INT
           AS position,
       store_id, uptime, downtime
FROM (SELECT timezone_str, store_id, {sql.UPTIME_AGGREGATES} FROM matches WHERE {sql.IN_WEEK} GROUP BY ALL)
WHERE downtime > 0 QUALIFY position <= 10"""

DOWNTIME_BY_LOCAL_HOUR = f"""WITH {sql.MATCHES_CTES}
SELECT CASE grouping(timezone_str, day, local_hour)
           WHEN 0 THEN 'hour' WHEN 1 THEN 'weekday' WHEN 3 THEN 'zone' ELSE 'total' END AS level,
       timezone_str, day AS local_weekday, local_hour, count(DISTINCT store_id) AS stores,
       {sql.UPTIME_AGGREGATES}
FROM (SELECT *, hour(local_time)::INT AS local_hour FROM matches)
GROUP BY ROLLUP (timezone_str, day, local_hour) HAVING count(*) > 0"""
