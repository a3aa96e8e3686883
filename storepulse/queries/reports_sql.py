"""DuckDB SQL equivalents of the queries in :mod:`storepulse.queries.reports`."""

from storepulse.queries import shared_sql as sql


def _rolling_reports(start_time: str, end_time: str) -> str:
    week_start = "t - to_days(isodow(t)::INT + 6)"
    hour_series = f"generate_series(TIMESTAMP '{start_time}', TIMESTAMP '{end_time}', INTERVAL 1 HOUR) AS hours(t)"
    report_query = sql.report(
        week=f"timestamp_utc BETWEEN {week_start} AND {week_start} + INTERVAL 6 DAY",
        day="timestamp_utc BETWEEN t - INTERVAL 24 HOUR AND t",
        hour="timestamp_utc BETWEEN t - INTERVAL 1 HOUR AND t",
        keys="strftime(t, '%Y%m%d-%H0000') AS report_id, store_id",
        source=f"matches, {hour_series}",
    )
    return f"WITH {sql.MATCHES_CTES} {report_query}"


UPTIME_REPORT = f"WITH {sql.MATCHES_CTES} {sql.report()}"
UPTIME_REPORT_FROM_DATABASE = UPTIME_REPORT
UPTIME_REPORT_TYPED_HOURS = UPTIME_REPORT
WRITE_REPORT_CSV = UPTIME_REPORT

UPTIME_REPORT_AS_WRITTEN = f"""WITH {sql.STORED_POLLS_CTE}, matches AS ({sql.matches(legacy=True)})
{sql.report()}"""

LATEST_REPORT = _rolling_reports("2023-01-25 07:00", "2023-01-25 07:00")
UPTIME_REPORT_ROLLING = f"SELECT * EXCLUDE (report_id) FROM ({LATEST_REPORT})"
PUBLISH_LATEST_REPORT = _rolling_reports("2023-01-25 08:00", "2023-01-25 08:00")
HOURLY_REPORT_BACKFILL = _rolling_reports("2023-01-22 00:00", "2023-01-25 23:00")

REPORT_CHANGES = f"""
SELECT store_id,
       CASE WHEN a.report_id IS NULL THEN 'entered' WHEN b.report_id IS NULL THEN 'left'
            WHEN b.downtime_last_day > a.downtime_last_day THEN 'worse'
            WHEN b.downtime_last_day < a.downtime_last_day THEN 'better' END AS change,
       a.downtime_last_day AS downtime_before, b.downtime_last_day AS downtime_after
FROM ({_rolling_reports("2023-01-24 07:00", "2023-01-24 07:00")}) a
FULL JOIN ({LATEST_REPORT}) b USING (store_id) WHERE change IS NOT NULL"""

PERIOD_UPTIME = f"""WITH {sql.MATCHES_CTES}
SELECT store_id, period, if(period = 'hour', 'minutes', 'hours') AS unit, count(*) AS matches,
       {sql.count(sql.IS_ACTIVE)} * if(period = 'hour', 60, 1) AS uptime,
       {sql.count(sql.IS_INACTIVE)} * if(period = 'hour', 60, 1) AS downtime
FROM matches, {sql.PERIOD_NAMES} WHERE {sql.IN_PERIOD} GROUP BY store_id, period"""

EXPORT_REPORT_CSV = f"""
SELECT 1::BIGINT AS line_no,
       'store_id,uptime_last_week(in hours),downtime_last_week(in hours),'
       || 'uptime_last_day(in hours),downtime_last_day(in hours),'
       || 'uptime_last_hour(in minutes),downtime_last_hour(in minutes)' AS line
UNION ALL
SELECT row_number() OVER (ORDER BY store_id) + 1,
       concat_ws(',', store_id, uptime_last_week, downtime_last_week, uptime_last_day,
                 downtime_last_day, uptime_last_hour, downtime_last_hour)
FROM ({UPTIME_REPORT})"""

LOCALIZE_POLLS = f"""WITH {sql.STORED_POLLS_CTE}
SELECT *, isodow(local_time)::INT - 1 AS local_weekday, hour(local_time)::INT AS local_hour,
       if({sql.IS_ACTIVE}, 1, 0) AS status_active, if({sql.IS_INACTIVE}, 1, 0) AS status_inactive
FROM ({sql.localized_polls()})"""

BUSINESS_HOUR_POLLS = (
    f"WITH {sql.MATCHES_CTES} SELECT * EXCLUDE (local_time) FROM matches"
)
