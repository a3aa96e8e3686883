"""DuckDB SQL equivalents of the queries in :mod:`storepulse.queries.loading`."""

from storepulse.queries import shared_sql as sql


def _parse_integer(expr: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {sql_type}) END"


_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",\\r\\n]*)'
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?( UTC)?"
)

VALIDATED_LINES_CTES = f"""
split AS (
    SELECT *,
           CASE target_table WHEN 'store_status' THEN 3 WHEN 'menu_hours' THEN 4
                WHEN 'store_timezone' THEN 2 END AS width,
           list_transform(
               list_transform(
                   regexp_extract_all(',' || line, ',{_FIELD_PATTERN}', 1),
                   lambda raw: CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"')
                                    ELSE raw END),
               lambda text: CASE WHEN text NOT IN ('', 'NA', 'NULL') THEN text END) AS f
    FROM csv_lines WHERE line_no <> 1 AND line <> ''),
typed AS (
    SELECT *, {_parse_integer("f[1]", "BIGINT")} AS store_id, {_parse_integer("f[2]", "INT")} AS day,
           CASE WHEN regexp_full_match(f[3], '{_TIMESTAMP_PATTERN}')
                THEN TRY_CAST(replace(f[3], ' UTC', '') AS TIMESTAMP) END AS timestamp_utc
    FROM split),
checked AS (
    SELECT *, CASE
        WHEN width IS NULL THEN 'unknown_target'
        WHEN NOT regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') OR len(f) <> width
            THEN 'field_count'
        WHEN f[1] IS NOT NULL AND store_id IS NULL THEN 'bad_store_id'
        WHEN width = 4 AND f[2] IS NOT NULL AND day IS NULL THEN 'bad_day'
        WHEN width = 3 AND f[3] IS NOT NULL AND timestamp_utc IS NULL THEN 'bad_timestamp'
        END AS reason
    FROM typed)"""

LOAD_CTES = f"""{sql.STORED_POLLS_CTE}, {VALIDATED_LINES_CTES},
accepted AS (
    SELECT * FROM checked QUALIFY count(reason) OVER (PARTITION BY file_id, target_table) = 0),
added_polls AS (
    SELECT file_id, store_id, f[2] AS status, timestamp_utc FROM accepted a
    ANTI JOIN stored s ON s.store_id IS NOT DISTINCT FROM a.store_id
        AND s.timestamp_utc IS NOT DISTINCT FROM a.timestamp_utc
    WHERE target_table = 'store_status'
    QUALIFY row_number() OVER (
        PARTITION BY store_id, timestamp_utc ORDER BY file_id, f[2] NULLS FIRST) = 1),
added_hours AS (
    SELECT min(file_id) AS file_id, store_id, day, f[3] AS start_time_local, f[4] AS end_time_local
    FROM accepted a
    ANTI JOIN menu_hours s ON s.store_id IS NOT DISTINCT FROM a.store_id
        AND s.day IS NOT DISTINCT FROM a.day AND s.start_time_local IS NOT DISTINCT FROM f[3]
        AND s.end_time_local IS NOT DISTINCT FROM f[4]
    WHERE target_table = 'menu_hours' GROUP BY ALL),
added_zones AS (
    SELECT file_id, store_id, f[2] AS timezone_str FROM accepted a
    ANTI JOIN store_timezone s ON s.store_id IS NOT DISTINCT FROM a.store_id
    WHERE target_table = 'store_timezone'
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY file_id, f[2] NULLS FIRST) = 1),
added AS (
    SELECT file_id, 'store_status' AS target_table, count(*) AS n FROM added_polls GROUP BY 1
    UNION ALL SELECT file_id, 'menu_hours', count(*) FROM added_hours GROUP BY 1
    UNION ALL SELECT file_id, 'store_timezone', count(*) FROM added_zones GROUP BY 1),
ledger AS (
    SELECT file_id, target_table,
           CASE WHEN count(reason) > 0 THEN 'rejected' ELSE 'loaded' END AS outcome,
           count(line) AS data_lines, count(reason) AS bad_lines, coalesce(max(n), 0) AS rows_added
    FROM (SELECT DISTINCT file_id, target_table FROM csv_lines)
    LEFT JOIN checked USING (file_id, target_table) LEFT JOIN added USING (file_id, target_table)
    WHERE target_table IN ('store_status', 'menu_hours', 'store_timezone') GROUP BY ALL),
sizes AS (
    SELECT 'store_status' AS target_table, count(*) AS rows_before FROM store_status
    UNION ALL SELECT 'menu_hours', count(*) FROM menu_hours
    UNION ALL SELECT 'store_timezone', count(*) FROM store_timezone)"""

LOAD_STORE_TABLES = f"WITH {LOAD_CTES} SELECT * FROM ledger"

LOAD_TABLES = f"""WITH {LOAD_CTES}
SELECT target_table, rows_before, (rows_before + coalesce(sum(n), 0))::BIGINT AS rows_after
FROM sizes LEFT JOIN added USING (target_table) GROUP BY target_table, rows_before"""

LOAD_POLLS_CSV = f"WITH {LOAD_CTES} SELECT * EXCLUDE (file_id) FROM added_polls"

LOAD_HOURS_CSV = f"""WITH {LOAD_CTES}
SELECT *, false AS added FROM menu_hours
UNION ALL SELECT * EXCLUDE (file_id), true FROM added_hours"""

LOAD_ZONES_CSV = f"""WITH {LOAD_CTES}
SELECT *, false AS added FROM store_timezone
UNION ALL SELECT * EXCLUDE (file_id), true FROM added_zones"""

QUARANTINE_CSV_LINES = f"""WITH {VALIDATED_LINES_CTES}
SELECT file_id, line_no, target_table, line, reason FROM checked WHERE reason IS NOT NULL"""

SCAN_CSV = f"""WITH {VALIDATED_LINES_CTES}
SELECT store_id, f[2] AS status, timestamp_utc FROM checked c
WHERE target_table = 'store_status' AND reason IS NULL
    AND line_no > (
        SELECT min(line_no) FROM csv_lines WHERE file_id = c.file_id AND trim(line) <> '')"""

CSV_TO_PUBLISHED_REPORT = f"""WITH {LOAD_CTES},
all_polls AS (FROM stored UNION ALL SELECT * EXCLUDE (file_id) FROM added_polls),
all_hours AS (FROM menu_hours UNION ALL SELECT * EXCLUDE (file_id) FROM added_hours),
all_zones AS (FROM store_timezone UNION ALL SELECT * EXCLUDE (file_id) FROM added_zones),
matches AS ({sql.matches("all_polls", "all_hours", "all_zones")})
{sql.report()}"""

MERGE_FEED_POLLS = f"""WITH {sql.STORED_POLLS_CTE}, {sql.FEED_CTE}, {sql.new_polls("status NULLS FIRST")}
SELECT *, false AS added FROM stored
UNION ALL SELECT * EXCLUDE (received_at), true FROM new_polls"""

INSERT_IF_ABSENT = MERGE_FEED_POLLS

LOAD_POLLS_INTO_DATABASE = f"""
SELECT timestamp_utc::DATE AS poll_date, count(*) AS row_count, {sql.count(sql.IS_ACTIVE)} AS active_rows,
       {sql.count("status IS NULL")} AS null_status_rows, count(DISTINCT store_id) AS stores,
       max(timestamp_utc) AS last_poll_at
FROM ({MERGE_FEED_POLLS}) GROUP BY 1"""

EXTRACT_PERIOD_POLLS = f"""WITH {sql.STORED_POLLS_CTE}
SELECT DISTINCT period, stored.* FROM stored, {sql.PERIOD_NAMES} WHERE {sql.IN_PERIOD}"""

SCAN_PERIOD = f"""WITH {sql.FEED_CTE}
SELECT DISTINCT store_id, status, timestamp_utc FROM feed WHERE {sql.IN_WEEK}"""

APPEND_TABLE = """
SELECT store_id AS store, day AS weekday, start_time_local AS opens, end_time_local AS closes
FROM menu_hours"""

SCAN_TABLE = "SELECT store_id, timezone_str FROM store_timezone"

# File counts vary between runs, so this query covers only the deterministic columns.
COMPACTED_POLL_COUNTS = f"""WITH {sql.STORED_POLLS_CTE}, {sql.FEED_CTE},
{sql.new_polls("received_at, status NULLS FIRST")}
SELECT timestamp_utc::DATE AS poll_date, count(*) AS row_count, {sql.count(sql.IS_ACTIVE)} AS active_rows,
       count(DISTINCT floor(epoch(received_at) / 21600)) AS loads
FROM (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM new_polls) GROUP BY 1"""
