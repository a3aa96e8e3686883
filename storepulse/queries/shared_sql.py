"""Common table expressions (CTEs) and fragments shared by the DuckDB SQL queries.

The SQL favors readability over scalability. Timestamps are returned as timezone-naive UTC.
"""


def utc(column: str) -> str:
    """Build an expression converting a timestamp to naive UTC, regardless of session time zone."""
    return f"make_timestamp(epoch_us({column}))"


def seconds_of_day(column: str) -> str:
    """Build an expression parsing ``HH:mm:ss`` to seconds since midnight, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({column}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        THEN epoch(TRY_CAST({column} AS TIME))::INT END"""


def count(condition: str) -> str:
    """Build an aggregate counting the rows that satisfy ``condition``."""
    return f"count(*) FILTER (WHERE {condition})"


IS_ACTIVE = "status = 'active'"
IS_INACTIVE = "status = 'inactive'"
UPTIME_AGGREGATES = f"{count(IS_ACTIVE)} AS uptime, {count(IS_INACTIVE)} AS downtime"

IN_WEEK = "timestamp_utc::DATE BETWEEN DATE '2023-01-15' AND DATE '2023-01-25'"
IN_DAY = "timestamp_utc::DATE = DATE '2023-01-22'"
IN_HOUR = "timestamp_utc BETWEEN TIMESTAMP '2023-01-25 06:00' AND TIMESTAMP '2023-01-25 07:00'"
PERIOD_NAMES = "(VALUES ('week'), ('day'), ('hour')) AS periods(period)"
IN_PERIOD = f"CASE period WHEN 'week' THEN {IN_WEEK} WHEN 'day' THEN {IN_DAY} ELSE {IN_HOUR} END"

STORED_POLLS_CTE = f"""stored AS (
    SELECT store_id, status, {utc("timestamp_utc")} AS timestamp_utc FROM store_status)"""

FEED_CTE = f"""feed AS (
    SELECT store_id, status, {utc("timestamp_utc")} AS timestamp_utc,
           {utc("received_at")} AS received_at
    FROM status_feed)"""

IS_IANA = "timezone_str IN (SELECT name FROM pg_timezone_names())"

PRIMARY_ZONES_CTE = f"""home_zones AS (
    SELECT store_id, min(timezone_str) AS home_zone FROM store_timezone
    WHERE {IS_IANA} GROUP BY 1)"""
PRIMARY_ZONE = "coalesce(home_zone, 'America/Chicago')"


def new_polls(order_by: str) -> str:
    """Build the ``new_polls`` CTE: the first ``feed`` row by ``order_by`` per key not in ``stored``."""
    return f"""new_polls AS (
        SELECT * FROM feed f
        ANTI JOIN stored s ON s.store_id IS NOT DISTINCT FROM f.store_id
            AND s.timestamp_utc IS NOT DISTINCT FROM f.timestamp_utc
        QUALIFY row_number() OVER (PARTITION BY store_id, timestamp_utc ORDER BY {order_by}) = 1)"""


def timeline(polls_table: str = "stored") -> str:
    """Build the ``timeline`` CTE: one row per store and timestamp, with an ``is_active`` flag."""
    return f"""timeline AS (
        SELECT store_id, timestamp_utc, bool_or({IS_ACTIVE}) AS is_active FROM {polls_table}
        WHERE store_id IS NOT NULL AND timestamp_utc IS NOT NULL AND ({IS_ACTIVE} OR {IS_INACTIVE})
        GROUP BY ALL)"""


def localized_polls(
    polls_table: str = "stored",
    timezones_table: str = "store_timezone",
    legacy: bool = False,
) -> str:
    """Build a query returning distinct polls with their time zone and local time."""
    return f"""
        SELECT *, timezone(CASE WHEN {IS_IANA} THEN timezone_str END,
                           timezone('UTC', timestamp_utc)) AS local_time
        FROM (
            SELECT p.*, coalesce(timezone_str, '{"UTC" if legacy else "America/Chicago"}')
                   AS timezone_str
            FROM (SELECT DISTINCT * FROM {polls_table}) p
            {"" if legacy else "LEFT"} JOIN (SELECT DISTINCT * FROM {timezones_table}) USING (store_id))"""


def matches(
    polls_table: str = "stored",
    hours_table: str = "menu_hours",
    timezones_table: str = "store_timezone",
    legacy: bool = False,
) -> str:
    """Build a query returning one row per matching combination of poll, time zone and shift."""
    opens_expr = seconds_of_day("start_time_local")
    closes_expr = opens_expr if legacy else seconds_of_day("end_time_local")
    return f"""
        SELECT p.*, day, start_time_local, end_time_local
        FROM ({localized_polls(polls_table, timezones_table, legacy)}) p
        JOIN (SELECT DISTINCT *, {opens_expr} AS opens, {closes_expr} AS closes FROM {hours_table}) h
            ON h.store_id = p.store_id AND day = isodow(local_time) - 1
        WHERE hour(local_time) * 3600 BETWEEN opens AND closes"""


MATCHES_CTES = f"{STORED_POLLS_CTE}, matches AS ({matches()})"


def report(
    week: str = IN_WEEK,
    day: str = IN_DAY,
    hour: str = IN_HOUR,
    keys: str = "store_id",
    source: str = "matches",
) -> str:
    """Build the uptime report query over ``source``, given a predicate for each period."""
    aggregates = ", ".join(
        f"{count(f'{status_filter} AND {period_filter}')} * {factor} AS {metric}_last_{period_name}"
        for period_name, period_filter, factor in (
            ("week", week, 1),
            ("day", day, 1),
            ("hour", hour, 60),
        )
        for metric, status_filter in (("uptime", IS_ACTIVE), ("downtime", IS_INACTIVE))
    )
    return f"""
        SELECT {keys}, {aggregates} FROM {source} GROUP BY ALL
        HAVING bool_or({week}) AND bool_or({day}) AND bool_or({hour})"""


# Connected components of ``holdings``, where nodes sharing a link are connected.
# Requires WITH RECURSIVE.
CONNECTED_COMPONENTS_CTES = """
spokes AS (SELECT DISTINCT node, min(node) OVER (PARTITION BY link) AS hub FROM holdings),
edges AS (SELECT node AS a, hub AS b FROM spokes UNION SELECT hub, node FROM spokes),
reach(node, smaller) AS (
    SELECT DISTINCT a, a FROM edges
    UNION SELECT b, smaller FROM reach JOIN edges ON a = node WHERE smaller < b),
linked_groups AS (
    SELECT node, min(smaller) AS group_id, count(*) OVER (PARTITION BY min(smaller)) AS group_size
    FROM reach GROUP BY node)"""
