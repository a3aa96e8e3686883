"""DuckDB SQL equivalents of the queries in :mod:`storepulse.queries.weather`."""

from storepulse.queries import shared_sql as sql

_COMMON_CTES = f"""
places AS (
    SELECT lower(city) AS city_name, latitude, longitude FROM cities
    QUALIFY row_number() OVER (PARTITION BY lower(city) ORDER BY latitude, longitude) = 1),
located AS (
    SELECT request_id, city, {sql.utc("requested_at")} AS requested_at, latitude, longitude
    FROM city_requests LEFT JOIN places ON city_name = lower(city)),
observed AS (SELECT * REPLACE ({sql.utc("observed_at")} AS observed_at) FROM observations),
readings AS (
    SELECT * FROM observed WHERE observed_at IS NOT NULL
    QUALIFY obs_id = max(obs_id) OVER (PARTITION BY latitude, longitude, observed_at))"""

GEOCODE_CITIES = f"WITH {_COMMON_CTES} SELECT * EXCLUDE (requested_at) FROM located"

CURRENT_WEATHER = f"""WITH {_COMMON_CTES},
latest AS (
    SELECT * FROM readings WHERE observed_at <= TIMESTAMP '2023-01-25 07:00'
    QUALIFY observed_at = max(observed_at) OVER (PARTITION BY latitude, longitude))
SELECT request_id, city, latitude, longitude, obs_id, observed_at, temperature
FROM located LEFT JOIN latest USING (latitude, longitude)"""

WEATHER_AT_REQUEST_TIME = f"""WITH {_COMMON_CTES},
answers AS (
    SELECT request_id, obs_id, observed_at, temperature
    FROM (FROM located WHERE requested_at IS NOT NULL AND latitude IS NOT NULL) r
    ASOF JOIN readings o
        ON r.latitude = o.latitude AND r.longitude = o.longitude AND requested_at >= observed_at)
SELECT request_id, requested_at, obs_id, observed_at, temperature
FROM located LEFT JOIN answers USING (request_id)"""

NEAREST_WEATHER_READING = f"""WITH {_COMMON_CTES},
stations AS (
    SELECT *, unnest([floor(latitude) - 1, floor(latitude), floor(latitude) + 1]) AS band
    FROM (
        SELECT * FROM observed
        WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
            AND temperature IS NOT NULL
            AND observed_at BETWEEN TIMESTAMP '2023-01-24 07:00' AND TIMESTAMP '2023-01-25 07:00'
        QUALIFY row_number() OVER (
            PARTITION BY latitude, longitude ORDER BY observed_at DESC, obs_id DESC) = 1)),
listed AS (SELECT DISTINCT * FROM cities),
closest AS (
    SELECT c.*, obs_id, temperature, 2 * 6371 * asin(sqrt(least(1,
               pow(sin(radians(s.latitude - c.latitude) / 2), 2)
               + cos(radians(c.latitude)) * cos(radians(s.latitude))
                   * pow(sin(radians(s.longitude - c.longitude) / 2), 2)))) AS distance_km
    FROM listed c JOIN stations s ON band = floor(c.latitude) WHERE distance_km <= 50
    QUALIFY distance_km
        <= min(distance_km) OVER (PARTITION BY city, c.latitude, c.longitude) + 1e-6)
SELECT * FROM listed LEFT JOIN closest USING (city, latitude, longitude)
QUALIFY row_number() OVER (PARTITION BY city, latitude, longitude ORDER BY obs_id DESC) = 1"""

# DuckDB's edit distance counts bytes, so each pair is re-encoded as ASCII by mapping a character to
# its index among the requested name's distinct characters. Candidates are prefiltered by substring:
# within two edits, at least one third of the known name must appear unchanged.
SUGGEST_CITY_NAMES = """
WITH known AS (SELECT DISTINCT lower(city) AS suggestion, length(lower(city)) AS n FROM cities),
unknown AS (
    SELECT lower(city) AS requested_name, count(*) AS requests FROM city_requests
    WHERE city IS NOT NULL AND lower(city) NOT IN (SELECT suggestion FROM known) GROUP BY 1),
thirds AS (
    SELECT *, suggestion[:n // 3] AS a, suggestion[n // 3 + 1:2 * n // 3] AS b,
           suggestion[2 * n // 3 + 1:] AS c, unnest(range(n - 2, n + 3)) AS near_length
    FROM known),
pairs AS (
    SELECT requested_name, suggestion, list_distinct(string_split(requested_name, '')) AS letters
    FROM unknown JOIN thirds ON near_length = length(requested_name)
    WHERE contains(requested_name, a) OR contains(requested_name, b)
        OR contains(requested_name, c)),
respelt AS (
    SELECT requested_name, suggestion, list_transform([requested_name, suggestion], lambda word:
        if(word = '', '', array_to_string(list_transform(string_split(word, ''), lambda letter:
            chr(coalesce(list_position(letters, letter), 0) + 1)), ''))) AS words
    FROM pairs),
closest AS (
    SELECT requested_name, suggestion, levenshtein(words[1], words[2])::INT AS edits FROM respelt
    WHERE edits <= 2
    QUALIFY row_number() OVER (PARTITION BY requested_name ORDER BY edits, suggestion) = 1)
SELECT * FROM unknown LEFT JOIN closest USING (requested_name)"""

CITY_DAILY_WEATHER = f"""WITH {_COMMON_CTES}
SELECT city_name, observed_at::DATE AS obs_date, count(*) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       round(avg(temperature), 9) AS mean_temperature
FROM places JOIN readings USING (latitude, longitude) WHERE isfinite(temperature) GROUP BY ALL"""
