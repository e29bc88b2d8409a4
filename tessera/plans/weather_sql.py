"""Reference SQL (DuckDB) for the weather jobs, over the payload tables as views.

Payloads are converted with ``json_transform`` into lists and maps of text,
indexed by position and cast per element, the same rules the Spark jobs use.
"""

from tessera.plans.weather import ARRAY_MEASURES, ARRAY_TIMES, MAP_MEASURES, REQUEST_MEASURES

REQUEST_MEASURES_ARRAY = REQUEST_MEASURES["array_feed"]
REQUEST_MEASURES_MAP = REQUEST_MEASURES["map_feed"]

_ARRAY_NAMES = ["time"] + list(ARRAY_MEASURES) + ARRAY_TIMES
_ARRAY_SHAPE = (
    '{"timezone_abbreviation": "VARCHAR", "daily": {'
    + ", ".join(f'"{n}": ["VARCHAR"]' for n in _ARRAY_NAMES)
    + "}}"
)
_MAP_SHAPE = '{"properties": {"parameter": {' + ", ".join(f'"{m}": "MAP(VARCHAR, VARCHAR)"' for m in MAP_MEASURES) + "}}}"

_ARRAY_VALUES = ",\n       ".join(
    f"TRY_CAST(s.daily.{src}[i + 1] AS DOUBLE) AS {dst}" for src, dst in ARRAY_MEASURES.items()
)

LATEST_VALID_ARRAY = f"""
latest_a AS (SELECT path, arg_max(payload, landed_at) AS payload FROM array_feed GROUP BY path),
valid_a AS (SELECT split_part(path, '/', 3) AS city, json_transform(payload::JSON, '{_ARRAY_SHAPE}') AS s
            FROM latest_a
            WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' AND json_exists(payload::JSON, '$.daily')),
idx_a AS (SELECT city, s, unnest(range(CAST(coalesce(len(s.daily."time"), 0) AS BIGINT))) AS i FROM valid_a),
arr AS (
SELECT city, TRY_CAST(s.daily."time"[i + 1] AS DATE) AS date, s.timezone_abbreviation AS time_zone,
       {_ARRAY_VALUES},
       TRY_CAST(s.daily.sunrise[i + 1] AS TIMESTAMP) AS sunrise,
       TRY_CAST(s.daily.sunset[i + 1] AS TIMESTAMP) AS sunset
FROM idx_a)
"""

_MAP_UNION = "\n  UNION ALL ".join(
    f"SELECT path, city, '{m}' AS measure, unnest(map_keys(s.properties.parameter.{m})) AS k, "
    f"unnest(map_values(s.properties.parameter.{m})) AS v FROM valid_m"
    for m in MAP_MEASURES
)
_MAP_PIVOT = ",\n       ".join(
    f"max(CASE WHEN measure = '{src}' THEN TRY_CAST(v AS DOUBLE) END) AS {dst}" for src, dst in MAP_MEASURES.items()
)

LATEST_VALID_MAP = f"""
latest_m AS (SELECT path, arg_max(payload, landed_at) AS payload FROM map_feed GROUP BY path),
valid_m AS (SELECT path, split_part(path, '/', 3) AS city, json_transform(payload::JSON, '{_MAP_SHAPE}') AS s
            FROM latest_m
            WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
              AND json_exists(payload::JSON, '$.properties.parameter')),
cells AS ({_MAP_UNION}),
mp AS (
SELECT city, CAST(TRY_STRPTIME(k, '%Y%m%d') AS DATE) AS date,
       {_MAP_PIVOT}
FROM cells GROUP BY path, city, k)
"""

NORMALIZE_ARRAY_FEED_SQL = f"""
WITH {LATEST_VALID_ARRAY}
SELECT city, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, time_zone,
       weather_code, temperature_mean, temperature_max, temperature_min, apparent_temperature, precipitation,
       rain_sum, snowfall_sum, precipitation_hours, relative_humidity, wind_speed_mean, wind_speed_max,
       wind_gusts_max, wind_direction, cloud_cover, sunshine_duration, shortwave_radiation, pressure_msl,
       daylight_duration, sunrise, sunset
FROM arr
"""

NORMALIZE_MAP_FEED_SQL = f"""
WITH {LATEST_VALID_MAP}
SELECT city, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       temperature_mean, temperature_max, temperature_min, precipitation, shortwave_radiation, relative_humidity,
       dew_point_temperature, surface_pressure, cloud_cover, surface_temperature
FROM mp
"""

SILVER_SQL_BODY = f"""
WITH {LATEST_VALID_ARRAY}, {LATEST_VALID_MAP},
silver AS (
SELECT coalesce(a.city, m.city) AS city, coalesce(a.date, m.date) AS date,
       CAST(year(coalesce(a.date, m.date)) AS INTEGER) AS year, CAST(month(coalesce(a.date, m.date)) AS INTEGER) AS month,
       coalesce(a.temperature_mean, m.temperature_mean) AS temperature_mean,
       coalesce(a.temperature_max, m.temperature_max) AS temperature_max,
       coalesce(a.temperature_min, m.temperature_min) AS temperature_min,
       coalesce(a.precipitation, m.precipitation) AS precipitation,
       coalesce(a.relative_humidity, m.relative_humidity) AS relative_humidity,
       coalesce(a.cloud_cover, m.cloud_cover) AS cloud_cover,
       coalesce(a.shortwave_radiation, m.shortwave_radiation) AS shortwave_radiation,
       a.time_zone, a.apparent_temperature, a.pressure_msl, a.wind_speed_mean, a.wind_speed_max, a.wind_gusts_max,
       a.wind_direction, a.weather_code, a.rain_sum, a.snowfall_sum, a.precipitation_hours, a.sunshine_duration,
       a.daylight_duration, a.sunrise, a.sunset,
       m.dew_point_temperature, m.surface_pressure, m.surface_temperature,
       a.city IS NOT NULL AS in_array, m.city IS NOT NULL AS in_map
FROM arr a FULL OUTER JOIN mp m ON a.city = m.city AND a.date = m.date)
"""

BUILD_SILVER_SQL = SILVER_SQL_BODY + """
SELECT * EXCLUDE (in_array, in_map) FROM silver
"""

FEED_OVERLAP_COUNTS_SQL = SILVER_SQL_BODY + """
SELECT city, year, count(*) FILTER (WHERE in_array AND in_map) AS days_both,
       count(*) FILTER (WHERE in_array AND NOT in_map) AS days_array_only,
       count(*) FILTER (WHERE in_map AND NOT in_array) AS days_map_only
FROM silver GROUP BY city, year
"""

CITY_YEAR_SUMMARY_SQL = SILVER_SQL_BODY + """
SELECT city, year, avg(temperature_mean) AS average_temperature, sum(precipitation) AS total_precipitation,
       avg(relative_humidity) AS average_humidity, avg(cloud_cover) AS average_cloud_cover,
       avg(wind_speed_mean) AS average_wind_speed
FROM silver GROUP BY city, year
"""

CITY_MONTH_SUMMARY_SQL = SILVER_SQL_BODY + """
SELECT city, year, month, avg(temperature_mean) AS average_temperature, sum(precipitation) AS total_precipitation,
       avg(relative_humidity) AS average_humidity, avg(cloud_cover) AS average_cloud_cover
FROM silver GROUP BY city, year, month
"""

CITY_YEAR_TEMPERATURE_SQL = SILVER_SQL_BODY + """
SELECT city, year, round(avg(temperature_mean), 2) AS avg_temperature FROM silver GROUP BY city, year
"""

INVALID_PAYLOADS_SQL = """
WITH la AS (SELECT path, arg_max(payload, landed_at) AS payload, max(landed_at) AS landed_at FROM array_feed GROUP BY path),
lm AS (SELECT path, arg_max(payload, landed_at) AS payload, max(landed_at) AS landed_at FROM map_feed GROUP BY path)
SELECT 'array_feed' AS feed, path, landed_at FROM la
WHERE NOT (json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' AND json_exists(payload::JSON, '$.daily'))
UNION ALL
SELECT 'map_feed', path, landed_at FROM lm
WHERE NOT (json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
           AND json_exists(payload::JSON, '$.properties.parameter'))
"""

MISSING_CITY_YEARS_SQL = SILVER_SQL_BODY + """
, per AS (SELECT city, year, bool_or(in_array) AS a, bool_or(in_map) AS m FROM silver GROUP BY city, year)
SELECT city, year, CASE WHEN NOT a THEN 'array_feed' ELSE 'map_feed' END AS missing_feed FROM per WHERE NOT (a AND m)
"""

_NUMBER = "('UBIGINT', 'BIGINT', 'DOUBLE', 'INTEGER', 'UINTEGER', 'HUGEINT')"

_LANDED = """
la AS (SELECT path, arg_max(payload, landed_at) AS payload FROM array_feed GROUP BY path),
lm AS (SELECT path, arg_max(payload, landed_at) AS payload FROM map_feed GROUP BY path),
landed AS (
  SELECT split_part(path, '/', 3) AS city, TRY_CAST(split_part(path, '/', 4) AS INTEGER) AS year, 'array_feed' AS feed
  FROM la WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' AND json_exists(payload::JSON, '$.daily')
  UNION
  SELECT split_part(path, '/', 3), TRY_CAST(split_part(path, '/', 4) AS INTEGER), 'map_feed'
  FROM lm WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
    AND json_exists(payload::JSON, '$.properties.parameter')),
first_place AS (
  SELECT * FROM places
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY cached_at, latitude, longitude) = 1)
"""

BACKFILL_MANIFEST_SQL = f"""
WITH {_LANDED},
grid AS (
  SELECT p.name AS city, CAST(y.year AS INTEGER) AS year, f.feed, p.latitude, p.longitude
  FROM first_place p, (SELECT unnest(range(2016, 2025)) AS year) y,
       (SELECT unnest(['array_feed', 'map_feed']) AS feed) f)
SELECT g.city, g.year, g.feed, g.latitude, g.longitude,
       CASE WHEN g.feed = 'array_feed' THEN strftime(make_date(g.year, 1, 1), '%Y-%m-%d')
            ELSE strftime(make_date(g.year, 1, 1), '%Y%m%d') END AS start_date,
       CASE WHEN g.feed = 'array_feed' THEN strftime(make_date(g.year, 12, 31), '%Y-%m-%d')
            ELSE strftime(make_date(g.year, 12, 31), '%Y%m%d') END AS end_date,
       CASE WHEN g.feed = 'array_feed' THEN '{REQUEST_MEASURES_ARRAY}' ELSE '{REQUEST_MEASURES_MAP}' END AS measures
FROM grid g ANTI JOIN landed l ON g.city = l.city AND g.year = l.year AND g.feed = l.feed
"""

EXTEND_PLACE_CACHE_SQL = f"""
WITH {_LANDED},
seen AS (
  SELECT split_part(path, '/', 3) AS name, landed_at,
         CAST(json_extract(payload::JSON, '$.latitude') AS DOUBLE) AS latitude,
         CAST(json_extract(payload::JSON, '$.longitude') AS DOUBLE) AS longitude,
         CASE WHEN json_type(payload::JSON, '$.elevation') IN {_NUMBER}
              THEN CAST(json_extract(payload::JSON, '$.elevation') AS DOUBLE) END AS elevation
  FROM (SELECT path, arg_max(payload, landed_at) AS payload, max(landed_at) AS landed_at FROM array_feed GROUP BY path)
  WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
    AND json_type(payload::JSON, '$.latitude') IN {_NUMBER} AND json_type(payload::JSON, '$.longitude') IN {_NUMBER}),
incoming AS (
  SELECT name, latitude, longitude, elevation, landed_at AS cached_at FROM seen
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY landed_at, latitude, longitude) = 1)
SELECT name, latitude, longitude, elevation, cached_at FROM first_place
UNION ALL
SELECT * FROM incoming WHERE name NOT IN (SELECT name FROM first_place)
"""

BUILD_GOLD_SQL = SILVER_SQL_BODY + """
SELECT 'city_year_summary' AS table_name, count(DISTINCT (city, year)) AS row_count FROM silver
UNION ALL
SELECT 'city_month_summary', count(DISTINCT (city, year, month)) FROM silver
"""

FILL_VALUE_COUNTS_SQL = SILVER_SQL_BODY + """
, silver_cells AS (UNPIVOT (SELECT city, year, temperature_mean, temperature_max, temperature_min, precipitation, relative_humidity, cloud_cover, shortwave_radiation, apparent_temperature, pressure_msl, wind_speed_mean, wind_speed_max, wind_gusts_max, wind_direction, weather_code, rain_sum, snowfall_sum, precipitation_hours, sunshine_duration, daylight_duration, dew_point_temperature, surface_pressure, surface_temperature FROM silver)
            ON temperature_mean, temperature_max, temperature_min, precipitation, relative_humidity, cloud_cover, shortwave_radiation, apparent_temperature, pressure_msl, wind_speed_mean, wind_speed_max, wind_gusts_max, wind_direction, weather_code, rain_sum, snowfall_sum, precipitation_hours, sunshine_duration, daylight_duration, dew_point_temperature, surface_pressure, surface_temperature INTO NAME measure VALUE value)
SELECT city, year, measure, count(*) AS fill_count FROM silver_cells WHERE value = -999.0 GROUP BY city, year, measure
"""
