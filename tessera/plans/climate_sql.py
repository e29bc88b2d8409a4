"""Reference SQL for the climate reports, written for DuckDB over the raw feeds."""

from tessera.plans.weather import PRIMARY_ONLY, SECONDARY_ONLY, SHARED
from tessera.plans.weather_sql import SILVER_SQL_BODY

CITY_CLIMATE_TRENDS_SQL = SILVER_SQL_BODY + """
, monthly AS (
  SELECT city, year, month, avg(nullif(temperature_mean, -999.0)) AS value FROM silver GROUP BY ALL HAVING value IS NOT NULL
)
SELECT city, month, count(*) AS years, avg(value) AS normal_temperature,
       CASE WHEN count(*) > 1 THEN 10 * regr_slope(value, year) END AS trend_per_decade,
       first(year ORDER BY value DESC, year) AS warmest_year, first(year ORDER BY value, year) AS coldest_year
FROM monthly GROUP BY city, month
"""

_MEASURES = [c for c in SHARED + PRIMARY_ONLY + SECONDARY_ONLY if c not in ("time_zone", "sunrise", "sunset")]

MENDED_DAYS_SQL = SILVER_SQL_BODY + f"""
, mended AS (SELECT * EXCLUDE (in_array, in_map) REPLACE ({", ".join(f"nullif({c}, -999.0) AS {c}" for c in _MEASURES)}) FROM silver)
SELECT * FROM mended WHERE coalesce({", ".join(_MEASURES)}) IS NOT NULL
"""
