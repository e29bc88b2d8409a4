"""Climate trends and the corrected daily weather table against reference SQL and small made-up tables."""

import pytest

from tessera.plans import climate, climate_sql, weather
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_match_reference_sql(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    assert assert_same_rows(climate.run_city_climate_trends(spark, base), base, climate_sql.CITY_CLIMATE_TRENDS_SQL) > 0
    assert assert_same_rows(climate.run_mend_weather_tables(spark, base), base, climate_sql.MENDED_DAYS_SQL) > 0
    days = spark.table("daily_weather")
    assert spark.table("daily_weather_years").exceptAll(weather.city_year_summary(days)).count() == 0
    assert spark.table("daily_weather_months").count() == days.select("city", "year", "month").distinct().count()


def test_trend_of_yearly_means(spark):
    """Made-up days: a fill value, a null, two days in one year, equal years and a single year."""
    rows = [("A", 2001, 1, 1.0), ("A", 2001, 1, 3.0), ("A", 2002, 1, 3.0), ("A", 2003, 1, 4.0), ("A", 2003, 1, -999.0), ("A", 2004, 1, None),
            ("A", 2001, 2, 5.0), ("A", 2002, 2, 5.0), ("B", 2001, 1, 7.0)]
    days = spark.createDataFrame(rows, "city string, year int, month int, temperature_mean double")
    found = {(r.city, r.month): tuple(r)[2:] for r in climate.city_climate_trends(days).collect()}
    assert found == {("A", 1): (3, 3.0, pytest.approx(10.0), 2003, 2001), ("A", 2): (2, 5.0, pytest.approx(0.0), 2001, 2001), ("B", 1): (1, 7.0, None, 2001, 2001)}


def test_mending_twice_changes_nothing(spark, sf001, tmp_out):
    names = {"days": "mended_days", "years": "mended_years", "months": "mended_months"}
    weather.silver_from(spark, sf001).write.option("path", f"{tmp_out}/days").saveAsTable("mended_days")
    first = climate.mend_weather_tables(spark, f"{tmp_out}/first", names).collect()
    second = climate.mend_weather_tables(spark, f"{tmp_out}/second", names).collect()
    assert sorted(map(str, first)) == sorted(map(str, second))
