"""Weather jobs against DuckDB reference SQL over the payload tables."""

import os

import pytest

from tessera.plans import weather as W
from tessera.plans import weather_sql as S
from tests.oracle import assert_same_rows

CASES = [
    ("normalize_array_feed", W.run_normalize_array_feed, S.NORMALIZE_ARRAY_FEED_SQL),
    ("normalize_map_feed", W.run_normalize_map_feed, S.NORMALIZE_MAP_FEED_SQL),
    ("build_silver", W.run_build_silver, S.BUILD_SILVER_SQL),
    ("feed_overlap_counts", W.run_feed_overlap_counts, S.FEED_OVERLAP_COUNTS_SQL),
    ("city_year_summary", W.run_city_year_summary, S.CITY_YEAR_SUMMARY_SQL),
    ("city_month_summary", W.run_city_month_summary, S.CITY_MONTH_SUMMARY_SQL),
    ("city_year_temperature", W.run_city_year_temperature, S.CITY_YEAR_TEMPERATURE_SQL),
    ("invalid_payloads", W.run_invalid_payloads, S.INVALID_PAYLOADS_SQL),
    ("fill_value_counts", W.run_fill_value_counts, S.FILL_VALUE_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_weather_matches_sql(spark, data_dir, folder, name, job, sql):
    base = os.path.join(data_dir, folder)
    n = assert_same_rows(job(spark, base), base, sql)
    assert n > 0 or name == "invalid_payloads"
