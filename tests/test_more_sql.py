"""Statements, auto-clean, side outputs against DuckDB reference SQL."""

import os

import pytest

from tessera.plans import retail_sql, relational_sql, staff, statements, statements_sql, table_health, weather
from tessera.plans import weather_sql
from tests.oracle import assert_same_rows

CASES = [
    ("monthly_cost_statement", statements.run_monthly_cost_statement, statements_sql.MONTHLY_COST_STATEMENT_SQL),
    ("statement_year_totals", statements.run_statement_year_totals, statements_sql.STATEMENT_YEAR_TOTALS_SQL),
    ("auto_clean_order_lines", table_health.run_auto_clean_order_lines, retail_sql.AUTO_CLEAN_ORDER_LINES_SQL),
    ("missing_city_years", weather.run_missing_city_years, weather_sql.MISSING_CITY_YEARS_SQL),
    ("staff_rejected_batches", staff.run_staff_rejected_batches, relational_sql.STAFF_REJECTED_BATCHES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, folder, name, job, sql):
    base = os.path.join(data_dir, folder)
    assert_same_rows(job(spark, base), base, sql)


MORE = [
    ("backfill_manifest", weather.run_backfill_manifest, weather_sql.BACKFILL_MANIFEST_SQL),
    ("extend_place_cache", weather.run_extend_place_cache, weather_sql.EXTEND_PLACE_CACHE_SQL),
    ("build_gold", weather.run_build_gold, weather_sql.BUILD_GOLD_SQL),
    ("project_revenue_matrix", statements.run_project_revenue_matrix, statements_sql.PROJECT_REVENUE_MATRIX_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name,job,sql", MORE, ids=[c[0] for c in MORE])
def test_more_matches_sql(spark, data_dir, folder, name, job, sql):
    base = os.path.join(data_dir, folder)
    assert assert_same_rows(job(spark, base), base, sql) > 0
