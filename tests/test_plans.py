"""Plan shape: native expressions only, and no single-task window over fact rows."""

import pytest

from tessera.plans import catalog, listings, relational, retail, statements, weather

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JOBS = [
    retail.run_sales_by_region, retail.run_running_sales, retail.run_sales_terciles, retail.run_product_sales_rank,
    retail.run_region_total_per_line, retail.run_top_customers_distinct_amounts, relational.run_same_second_proficiency,
    relational.run_revenue_by_institute, catalog.run_catalog_overview, catalog.run_validate_book_records,
    listings.run_listing_stage_counts, weather.run_city_year_summary, weather.run_backfill_manifest,
    statements.run_project_revenue_matrix,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("job", [retail.run_running_sales, retail.run_sales_terciles, retail.run_expanding_mean_sales])
def test_single_partition_only_for_range_offsets(spark, sf001, job):
    df = job(spark, sf001)
    df.collect()  # settle adaptive plans
    lines = _plan(df).split("\n")
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            below = "\n".join(lines[i:i + 4])
            assert "_range_part" in below, below
