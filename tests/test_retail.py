"""Retail reports against DuckDB reference SQL over the same raw table."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import retail, retail_sql
from tests.oracle import assert_same_rows

CASES = [
    ("sales_by_region", retail.run_sales_by_region, retail_sql.SALES_BY_REGION_SQL),
    ("profit_by_region", retail.run_profit_by_region, retail_sql.PROFIT_BY_REGION_SQL),
    ("lines_by_region", retail.run_lines_by_region, retail_sql.LINES_BY_REGION_SQL),
    ("sales_by_category", retail.run_sales_by_category, retail_sql.SALES_BY_CATEGORY_SQL),
    ("retail_kpis", retail.run_retail_kpis, retail_sql.RETAIL_KPIS_SQL),
    ("sales_validity_counts", retail.run_sales_validity_counts, retail_sql.SALES_VALIDITY_COUNTS_SQL),
    ("profit_sign_counts", retail.run_profit_sign_counts, retail_sql.PROFIT_SIGN_COUNTS_SQL),
    ("order_line_repeats", retail.run_order_line_repeats, retail_sql.ORDER_LINE_REPEATS_SQL),
    ("avg_sales_per_order", retail.run_avg_sales_per_order, retail_sql.AVG_SALES_PER_ORDER_SQL),
    ("product_categories", retail.run_product_categories, retail_sql.PRODUCT_CATEGORIES_SQL),
    ("monthly_sales", retail.run_monthly_sales, retail_sql.MONTHLY_SALES_SQL),
    ("yearly_sales", retail.run_yearly_sales, retail_sql.YEARLY_SALES_SQL),
    ("avg_discount_by_category", retail.run_avg_discount_by_category, retail_sql.AVG_DISCOUNT_BY_CATEGORY_SQL),
    ("top_products_by_sales", retail.run_top_products_by_sales, retail_sql.TOP_PRODUCTS_BY_SALES_SQL),
    ("bottom_products_by_profit", retail.run_bottom_products_by_profit, retail_sql.BOTTOM_PRODUCTS_BY_PROFIT_SQL),
    ("category_profit_extremes", retail.run_category_profit_extremes, retail_sql.CATEGORY_PROFIT_EXTREMES_SQL),
    ("top_subcategory", retail.run_top_subcategory, retail_sql.TOP_SUBCATEGORY_SQL),
    ("top_customers", retail.run_top_customers, retail_sql.TOP_CUSTOMERS_SQL),
    ("top_named_customers", retail.run_top_named_customers, retail_sql.TOP_NAMED_CUSTOMERS_SQL),
    ("top_customers_distinct_amounts", retail.run_top_customers_distinct_amounts,
     retail_sql.TOP_CUSTOMERS_DISTINCT_AMOUNTS_SQL),
    ("customer_category_sales", retail.run_customer_category_sales, retail_sql.CUSTOMER_CATEGORY_SALES_SQL),
    ("subcategories_by_line_count", retail.run_subcategories_by_line_count,
     retail_sql.SUBCATEGORIES_BY_LINE_COUNT_SQL),
    ("segment_tax_rate", retail.run_segment_tax_rate, retail_sql.SEGMENT_TAX_RATE_SQL),
    ("product_dimension", retail.run_product_dimension, retail_sql.PRODUCT_DIMENSION_SQL),
    ("profit_vs_sales", retail.run_profit_vs_sales, retail_sql.PROFIT_VS_SALES_SQL),
    ("profit_margin", retail.run_profit_margin, retail_sql.PROFIT_MARGIN_SQL),
    ("product_sales_rank", retail.run_product_sales_rank, retail_sql.PRODUCT_SALES_RANK_SQL),
    ("region_total_per_line", retail.run_region_total_per_line, retail_sql.REGION_TOTAL_PER_LINE_SQL),
    ("running_sales", retail.run_running_sales, retail_sql.RUNNING_SALES_SQL),
    ("expanding_mean_sales", retail.run_expanding_mean_sales, retail_sql.EXPANDING_MEAN_SALES_SQL),
    ("sales_terciles", retail.run_sales_terciles, retail_sql.SALES_TERCILES_SQL),
    ("clean_order_lines", retail.run_clean_order_lines, retail_sql.CLEAN_ORDER_LINES_SQL),
    ("ship_date_anomalies", retail.run_ship_date_anomalies, retail_sql.SHIP_DATE_ANOMALIES_SQL),
    ("customer_name_variants", retail.run_customer_name_variants, retail_sql.CUSTOMER_NAME_VARIANTS_SQL),
    ("late_arriving_lines", retail.run_late_arriving_lines, retail_sql.LATE_ARRIVING_LINES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    n = assert_same_rows(job(spark, sf001), sf001, sql)
    assert n > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, data_dir, name, job, sql):
    import os

    base = os.path.join(data_dir, "odd")
    assert_same_rows(job(spark, base), base, sql)


def test_only_lines_that_may_repeat_are_moved(spark):
    """Made-up rows: every hundredth one has a copy, and zeros, NaN and nulls equal themselves."""
    rows = spark.range(0, 1000, 1, 4).selectExpr("id as row_id", "id div 2 * 2 as pair", "if(id % 100 < 2, 0, id) as rest")
    kept = retail.drop_repeats_ignoring(rows, "row_id").select("row_id", F.spark_partition_id().alias("part")).collect()
    assert sorted(r.row_id for r in kept) == [k for k in range(1000) if k % 100 != 1]
    assert sum(r.part == r.row_id // 250 for r in kept) > 800  # the filter lets a few others through
    odd = spark.createDataFrame([(5, 0.0, None), (4, -0.0, None), (3, float("nan"), "x"), (2, float("nan"), "x"), (1, None, "x"), (0, None, None)], "row_id long, a double, b string")
    assert sorted(r.row_id for r in retail.drop_repeats_ignoring(odd, "row_id").collect()) == [0, 1, 2, 4]
