"""Customer reports and the sales star against reference SQL, and on baskets made up for the test."""

import collections
import itertools

import pytest

from tessera.plans import customers, customers_sql, retail, sales_tables
from tests.oracle import assert_same_rows

CASES = {
    "products_bought_together": (customers.run_products_bought_together, customers_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "customer_rfm_scores": (customers.run_customer_rfm_scores, customers_sql.CUSTOMER_RFM_SCORES_SQL),
    "customer_retention": (customers.run_customer_retention, customers_sql.CUSTOMER_RETENTION_SQL),
    "build_sales_star": (sales_tables.run_build_sales_star, customers_sql.SALES_STAR_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_dir, name, folder):
    job, sql = CASES[name]
    assert assert_same_rows(job(spark, f"{data_dir}/{folder}"), f"{data_dir}/{folder}", sql) > 0


def test_a_large_order_counts_whole(spark):
    rows = [("big", f"p{k:04}") for k in range(5000)] + [("small", "p0001"), ("small", "p0000"), ("small", "p0001"), ("one", "p0000")]
    found = customers.products_bought_together(spark.createDataFrame(rows, "order_id string, product_id string"))
    assert found.count() == 5000 * 4999 // 2
    assert tuple(found.where("product_a = 'p0000' and product_b = 'p0001'").first()) == ("p0000", "p0001", 2, 3, 2, 2 * 3 / (3 * 2))


def test_pairs_equal_plain_counts(spark):
    rows = [(f"o{k % 17}", f"p{k * k % 13}") for k in range(120)]
    baskets = collections.defaultdict(set)
    for order, product in rows:
        baskets[order].add(product)
    expected = collections.Counter(p for b in baskets.values() for p in itertools.combinations(sorted(b), 2))
    found = customers.products_bought_together(spark.createDataFrame(rows, "order_id string, product_id string")).collect()
    assert {(r.product_a, r.product_b): r.orders_together for r in found} == expected


def test_scores_count_customers_who_are_worse(spark):
    """Made-up customers: many equal figures, refunds, null sales, and fewer customers than scores."""
    for n in (1, 3, 40):
        rows = [(f"c{k}", f"o{k}-{j}", f"2024-01-{1 + k % 4:02}", None if k % 7 == 3 else k % 5 - 1) for k in range(n) for j in range(1 + k % 3)]
        lines = spark.createDataFrame(rows, "customer_id string, order_id string, order_date string, sales int")
        lines = lines.selectExpr("customer_id", "order_id", "date(order_date) order_date", "cast(sales as decimal(18,2)) sales")
        found = customers.customer_rfm_scores(lines).collect()
        assert len(found) == n
        for figure, worth in (("recency_score", lambda r: -r.recency_days), ("frequency_score", lambda r: r.frequency), ("monetary_score", lambda r: r.monetary)):
            assert all(r[figure] == 1 + 5 * sum(worth(o) < worth(r) for o in found) // n for r in found)


def test_star_tables_are_named_and_replaced(spark, sf001, tmp_out):
    lines = retail.clean_lines(spark, sf001)
    names = {part: f"kept_{part}" for part in ("sales", "customers", "products")}
    sales_tables.build_star(lines, names, f"{tmp_out}/first")
    star = sales_tables.build_star(lines.where("row_id % 2 = 0"), names, f"{tmp_out}/second")
    assert spark.table("kept_sales").count() == star.count() == lines.where("row_id % 2 = 0").count()
    assert spark.table("kept_customers").columns == ["customer_id", "customer_name", "segment"]
    assert spark.table("kept_products").count() == spark.table("kept_products").select("product_id").distinct().count()


def test_every_later_month_of_a_cohort_has_a_row(spark):
    """Made-up lines: a customer who comes back once, one without sales, and a cohort in the last month."""
    rows = [("a", "2023-11-30", 5), ("a", "2024-02-01", -2), ("b", "2023-11-01", None), ("c", "2024-02-29", 7)]
    lines = spark.createDataFrame(rows, "customer_id string, day string, n int").selectExpr("customer_id", "date(day) order_date", "cast(n as decimal(18,2)) sales")
    found = sorted((str(r.first_month), r.months_since, r.cohort_size, r.active_customers, r.retention, int(r.sales)) for r in customers.customer_retention(lines).collect())
    assert found == [
        ("2023-11-01", 0, 2, 2, 1.0, 5), ("2023-11-01", 1, 2, 0, 0.0, 0), ("2023-11-01", 2, 2, 0, 0.0, 0), ("2023-11-01", 3, 2, 1, 0.5, -2),
        ("2024-02-01", 0, 1, 1, 1.0, 7),
    ]
    assert customers.customer_retention(lines.limit(0)).count() == 0
