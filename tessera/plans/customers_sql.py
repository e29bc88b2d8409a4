"""Reference SQL for the customer reports and the sales star, written for DuckDB over the raw ``order_lines``."""

from tessera.plans.retail_sql import CLEAN_LINES_SQL

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
held AS (SELECT DISTINCT order_id, product_id FROM clean),
per_product AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM clean) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN per_product a ON a.product_id = product_a JOIN per_product b ON b.product_id = product_b
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
customers AS (
  SELECT customer_id, CAST((SELECT max(order_date) FROM clean) - max(order_date) AS INTEGER) AS recency_days,
         count(DISTINCT order_id) AS frequency, CAST(coalesce(sum(sales), 0) AS DECIMAL(38,2)) AS monetary
  FROM clean GROUP BY customer_id
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM customers
"""

SALES_STAR_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
customers AS (
  SELECT customer_id, customer_name, segment FROM clean
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, row_id DESC) = 1
),
products AS (
  SELECT product_id, product_name, category, sub_category FROM clean
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY order_date DESC, row_id DESC) = 1
)
SELECT row_id, order_date, customer_id, c.customer_name, c.segment, product_id, p.product_name, p.category, p.sub_category, sales
FROM clean JOIN customers c USING (customer_id) JOIN products p USING (product_id)
"""

CUSTOMER_RETENTION_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
won AS (SELECT customer_id, date_trunc('month', min(order_date)) AS first_month FROM clean GROUP BY customer_id),
sizes AS (SELECT first_month, count(*) AS cohort_size FROM won GROUP BY first_month),
months AS (
  SELECT first_month, cohort_size,
         unnest(range(0, date_diff('month', first_month, (SELECT max(order_date) FROM clean)) + 1)) AS months_since
  FROM sizes
),
bought AS (
  SELECT first_month, date_diff('month', first_month, order_date) AS months_since,
         count(DISTINCT customer_id) AS active, sum(sales) AS sales
  FROM clean JOIN won USING (customer_id) GROUP BY ALL
)
SELECT CAST(first_month AS DATE) AS first_month, CAST(months_since AS INTEGER) AS months_since, cohort_size,
       coalesce(active, 0) AS active_customers, coalesce(active, 0) / cohort_size AS retention,
       CAST(coalesce(sales, 0) AS DECIMAL(38,2)) AS sales
FROM months LEFT JOIN bought USING (first_month, months_since)
"""
