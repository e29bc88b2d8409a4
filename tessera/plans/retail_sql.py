"""Reference SQL for the retail reports, written for DuckDB.

Each constant states what one report returns, over the raw ``order_lines``
table registered as a view. Tests run it in DuckDB and compare the result with
the Spark job. Money is rounded from its shortest decimal text, as Spark's
double-to-decimal cast does, hence ``CAST(CAST(x AS VARCHAR) AS DECIMAL)``.
Exact means round an integral quotient half away from zero.
"""

CLEAN_LINES_SQL = """
SELECT min(row_id) AS row_id, order_id, order_date, ship_date, ship_mode, customer_id,
       customer_name, segment, country, city, state, postal_code, region, product_id,
       category, sub_category, product_name,
       CAST(CAST(sales AS VARCHAR) AS DECIMAL(18,2)) AS sales,
       quantity,
       CAST(CAST(discount AS VARCHAR) AS DECIMAL(5,4)) AS discount,
       CAST(CAST(profit AS VARCHAR) AS DECIMAL(18,4)) AS profit
FROM order_lines
GROUP BY order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
         country, city, state, postal_code, region, product_id, category, sub_category,
         product_name, sales, quantity, discount, profit
"""


def _with_clean(body: str) -> str:
    return f"WITH clean AS ({CLEAN_LINES_SQL})\n{body}"


CLEAN_ORDER_LINES_SQL = _with_clean("SELECT * FROM clean")

SALES_BY_REGION_SQL = _with_clean(
    "SELECT region, CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales FROM clean GROUP BY region"
)

PROFIT_BY_REGION_SQL = _with_clean(
    "SELECT region, CAST(round(sum(profit), 2) AS DECIMAL(38,2)) AS total_profit FROM clean GROUP BY region"
)

LINES_BY_REGION_SQL = _with_clean("SELECT region, count(*) AS line_count FROM clean GROUP BY region")

SALES_BY_CATEGORY_SQL = _with_clean(
    "SELECT category, CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales FROM clean GROUP BY category"
)

RETAIL_KPIS_SQL = _with_clean(
    """SELECT CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales,
              CAST(round(sum(profit), 2) AS DECIMAL(38,2)) AS total_profit,
              count(DISTINCT customer_id) AS customer_count,
              count(DISTINCT product_id) AS product_count
       FROM clean"""
)

SALES_VALIDITY_COUNTS_SQL = _with_clean(
    """SELECT CASE WHEN sales IS NOT NULL AND sales >= 0 THEN 'Yes' ELSE 'No' END AS valid_sales,
              count(*) AS line_count
       FROM clean GROUP BY 1"""
)

PROFIT_SIGN_COUNTS_SQL = _with_clean(
    """SELECT CASE WHEN profit IS NULL THEN 'Invalid' WHEN profit > 0 THEN 'Positives'
                   WHEN profit < 0 THEN 'Negatives' ELSE 'Zeros' END AS profit_sign,
              count(*) AS line_count
       FROM clean GROUP BY 1"""
)

ORDER_LINE_REPEATS_SQL = """
SELECT order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country,
       city, state, postal_code, region, product_id, category, sub_category, product_name,
       sales, quantity, discount, profit, count(*) AS repeat_count
FROM order_lines
GROUP BY ALL
HAVING count(*) > 1
"""

AVG_SALES_PER_ORDER_SQL = _with_clean(
    """SELECT order_id,
              CAST(sign(CAST(sum(sales) * 100 AS HUGEINT))
                   * ((2 * abs(CAST(sum(sales) * 100 AS HUGEINT)) + count(sales)) // (2 * count(sales)))
                   / 100 AS DECIMAL(38,2)) AS avg_sales,
              count(*) AS line_count
       FROM clean GROUP BY order_id"""
)

PRODUCT_CATEGORIES_SQL = _with_clean(
    "SELECT category, sub_category, count(*) AS line_count FROM clean GROUP BY category, sub_category"
)

MONTHLY_SALES_SQL = _with_clean(
    """SELECT CAST(month(order_date) AS INTEGER) AS month_num,
              lpad(CAST(month(order_date) AS VARCHAR), 2, '0') AS month_2d,
              monthname(order_date) AS month_name,
              CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales
       FROM clean GROUP BY 1, 2, 3"""
)

YEARLY_SALES_SQL = _with_clean(
    """SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales
       FROM clean GROUP BY 1"""
)

AVG_DISCOUNT_BY_CATEGORY_SQL = _with_clean(
    """SELECT category,
              CAST(sum(discount) AS DOUBLE) / count(discount) AS avg_discount,
              CASE WHEN count(discount) > 0 THEN
                CAST(CAST(sign(CAST(sum(discount) * 10000 AS HUGEINT))
                     * ((2 * abs(CAST(sum(discount) * 10000 AS HUGEINT)) + count(discount))
                        // (2 * count(discount))) / 100 AS DECIMAL(38,2)) AS VARCHAR) || '%'
              END AS discount_label
       FROM clean GROUP BY category"""
)

TOP_PRODUCTS_BY_SALES_SQL = _with_clean(
    """SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, product_id) AS INTEGER) AS sales_rank,
              product_id, total_sales
       FROM (SELECT product_id, CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales
             FROM clean WHERE product_id IS NOT NULL GROUP BY product_id)
       WHERE total_sales IS NOT NULL
       ORDER BY total_sales DESC, product_id LIMIT 10"""
)

BOTTOM_PRODUCTS_BY_PROFIT_SQL = _with_clean(
    """SELECT CAST(row_number() OVER (ORDER BY total_profit, product_id) AS INTEGER) AS profit_rank,
              product_id, total_profit
       FROM (SELECT product_id, CAST(round(sum(profit), 2) AS DECIMAL(38,2)) AS total_profit
             FROM clean WHERE product_id IS NOT NULL GROUP BY product_id)
       WHERE total_profit IS NOT NULL
       ORDER BY total_profit, product_id LIMIT 10"""
)

CATEGORY_PROFIT_EXTREMES_SQL = _with_clean(
    """, t AS (SELECT category, CAST(round(sum(profit), 2) AS DECIMAL(38,2)) AS total_profit
              FROM clean WHERE category IS NOT NULL GROUP BY category HAVING sum(profit) IS NOT NULL)
       SELECT * FROM (SELECT 'most' AS extreme, category, total_profit FROM t
                      ORDER BY total_profit DESC, category LIMIT 1)
       UNION ALL
       SELECT * FROM (SELECT 'least' AS extreme, category, total_profit FROM t
                      ORDER BY total_profit, category LIMIT 1)"""
)

TOP_SUBCATEGORY_SQL = _with_clean(
    """SELECT sub_category, CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales
       FROM clean WHERE sub_category IS NOT NULL GROUP BY sub_category
       HAVING sum(sales) IS NOT NULL
       ORDER BY total_sales DESC, sub_category LIMIT 1"""
)

TOP_CUSTOMERS_SQL = _with_clean(
    """SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, customer_id) AS INTEGER) AS sales_rank,
              customer_id, total_sales
       FROM (SELECT customer_id, CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales
             FROM clean WHERE customer_id IS NOT NULL GROUP BY customer_id)
       WHERE total_sales IS NOT NULL
       ORDER BY total_sales DESC, customer_id LIMIT 5"""
)

TOP_NAMED_CUSTOMERS_SQL = _with_clean(
    """SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, customer_id, customer_name NULLS FIRST)
                   AS INTEGER) AS sales_rank,
              customer_id, customer_name, total_sales
       FROM (SELECT customer_id, customer_name, CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales
             FROM clean WHERE customer_id IS NOT NULL GROUP BY customer_id, customer_name)
       WHERE total_sales IS NOT NULL
       ORDER BY total_sales DESC, customer_id, customer_name NULLS FIRST LIMIT 10"""
)

TOP_CUSTOMERS_DISTINCT_AMOUNTS_SQL = _with_clean(
    """SELECT CAST(row_number() OVER (ORDER BY distinct_amount_total DESC, customer_id) AS INTEGER) AS sales_rank,
              customer_id, distinct_amount_total
       FROM (SELECT customer_id, CAST(sum(DISTINCT sales) AS DECIMAL(38,2)) AS distinct_amount_total
             FROM clean WHERE customer_id IS NOT NULL AND sales IS NOT NULL GROUP BY customer_id)
       ORDER BY distinct_amount_total DESC, customer_id LIMIT 10"""
)

CUSTOMER_CATEGORY_SALES_SQL = _with_clean(
    """SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, customer_name NULLS FIRST,
                                      segment NULLS FIRST, category NULLS FIRST) AS INTEGER) AS sales_rank,
              customer_name, segment, category, total_sales
       FROM (SELECT customer_name, segment, category, CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales
             FROM clean GROUP BY customer_name, segment, category)
       WHERE total_sales IS NOT NULL
       ORDER BY total_sales DESC, customer_name NULLS FIRST, segment NULLS FIRST, category NULLS FIRST
       LIMIT 20"""
)

SUBCATEGORIES_BY_LINE_COUNT_SQL = _with_clean(
    """SELECT sub_category, count(product_id) AS line_count FROM clean GROUP BY sub_category
       HAVING count(product_id) BETWEEN 100 AND 500"""
)

SEGMENT_TAX_RATE_SQL = _with_clean(
    """SELECT row_id, segment,
              CAST(CASE segment WHEN 'Consumer' THEN 0.05 WHEN 'Home Office' THEN 0.10
                   WHEN 'Corporate' THEN 0.15 ELSE 0 END AS DECIMAL(3,2)) AS tax_rate
       FROM clean"""
)

PRODUCT_DIMENSION_SQL = _with_clean(
    "SELECT DISTINCT product_id, product_name, category, sub_category FROM clean"
)

PROFIT_VS_SALES_SQL = _with_clean("SELECT row_id, sales, profit FROM clean")

PROFIT_MARGIN_SQL = _with_clean(
    """SELECT row_id,
              CASE WHEN sales <> 0 THEN CAST(
                sign(CAST(profit * 10000 AS HUGEINT) * 1000) * sign(CAST(sales * 100 AS HUGEINT))
                * ((2 * abs(CAST(profit * 10000 AS HUGEINT) * 1000) + abs(CAST(sales * 100 AS HUGEINT)))
                   // (2 * abs(CAST(sales * 100 AS HUGEINT))))
                / 100000 AS DECIMAL(38,5)) END AS profit_margin
       FROM clean"""
)

PRODUCT_SALES_RANK_SQL = _with_clean(
    """SELECT product_id, total_sales, CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
       FROM (SELECT product_id, CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales
             FROM clean WHERE product_id IS NOT NULL GROUP BY product_id)
       WHERE total_sales IS NOT NULL"""
)

REGION_TOTAL_PER_LINE_SQL = _with_clean(
    """, t AS (SELECT region, CAST(sum(sales) AS DECIMAL(38,2)) AS region_sales FROM clean GROUP BY region)
       SELECT c.row_id, c.region, c.sales, t.region_sales,
              CASE WHEN t.region_sales <> 0 THEN CAST(
                sign(CAST(c.sales * 100 AS HUGEINT)) * sign(CAST(t.region_sales * 100 AS HUGEINT))
                * ((2 * abs(CAST(c.sales * 100 AS HUGEINT) * 1000000) + abs(CAST(t.region_sales * 100 AS HUGEINT)))
                   // (2 * abs(CAST(t.region_sales * 100 AS HUGEINT))))
                / 1000000 AS DECIMAL(38,6)) END AS share
       FROM clean c LEFT JOIN t ON c.region IS NOT DISTINCT FROM t.region"""
)

RUNNING_SALES_SQL = _with_clean(
    """SELECT row_id, order_date, sales,
              CAST(sum(sales) OVER (ORDER BY order_date NULLS FIRST, row_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
                AS running_sales
       FROM clean"""
)

EXPANDING_MEAN_SALES_SQL = _with_clean(
    """, r AS (SELECT row_id, order_date,
                     sum(sales) OVER w AS s, count(sales) OVER w AS n
              FROM clean
              WINDOW w AS (ORDER BY order_date NULLS FIRST, row_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
       SELECT row_id, order_date,
              CASE WHEN n > 0 THEN CAST(sign(CAST(s * 100 AS HUGEINT))
                   * ((2 * abs(CAST(s * 100 AS HUGEINT)) + n) // (2 * n)) / 100 AS DECIMAL(38,2)) END
                AS mean_sales
       FROM r"""
)

SALES_TERCILES_SQL = _with_clean(
    """SELECT row_id, sales,
              CASE ntile(3) OVER (ORDER BY sales DESC NULLS LAST, row_id)
                   WHEN 1 THEN 'High' WHEN 2 THEN 'Medium' ELSE 'Low' END AS sales_band
       FROM clean"""
)

CUSTOMER_LOOKUP_SQL = _with_clean(
    """, hot AS (SELECT customer_id FROM clean WHERE customer_id IS NOT NULL
                GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1)
       SELECT row_id, order_id, order_date, sales FROM clean WHERE customer_id = (SELECT customer_id FROM hot)"""
)

NULL_COUNTS_SQL = """
UNPIVOT (SELECT count(*) - count(row_id) AS row_id, count(*) - count(order_id) AS order_id,
                count(*) - count(order_date) AS order_date, count(*) - count(ship_date) AS ship_date,
                count(*) - count(ship_mode) AS ship_mode, count(*) - count(customer_id) AS customer_id,
                count(*) - count(customer_name) AS customer_name, count(*) - count(segment) AS segment,
                count(*) - count(country) AS country, count(*) - count(city) AS city,
                count(*) - count(state) AS state, count(*) - count(postal_code) AS postal_code,
                count(*) - count(region) AS region, count(*) - count(product_id) AS product_id,
                count(*) - count(category) AS category, count(*) - count(sub_category) AS sub_category,
                count(*) - count(product_name) AS product_name, count(*) - count(sales) AS sales,
                count(*) - count(quantity) AS quantity, count(*) - count(discount) AS discount,
                count(*) - count(profit) AS profit
         FROM order_lines)
ON COLUMNS(*) INTO NAME column_name VALUE null_count
"""

SHIP_DATE_ANOMALIES_SQL = _with_clean(
    """SELECT ship_mode, count(*) AS line_count,
              count(*) FILTER (WHERE ship_date IS NULL) AS missing_ship_date,
              count(*) FILTER (WHERE ship_date < order_date) AS shipped_before_order,
              avg(CASE WHEN ship_date >= order_date THEN datediff('day', order_date, ship_date) END) AS avg_days_to_ship
       FROM clean GROUP BY ship_mode"""
)

CUSTOMER_NAME_VARIANTS_SQL = _with_clean(
    """SELECT customer_id, count(*) AS name_count, list_sort(list(customer_name)) AS names
       FROM (SELECT DISTINCT customer_id, customer_name FROM clean
             WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL)
       GROUP BY customer_id HAVING count(*) > 1"""
)

AUTO_CLEAN_ORDER_LINES_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_lines),
m AS (SELECT median(row_id) AS row_id, median(sales) AS sales, median(quantity) AS quantity,
             median(discount) AS discount, median(profit) AS profit FROM d)
SELECT coalesce(CAST(d.row_id AS DOUBLE), m.row_id) AS row_id,
       coalesce(order_id, 'Unknown') AS order_id, order_date, ship_date,
       coalesce(ship_mode, 'Unknown') AS ship_mode, coalesce(customer_id, 'Unknown') AS customer_id,
       coalesce(customer_name, 'Unknown') AS customer_name, coalesce(segment, 'Unknown') AS segment,
       coalesce(country, 'Unknown') AS country, coalesce(city, 'Unknown') AS city,
       coalesce(state, 'Unknown') AS state, coalesce(postal_code, 'Unknown') AS postal_code,
       coalesce(region, 'Unknown') AS region, coalesce(product_id, 'Unknown') AS product_id,
       coalesce(category, 'Unknown') AS category, coalesce(sub_category, 'Unknown') AS sub_category,
       coalesce(product_name, 'Unknown') AS product_name,
       coalesce(CAST(d.sales AS DOUBLE), m.sales) AS sales,
       coalesce(CAST(d.quantity AS DOUBLE), m.quantity) AS quantity,
       coalesce(CAST(d.discount AS DOUBLE), m.discount) AS discount,
       coalesce(CAST(d.profit AS DOUBLE), m.profit) AS profit
FROM d, m
"""

PROFILE_TABLE_SQL = """
WITH d AS (SELECT row_number() OVER () AS position, column_name, column_type FROM (DESCRIBE order_lines))
SELECT CAST(position AS INTEGER) AS position, column_name,
       CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date'
                        WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' ELSE lower(column_type) END AS column_type,
       (SELECT count(*) FROM order_lines) AS row_count,
       CAST(count(*) OVER () AS INTEGER) AS column_count
FROM d
"""

LATE_ARRIVING_LINES_SQL = """
SELECT row_id, order_id, order_date, latest_earlier_order_date,
       CAST(datediff('day', order_date, latest_earlier_order_date) AS INTEGER) AS lag_days
FROM (SELECT row_id, order_id, order_date,
             max(order_date) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS latest_earlier_order_date
      FROM order_lines)
WHERE datediff('day', order_date, latest_earlier_order_date) > 30
"""
