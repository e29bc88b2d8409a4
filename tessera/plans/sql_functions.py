"""Parameterised questions as SQL functions, for users who query in SQL.

Spark SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``) are expanded
into the calling query's plan, so they are optimised like the rest of it.
They read the views registered by :func:`register_views`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import read_table

YEAR_1996 = dt.date(1996, 1, 1), dt.date(1996, 12, 31)
YEAR_1997 = dt.date(1997, 1, 1), dt.date(1997, 12, 31)

STORE_REVENUE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION store_revenue_between(start_date DATE, end_date DATE)
RETURNS TABLE (store_id BIGINT, store_name STRING, location STRING, revenue DECIMAL(38,2))
RETURN
  SELECT c.c_custkey, c.c_name, n.n_name, CAST(sum(CAST(o.o_totalprice AS DECIMAL(10,2))) AS DECIMAL(38,2))
  FROM customer c
  JOIN orders o ON o.o_custkey = c.c_custkey
  LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
  WHERE CAST(o.o_orderdate AS DATE) BETWEEN start_date AND end_date
  GROUP BY c.c_custkey, c.c_name, n.n_name
"""

EVERY_STORE_REVENUE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION every_store_revenue(start_date DATE, end_date DATE)
RETURNS TABLE (store_id BIGINT, store_name STRING, location STRING, revenue DECIMAL(38,2))
RETURN
  WITH sums AS (
    SELECT o_custkey, sum(CAST(o_totalprice AS DECIMAL(10,2))) AS revenue
    FROM orders WHERE CAST(o_orderdate AS DATE) BETWEEN start_date AND end_date GROUP BY o_custkey
  )
  SELECT c_custkey, c_name, n_name, CAST(coalesce(revenue, 0) AS DECIMAL(38,2))
  FROM customer LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN sums ON o_custkey = c_custkey
"""

STORE_REVENUE_CHANGE = """
SELECT store_id, store_name, location, b.revenue AS revenue_before, a.revenue AS revenue_after,
       CAST(a.revenue - b.revenue AS DECIMAL(38,2)) AS change,
       CAST(100 * (a.revenue - b.revenue) AS DOUBLE) / nullif(CAST(b.revenue AS DOUBLE), 0) AS change_pct
FROM every_store_revenue(:before_start, :before_end) AS b
JOIN (SELECT store_id, revenue FROM every_store_revenue(:after_start, :after_end)) AS a USING (store_id)
"""

RESERVATION_COST_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION total_reservation_cost(wanted STRING)
RETURNS DECIMAL(38,2)
RETURN (
  WITH priced AS (
    SELECT room_type, count(*) AS n, sum(CAST(base_price AS DECIMAL(18,2))) AS prices
    FROM rooms WHERE base_price IS NOT NULL GROUP BY room_type
  ), stays AS (
    SELECT room_type, count(*) AS n, sum(stay_duration) AS nights
    FROM reservations WHERE ticket_type = wanted AND stay_duration IS NOT NULL GROUP BY room_type
  )
  SELECT CAST(coalesce(sum(stays.nights * priced.prices + stays.n * priced.n * CAST(ticket_price AS DECIMAL(18,2))), 0) AS DECIMAL(38,2))
  FROM stays JOIN priced USING (room_type) CROSS JOIN (SELECT ticket_price FROM tickets WHERE ticket_type = wanted)
)
"""


def register_views(views: dict[str, DataFrame]) -> None:
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def register_store_revenue(spark: SparkSession) -> None:
    """``store_revenue_between(start, end)``: revenue per store over orders, customer, nation."""
    spark.sql(STORE_REVENUE_FUNCTION)


def register_every_store_revenue(spark: SparkSession) -> None:
    """``every_store_revenue(start, end)``: the same for all stores, 0 for idle ones."""
    spark.sql(EVERY_STORE_REVENUE_FUNCTION)


def store_revenue_change(spark: SparkSession, before: tuple[dt.date, dt.date] = YEAR_1996, after: tuple[dt.date, dt.date] = YEAR_1997) -> DataFrame:
    """Every store's revenue in two inclusive date ranges and the change between them, by ``every_store_revenue``.

    The percentage is null where there was no revenue before.
    """
    dates = {"before_start": before[0], "before_end": before[1], "after_start": after[0], "after_end": after[1]}
    return spark.sql(STORE_REVENUE_CHANGE, args=dates)


def register_reservation_cost(spark: SparkSession) -> None:
    """``total_reservation_cost(type)``: over the reservations, rooms and tickets views."""
    spark.sql(RESERVATION_COST_FUNCTION)


def run_store_revenue_change(spark: SparkSession, base: str) -> DataFrame:
    """Revenue of every store in 1996 and 1997."""
    register_views({name: read_table(spark, base, name) for name in ("orders", "customer", "nation")})
    register_every_store_revenue(spark)
    return store_revenue_change(spark)
