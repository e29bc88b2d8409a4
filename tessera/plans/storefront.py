"""Customers, orders, stores and products.

The order, customer and part tables stand in for a small shop schema: a
customer's city (or a store's location) is the name of its nation, and a
product is a part row (``p_partkey``, ``p_name``, ``p_retailprice``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table


def _located(customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Customers with their nation name."""
    return customer.join(nation.select(F.col("n_nationkey").alias("c_nationkey"), F.col("n_name")), "c_nationkey", "left")


def orders_with_customers(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Every order with its customer's name and city; unknown customers keep the order."""
    people = _located(customer, nation).select(
        F.col("c_custkey").alias("o_custkey"), F.col("c_name").alias("customer_name"), F.col("n_name").alias("city")
    )
    return (
        orders.select("o_orderkey", "o_custkey", "o_orderdate")
        .join(people, "o_custkey", "left")
        .select("o_orderkey", F.to_date("o_orderdate").alias("order_date"), "customer_name", "city")
    )


def store_revenue(
    orders: DataFrame,
    customer: DataFrame,
    nation: DataFrame,
    start: dt.date = dt.date(1996, 1, 1),
    end: dt.date = dt.date(1996, 12, 31),
    keep_empty: bool = False,
) -> DataFrame:
    """Revenue per store in an inclusive date range; optionally every store, idle ones at 0.

    Orders are filtered (pushed into the scan) and summed per store before the
    join, so the join sees one row per active store.
    """
    order_date = F.to_date("o_orderdate")
    amounts = (
        orders.where(order_date.between(F.lit(start), F.lit(end)))
        .groupBy(F.col("o_custkey").alias("store_id"))
        .agg(F.sum(F.col("o_totalprice").cast("decimal(10,2)")).cast("decimal(38,2)").alias("revenue"))
    )
    stores = _located(customer, nation).select(
        F.col("c_custkey").alias("store_id"), F.col("c_name").alias("store_name"), F.col("n_name").alias("location")
    )
    if keep_empty:
        return stores.join(amounts, "store_id", "left").select(
            "store_id", "store_name", "location",
            F.coalesce("revenue", F.lit(0).cast("decimal(38,2)")).alias("revenue"),
        )
    return stores.join(amounts, "store_id").select("store_id", "store_name", "location", "revenue")


def products(part: DataFrame) -> DataFrame:
    return part.select(
        F.col("p_partkey").alias("product_id"), F.col("p_name").alias("product_name"), F.col("p_retailprice").alias("price")
    )


def products_above_avg_price(part: DataFrame) -> DataFrame:
    p = products(part)
    mean = F.broadcast(p.agg(F.avg("price").alias("_avg")))  # one row
    return p.crossJoin(mean).where(F.col("price") > F.col("_avg")).drop("_avg")


def high_priced_products(part: DataFrame, x: float = 100, view_name: str | None = "high_priced_products") -> DataFrame:
    """Products priced above ``x``, registered as a view over the current rows."""
    out = products(part).where(F.col("price") > x)
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


# --------------------------------------------------------------------------- jobs over a table folder


def run_orders_with_customers(spark: SparkSession, base: str) -> DataFrame:
    return orders_with_customers(
        read_table(spark, base, "orders"), read_table(spark, base, "customer"), read_table(spark, base, "nation")
    )


def run_store_revenue(spark, base):
    return store_revenue(
        read_table(spark, base, "orders"), read_table(spark, base, "customer"), read_table(spark, base, "nation")
    )


def run_products_above_avg_price(spark, base):
    return products_above_avg_price(read_table(spark, base, "part"))


def run_high_priced_products(spark, base):
    return high_priced_products(read_table(spark, base, "part"))
