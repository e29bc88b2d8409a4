"""Reports on what customers buy: products ordered together, customer scores and how many come back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.ordered import with_prefix_totals
from tessera.operators.pairs import pairs_sharing_value
from tessera.plans.retail import clean_lines

FIGURES = ["recency", "frequency", "monetary"]
SCORES = 5


def products_bought_together(lines: DataFrame) -> DataFrame:
    """One row per pair of products that share an order: counts of orders and ``lift``.

    ``lift`` is how much more often the two are ordered together than they would
    be if orders picked products independently. Several lines of a product in
    one order count once. An order of thousands of products has millions of
    pairs, so it is cut into cells that different tasks pair up, and pairs are
    counted in the task that made them before anything is shuffled.
    """
    held = lines.where("product_id is not null and order_id is not null").select("order_id", "product_id").distinct()
    orders = F.broadcast(lines.agg(F.count_distinct("order_id").alias("orders")))  # one row
    per_product = held.groupBy("product_id").agg(F.count("*").alias("n"))
    pairs = pairs_sharing_value(held, "order_id", "product_id").groupBy("id_a", "id_b").agg(F.count("*").alias("orders_together"))
    named = pairs.select(F.col("id_a").alias("product_a"), F.col("id_b").alias("product_b"), "orders_together")
    for side in ("a", "b"):
        named = named.join(per_product.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_together").cast("double") * F.col("orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return named.crossJoin(orders).select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def customer_figures(lines: DataFrame) -> DataFrame:
    """Per customer: days since the last order, number of orders and total sales."""
    newest = F.broadcast(lines.agg(F.max("order_date").alias("newest")))  # one row
    grouped = lines.groupBy("customer_id").agg(
        F.max("order_date").alias("last"), F.count_distinct("order_id").alias("frequency"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(38,2)").alias("monetary"),
    )
    return grouped.crossJoin(newest).select("customer_id", F.date_diff("newest", "last").alias("recency_days"), "frequency", "monetary")


def customer_rfm_scores(lines: DataFrame) -> DataFrame:
    """Scores from 1 (worst) to 5 for how recently, how often and for how much each customer bought.

    A score is 1 + 5 * w / n, rounded down, for w of the n customers strictly
    worse. Customers are first counted per value of a figure, and running totals
    over these counts show at which value each score begins. These at most 15
    values then score every customer, so customers are never ranked in one task
    nor joined on a value that most of them have.
    """
    customers = customer_figures(lines)
    worth = {"recency": -F.col("recency_days"), "frequency": F.col("frequency"), "monetary": F.col("monetary")}  # larger is better
    values = [F.struct(F.lit(k).alias("figure"), worth[f].cast("decimal(38,2)").alias("value")) for k, f in enumerate(FIGURES)]
    counts = customers.select(F.explode(F.array(*values)).alias("v")).groupBy("v.figure", "v.value").agg(F.count("*").alias("k"))
    ranked = with_prefix_totals(counts, [F.asc("figure"), F.asc("value")], ["k"])
    # Every customer has a value of every figure, so a figure's totals start at figure * n.
    n = F.broadcast(counts.where("figure = 0").agg(F.sum("k").alias("n")))  # one row
    worse = F.col("k_running_sum") - F.col("k") - F.col("figure") * F.col("n")
    scored = ranked.crossJoin(n).select("figure", "value", (F.floor(worse * SCORES / F.col("n")) + 1).alias("score"))
    starts = scored.groupBy("figure", "score").agg(F.min("value").alias("start")).collect()

    def score(k: int, figure: str) -> F.Column:
        steps = sorted((r.start, r.score) for r in starts if r.figure == k)
        return reduce(lambda out, s: F.when(worth[figure] >= F.lit(s[0]), s[1]).otherwise(out), steps, F.lit(1)).cast("int").alias(f"{figure}_score")

    return customers.select("customer_id", "recency_days", "frequency", "monetary", *[score(k, f) for k, f in enumerate(FIGURES)])


def customer_retention(lines: DataFrame) -> DataFrame:
    """Of the customers won in each month, how many buy again in every later month, and for how much.

    A customer belongs to the month of the first order. Lines are summed per customer
    and month before anything else, so even a customer with most of the lines
    becomes one row a month. Months without a sale are filled in for each cohort up
    to the month of the latest order.
    """
    monthly = lines.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("sales").alias("sales"))
    first = monthly.withColumn("first_month", F.min("month").over(Window.partitionBy("customer_id")))
    later = F.months_between("month", "first_month").cast("int")
    cells = first.groupBy("first_month", later.alias("months_since")).agg(F.count("*").alias("active"), F.sum("sales").alias("sales"))
    # Every customer is active in the first month, so that count is the size of the cohort.
    newest = F.broadcast(lines.agg(F.trunc(F.max("order_date"), "month").alias("newest")))  # one row
    last = F.months_between("newest", "first_month").cast("int")
    grid = cells.where("months_since = 0").crossJoin(newest).select(
        "first_month", F.col("active").alias("cohort_size"), F.explode(F.sequence(F.lit(0), last)).alias("months_since")
    )
    active = F.coalesce("active", F.lit(0))
    return grid.join(cells, ["first_month", "months_since"], "left").select(
        "first_month", "months_since", "cohort_size", active.alias("active_customers"), (active / F.col("cohort_size")).alias("retention"),
        F.coalesce("sales", F.lit(0)).cast("decimal(38,2)").alias("sales"),
    )


# --------------------------------------------------------------------------- jobs over a table folder


def run_products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    return products_bought_together(clean_lines(spark, base))


def run_customer_rfm_scores(spark: SparkSession, base: str) -> DataFrame:
    return customer_rfm_scores(clean_lines(spark, base))


def run_customer_retention(spark: SparkSession, base: str) -> DataFrame:
    return customer_retention(clean_lines(spark, base))
