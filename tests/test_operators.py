"""Distributed operators equal their one-task forms on small invented rows."""

import itertools
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.ordered import equal_count_bands, with_prefix_totals


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        day = 5 if i % 3 == 0 else rnd.randint(0, 40)  # one day holds a third of the rows
        amount = None if i % 11 == 0 else rnd.choice([0, 1, 2, 5, 10]) + rnd.randint(0, 3) / 4
        out.append((i, day, amount))
    return out


def test_prefix_totals_equal_plain_window(spark):
    df = spark.createDataFrame(_rows(), "id long, day int, amount double").repartition(7)
    order = [F.asc("day"), F.asc("id")]
    got = with_prefix_totals(df, order, ["amount"], num_ranges=5)
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select(
        "id",
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        F.sum("amount").over(w).alias("amount_running_sum"),
        F.count("amount").over(w).alias("amount_running_count"),
    )
    a = got.select("id", "position", "amount_running_sum", "amount_running_count")
    assert a.exceptAll(want).count() == 0 and want.exceptAll(a).count() == 0
    assert {r.total_rows for r in got.select("total_rows").distinct().collect()} == {3000}


def test_bands_equal_ntile(spark):
    for n in (1, 2, 3, 4, 5, 10, 11, 3000):
        df = spark.range(n).select(F.col("id"), (F.col("id") % 7).alias("v"))
        order = [F.desc("v"), F.asc("id")]
        got = with_prefix_totals(df, order, num_ranges=3).select(
            "id", equal_count_bands(F.col("position"), F.col("total_rows"), 3).alias("b"))
        want = df.select("id", F.ntile(3).over(Window.orderBy(*order)).alias("b"))
        assert got.exceptAll(want).count() == 0, n


def test_prior_max_equals_plain_window(spark):
    df = spark.createDataFrame(_rows(), "id long, day int, amount double").repartition(5)
    got = with_prefix_totals(df, [F.asc("id")], maxes=["day", "amount"], num_ranges=4)
    w = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("id", F.max("day").over(w).alias("day_prior_max"), F.max("amount").over(w).alias("amount_prior_max"))
    a = got.select("id", "day_prior_max", "amount_prior_max")
    assert a.exceptAll(want).count() == 0 and want.exceptAll(a).count() == 0
