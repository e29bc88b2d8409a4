"""Exact decimal ratios against Python's Decimal on random and boundary values."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from tessera.functions.numeric import mean_half_away, money_or_zero, ratio_half_away


def _expected(num: Decimal, den: Decimal, scale: int):
    if den == 0:
        return None
    with localcontext() as ctx:
        ctx.prec = 80
        return (num / den).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def test_ratio_half_away_matches_decimal(spark):
    rnd = random.Random(11)
    rows = []
    for _ in range(400):
        num = Decimal(rnd.randint(-10**9, 10**9)).scaleb(-4)
        den = Decimal(rnd.choice([0, rnd.randint(-10**7, 10**7), rnd.randint(-300, 300)])).scaleb(-2)
        rows.append((num, den))
    # Boundary cases: exact halves at the last kept digit, both signs.
    rows += [(Decimal("1.0050"), Decimal("1.00")), (Decimal("-1.0050"), Decimal("1.00")),
             (Decimal("0.0001"), Decimal("-0.02")), (Decimal("2.5000"), Decimal("2.00"))]
    df = spark.createDataFrame(rows, "num decimal(18,4), den decimal(18,2)")
    got = df.select("num", "den", ratio_half_away(F.col("num"), 4, F.col("den"), 2, 5).alias("r")).collect()
    for r in got:
        assert r.r == _expected(r.num, r.den, 5), (r.num, r.den, r.r)


def test_mean_half_away(spark):
    df = spark.createDataFrame([(Decimal("10.01"), 2), (Decimal("-10.01"), 2), (Decimal("1.00"), 3), (None, 0)],
                               "s decimal(38,2), n long")
    got = [r[0] for r in df.select(mean_half_away(F.col("s"), 2, F.col("n"), 2)).collect()]
    assert got == [Decimal("5.01"), Decimal("-5.01"), Decimal("0.33"), None]


def test_money_or_zero(spark):
    vals = ["£1,200.50", "1200.50", "1,200", "", "-", "n/a", "TBC", "-£3.10", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(money_or_zero(F.col("v"))).collect()]
    assert got == [Decimal("1200.50"), Decimal("1200.50"), Decimal("1200.00"), 0, 0, 0, 0, Decimal("-3.10"), 0]
