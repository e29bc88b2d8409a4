"""Text parsers on small invented values, including awkward ones."""

import pytest
from pyspark.sql import functions as F

from tessera.functions import text as T

CASES = [
    (T.quantity_sold, "1.3k+ sold", 1300),
    (T.quantity_sold, "5 sold this week", 5),
    (T.quantity_sold, "5 sold, 1.2k views", 5),
    (T.quantity_sold, "2K sold", 2000),
    (T.quantity_sold, "Best seller", None),
    (T.first_digits_int, "#35 Best Sellers", 35),
    (T.first_digits_int, "no digits", None),
    (T.strip_rank_prefix, "Top Rated in Mat", "Rated in Mat"),
    (T.strip_rank_prefix, "in Office", "Office"),
    (T.strip_rank_prefix, "Inflatables", "Inflatables"),
    (T.integer_text, " 4 ", 4),
    (T.integer_text, "many", None),
    (T.integer_text, "4.0", None),
    (T.digits_to_price, "Â£51.77", 51.77),
    (T.digits_to_price, "1.2.3", None),
    (T.digits_to_price, "-5.00", 5.0),
    (T.rating_from_word, "Three", 3),
    (T.rating_from_word, "three", 0),
    (T.in_stock_flag, "Not in stock", 1),
    (T.in_stock_flag, "Out of stock", 0),
    (T.id_from_link, "../../../catalogue/the-book_17/index.html", 17),
    (T.id_from_link, "../../x_abc/y_5/index.html", None),
    (T.category_from_filename, "shop-pet_supplies-0000012.csv", "Pet Supplies"),
    (T.category_from_filename, "nohyphen.csv", "Unknown"),
    (T.category_from_filename, "shop-o'brien_x2y-1.csv", "O'Brien X2Y"),
    (T.normalize_key, "\tKakaka Build \n", "kakaka build"),
]


@pytest.mark.parametrize("fn,value,expected", CASES, ids=[f"{c[0].__name__}:{c[1]}" for c in CASES])
def test_parsers(spark, fn, value, expected):
    got = spark.range(1).select(fn(F.lit(value)).alias("v")).first().v
    if isinstance(expected, float):
        assert got == pytest.approx(expected)
    else:
        assert got == expected


def test_first_decimal_thousands(spark):
    row = spark.range(1).select(
        T.first_decimal(F.lit("$1,299,999.50")).cast("double").alias("a"),
        T.first_decimal(F.lit("$1,299.00"), thousands=False).cast("double").alias("b"),
    ).first()
    assert row.a == 1299999.5 and row.b == 1.0
