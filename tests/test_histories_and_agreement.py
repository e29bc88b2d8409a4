"""Price periods, category figures and feed agreement against plain Python over the same rows."""

import collections
import itertools
import statistics

import numpy as np
import pytest

from tessera.plans import catalog, listings, weather


def periods_by_hand(rows):
    seen = collections.defaultdict(dict)
    for r in sorted(rows, key=lambda r: (r.landed_at, r.path, r.position)):
        if r.book_id is not None:
            seen[r.book_id][r.source_date] = (r.price, r.availability)
    out = set()
    for book, dates in seen.items():
        before = None
        runs = itertools.groupby(sorted(dates.items()), key=lambda item: item[1])
        for n, ((price, stock), run) in enumerate(runs, 1):
            days = [day for day, _ in run]
            change = None if price is None or before is None else price - before
            out.add((book, n, price, stock, days[0], days[-1], len(days), change))
            before = price
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_periods(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    rows = catalog.parse_records(catalog.page_records(spark.read.parquet(f"{base}/book_pages.parquet"))).collect()
    assert set(map(tuple, catalog.run_book_price_history(spark, base).collect())) == periods_by_hand(rows)


def test_price_periods_of_small_rows(spark):
    """Made-up observations: gaps, a price that returns, nulls, two files and two records on one date."""
    data = [
        (1, "2024-01-01", 5.0, 1, "2024-01-01", "a", 0), (1, "2024-01-09", 5.0, 1, "2024-01-09", "a", 0),
        (1, "2024-01-10", 6.0, 1, "2024-01-10", "a", 0), (1, "2024-01-11", None, 1, "2024-01-11", "a", 0),
        (1, "2024-01-12", None, 1, "2024-01-12", "a", 0), (1, "2024-01-13", 5.0, 1, "2024-01-13", "a", 0),
        (2, "2024-01-01", 1.0, 0, "2024-01-02", "a", 0), (2, "2024-01-01", 2.0, 0, "2024-01-02", "b", 0),
        (2, "2024-01-01", 3.0, 0, "2024-01-02", "b", 1), (2, "2024-01-02", 3.0, None, "2024-01-01", "a", 0), (None, "2024-01-02", 3.0, None, "2024-01-01", "a", 0),
    ]
    rows = spark.createDataFrame(data, "book_id int, day string, price double, availability int, landed string, path string, position int")
    rows = rows.selectExpr("book_id", "date(day) source_date", "price", "availability", "timestamp(landed) landed_at", "path", "position")
    found = set(map(tuple, catalog.book_price_history(rows).collect()))
    assert found == periods_by_hand(rows.collect()) and len(found) == 6


def report_by_hand(rows):
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r.category_name].append(r)
    for name, members in groups.items():
        prices = [r.price_usd for r in members if r.price_usd is not None]
        sold = [(-r.qty_sold, r.product_title) for r in members if r.qty_sold is not None and r.product_title is not None]
        yield name, (
            len(members), statistics.median(prices) if prices else None, statistics.fmean(r.pct_discount for r in members),
            sum(r.qty_sold or 0 for r in members), sum(r.price_usd * r.qty_sold for r in members if None not in (r.price_usd, r.qty_sold)), min(sold)[1] if sold else None,
        )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_category_report(spark, data_dir, folder):
    rows = listings.consolidate_listings(spark.read.parquet(f"{data_dir}/{folder}/listing_rows.parquet")).collect()
    found = {r.category_name: tuple(r)[1:] for r in listings.run_listing_category_report(spark, f"{data_dir}/{folder}").collect()}
    expected = dict(report_by_hand(rows))
    assert found.keys() == expected.keys()
    for name, row in expected.items():
        assert_close(found[name], row)


def test_category_report_with_a_large_category(spark):
    """Made-up products: one category with half of all rows, even and odd counts, ties, and one without prices."""
    rows = [("big", f"t{k % 50}", float(k * 7919 % 1000), k % 13, float(k % 3)) for k in range(3000)]
    rows += [(f"c{k % 97}", f"t{k}", float(k % 10), k % 5 or None, 0.0) for k in range(3000)] + [("none", None, None, 4, 1.0), (None, "x", 2.0, None, 0.0)]
    products = spark.createDataFrame(rows, "category_name string, product_title string, price_usd float, qty_sold int, pct_discount float")
    found = {r.category_name: tuple(r)[1:] for r in listings.listing_category_report(products).collect() }
    for name, row in report_by_hand(products.collect()):
        assert_close(found[name], row) if name else None


def assert_close(found, expected):
    """Equal rows, numbers up to rounding."""
    assert len(found) == len(expected)
    for x, y in zip(found, expected):
        assert x == (pytest.approx(y, rel=1e-7, abs=1e-9) if isinstance(y, float) else y), (found, expected)


def agreement_by_hand(a, b):
    measures = weather.SHARED
    left, right = ({(r.city, r.date): r for r in rows if r.date} for rows in (a, b))
    common = collections.defaultdict(list)
    for key in left.keys() & right.keys():
        common[key[0]].append(key)
    for city, keys in common.items():
        for m in measures:
            pairs = [(left[k][m], right[k][m]) for k in keys]
            pairs = np.array([p for p in pairs if not {None, weather.FILL_VALUE} & set(p)], float).reshape(-1, 2)
            difference = pairs[:, 0] - pairs[:, 1]
            varies = len(pairs) and (pairs.min(0) < pairs.max(0)).all()
            yield (city, m), (len(pairs), difference.mean() if len(pairs) else None, abs(difference).mean() if len(pairs) else None, np.corrcoef(pairs.T)[0, 1] if varies else None)


def check_agreement(found, a, b):
    found, expected = {(r.city, r.measure): tuple(r)[2:] for r in found}, dict(agreement_by_hand(a, b))
    assert found.keys() == expected.keys() and found
    for key, row in expected.items():
        assert_close(found[key], row)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_feed_agreement(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    a, b = weather.run_normalize_array_feed(spark, base), weather.run_normalize_map_feed(spark, base)
    check_agreement(weather.run_feed_agreement(spark, base).collect(), a.collect(), b.collect())


def test_agreement_of_small_series(spark):
    """Made-up days: a constant series, fill values, a measure never known on both sides, a city in one feed only."""
    types = "city string, date string, " + ", ".join(f"{m} double" for m in weather.SHARED)
    a = [("x", f"2024-01-0{k}", 0.1 * k, 5.1, float(k), -999.0, None, k % 2 + 0.3, 1e9 + k / 10) for k in range(1, 8)] + [("only a", "2024-01-01", *[1.0] * 7)]
    b = [("x", f"2024-01-0{k}", 0.2 * k, k * 1.0, 7.0 if k < 7 else -999.0, 1.0, 2.0, None if k == 3 else k % 3 + 0.1, 1e9 - k / 7) for k in range(2, 9)]
    a, b = (spark.createDataFrame(rows, types).selectExpr("city", "date(date) date", *weather.SHARED) for rows in (a, b))
    check_agreement(weather.feed_agreement(a, b).collect(), a.collect(), b.collect())
