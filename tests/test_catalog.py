"""Book catalogue jobs against a plain-Python parse of the same pages."""

import datetime as dt
import json
import math
import os
import re

import numpy as np
import pandas as pd
import pytest

from tessera.plans import catalog as C

WHEN = dt.datetime(2026, 1, 2, 3, 4, 5)
BASE = "http://books.toscrape.com/catalogue/"
WORDS = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}


def _folder_date(path):
    folder = path.split("/")[-2]
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", folder):
        return None
    try:
        return dt.date.fromisoformat(folder)
    except ValueError:
        return None


def _int(s):
    try:
        return int(s)
    except (TypeError, ValueError):
        return None


def brute_catalog(pages: pd.DataFrame):
    rows, rejects = [], []
    for p in pages.itertuples(index=False):
        d = _folder_date(p.path)
        if d is None:
            continue
        try:
            doc = json.loads(p.content)
        except ValueError:
            rejects.append((p.path, "invalid_json"))
            continue
        if not isinstance(doc, list):
            rejects.append((p.path, "not_array"))
            continue
        stem = p.path.split("/")[-1].rsplit(".", 1)[0]
        m = re.search(r"\d+", stem)
        page = _int(m.group(0)) if m else None
        page = None if page == 0 else page
        for rec in doc:
            rec = rec if isinstance(rec, dict) else {}
            link = rec.get("link") if rec.get("link") is not None else rec.get("url")
            link = None if link is None else str(link)
            book_id = None
            if link is not None:
                segs = [s for s in link.split("/") if "_" in s]
                book_id = _int(segs[0].split("_")[-1]) if segs else None
            price = rec.get("price")
            price = None if price is None else re.sub(r"[^0-9.]", "", str(price))
            try:
                price = float(price) if price else None
            except ValueError:
                price = None
            url = None
            if link is not None:
                url = BASE + re.sub(r"^(\.\./|/)+", "", link.replace("catalogue/", ""))
            avail = rec.get("availability")
            title = rec.get("title")
            rows.append((book_id, None if title is None else str(title), price, WORDS.get(rec.get("rating"), 0),
                         1 if avail is not None and "in stock" in str(avail).lower() else 0, url, page, d))
    cols = ["book_id", "title", "price", "rating", "availability", "url", "page_number", "source_date"]
    return pd.DataFrame(rows, columns=cols), rejects


def _canon(df, cols):
    out = []
    for r in df[cols].itertuples(index=False):
        out.append(tuple(None if (isinstance(v, float) and math.isnan(v)) or v is None or v is pd.NaT else
                         (round(v, 6) if isinstance(v, float) else (int(v) if isinstance(v, (np.integer,)) else v))
                         for v in r))
    return sorted(out, key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    base = os.path.join(data_dir, request.param)
    pages = pd.read_parquet(os.path.join(base, "book_pages.parquet"))
    return base, brute_catalog(pages)


def test_clean_catalog_equals_brute_force(spark, folder):
    base, (want, _) = folder
    got = C.clean_catalog(spark.read.parquet(f"{base}/book_pages.parquet"), WHEN).toPandas()
    assert set(got["ingestion_time"]) == {pd.Timestamp(WHEN)}
    cols = list(want.columns)
    assert len(got) == len(want) > 0
    assert _canon(got, cols) == _canon(want, cols)


def test_rejected_pages(spark, folder):
    base, (_, rejects) = folder
    got = sorted(tuple(r) for r in C.rejected_pages(spark.read.parquet(f"{base}/book_pages.parquet")).collect())
    assert got == sorted(rejects)


def _default_filter(cat):
    prices = cat["price"].dropna()
    lo, hi = prices.min(), prices.max()
    if lo == hi:
        keep = cat
    else:
        keep = cat[cat["price"].between(lo, hi)]
    return keep[keep["rating"] >= 1]


def test_dashboard_figures(spark, folder):
    base, (want, _) = folder
    cat = C.clean_catalog(spark.read.parquet(f"{base}/book_pages.parquet"), WHEN)
    f = _default_filter(want)
    o = C.catalog_overview(cat).collect()[0]
    assert o.book_count == len(f)
    assert math.isclose(o.avg_price, f["price"].mean()) and math.isclose(o.avg_rating, f["rating"].mean())
    assert math.isclose(o.pct_in_stock, 100 * f["availability"].mean())
    rc = {r.rating: r.book_count for r in C.rating_counts(cat).collect()}
    assert rc == f["rating"].value_counts().to_dict()
    tiers = {r.tier: r.book_count for r in C.price_tiers(cat).collect()}
    p = f["price"]
    assert tiers == {"Budget": int(((p > 0) & (p <= 20)).sum()), "Mid-Range": int(((p > 20) & (p <= 40)).sum()),
                     "Premium": int((p > 40).sum())}
    hist = C.price_histogram(cat).orderBy("bin").collect()
    assert [r.bin for r in hist] == list(range(1, 21))
    pr = p.dropna()
    lo, hi = pr.min(), pr.max()
    w = (hi - lo) / 20
    bins = np.minimum(20, np.floor((pr - lo) / w) + 1).astype(int)
    assert [r.book_count for r in hist] == [int((bins == b).sum()) for b in range(1, 21)]
    top = C.top_rated_books(cat).collect()
    s = f.assign(_np=f["price"].isna(), _nb=f["book_id"].isna(), _npg=f["page_number"].isna())
    s = s.sort_values(["rating", "_np", "price", "_nb", "book_id", "source_date", "_npg", "page_number", "title"],
                      ascending=[False, True, False, True, True, True, True, True, True])
    assert [r.title for r in top] == list(s["title"][:10])
    assert [r.position for r in top] == list(range(1, 11))


def test_mixed_types_and_validation(spark, folder):
    base, _ = folder
    pages = spark.read.parquet(f"{base}/book_pages.parquet")
    mixed = {r.field: list(r.types) for r in C.mixed_type_fields(pages).collect()}
    assert mixed.get("price") == ["number", "string"]
    report = {(r.check, r.field): r.value for r in C.validate_book_records(pages).collect()}
    assert ("duplicates", None) in report
    assert report[("mixed_types", "price")] == "number,string"


def test_current_book_catalog_latest_wins(spark, folder):
    base, _ = folder
    pages = spark.read.parquet(f"{base}/book_pages.parquet")
    got = C.current_book_catalog(pages)
    assert got.count() == got.select("book_id").distinct().count()
    parsed = C.parse_records(C.page_records(pages)).where("book_id is not null")
    latest = parsed.groupBy("book_id").agg({"source_date": "max"}).withColumnRenamed("max(source_date)", "d")
    assert got.join(latest, "book_id").where("source_date <> d").count() == 0


def test_merge_current_catalog_in_two_loads(spark, sf001, tmp_out):
    """Loading pages in two halves gives the same current catalog as one load."""
    pages = spark.read.parquet(f"{sf001}/book_pages.parquet")
    first, second = pages.where("landed_at < '2026-05-01'"), pages.where("landed_at >= '2026-05-01'")
    v1 = C.merge_current_catalog(first, None, os.path.join(tmp_out, "v1"))
    v2 = C.merge_current_catalog(second, os.path.join(tmp_out, "v1"), os.path.join(tmp_out, "v2"))
    assert v1.count() > 0
    once = C.current_book_catalog(pages)
    assert v2.exceptAll(once).count() == 0 and once.exceptAll(v2).count() == 0
