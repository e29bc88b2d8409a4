"""Listing consolidation against a plain-Python parse, and CSV folder round trips."""

import math
import os
import re

import numpy as np
import pandas as pd
import pytest

from tessera.plans import listings as L


def _title(s):
    return "".join(p[:1].upper() + p[1:].lower() for p in re.findall(r"[^\W\d_]+|[\W\d_]+", s))


def _category(name):
    parts = name.split(".")[0].split("-")
    return "Unknown" if len(parts) < 2 else _title(parts[-2].replace("_", " "))


def _num(s, thousands=False):
    if s is None:
        return None
    if thousands:
        s = re.sub(r"(?<=\d),(?=\d{3})", "", s)
    m = re.search(r"\d+(?:\.\d+)?", s)
    return float(m.group(0)) if m else None


def _qty(s):
    if s is None:
        return None
    m = re.search(r"(\d+(?:\.\d+)?)([kK])?", s)
    if not m:
        return None
    from decimal import Decimal
    v = Decimal(m.group(1)) * (1000 if m.group(2) else 1)
    v = int(v)
    return v if -2**31 <= v < 2**31 else None


def _rank(s):
    m = re.search(r"\d+", s) if s is not None else None
    if not m:
        return 0
    v = int(m.group(0))
    return v if v < 2**31 else 0


def _color(s):
    if s is None or not re.fullmatch(r"[+-]?\d+", s.strip()):
        return None
    v = int(s.strip())
    return v if -2**31 <= v < 2**31 else None


def brute(rows: pd.DataFrame) -> set:
    out = set()
    for r in rows.itertuples(index=False):
        def f(c, r=r):
            v = getattr(r, c)
            return None if pd.isna(v) else v

        sub = f("rank_sub")
        rc = "Unknown" if sub is None else re.sub(r"(?i)^(top|rated|in)\s+", "", sub)
        price = _num(f("price"), thousands=True)
        disc = _num(f("discount"))
        out.add((
            _category(r.source_file),
            f("goods_title_link__jump") if f("goods_title_link__jump") is not None else f("goods_title_link"),
            _rank(f("rank_title")), rc,
            None if price is None else float(np.float32(price)),
            _qty(f("selling_proposition")),
            float(np.float32(disc if disc is not None else 0)),
            _color(f("color_count")),
        ))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_consolidate_equals_brute_force(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    rows = spark.read.parquet(f"{base}/listing_rows.parquet")
    got = L.consolidate_listings(rows).collect()
    got = [tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r) for r in got]
    want = brute(pd.read_parquet(f"{base}/listing_rows.parquet"))
    assert len(got) == len(set(got)) == len(want)
    assert set(got) == want


def test_publish_and_stage_counts(spark, sf001, tmp_out):
    rows = spark.read.parquet(f"{sf001}/listing_rows.parquet")
    table, counts = L.publish_listings(rows, os.path.join(tmp_out, "listings"))
    n_out = L.consolidate_listings(rows).count()
    assert table.count() == n_out
    stages = {r.stage: (r.row_count, r.column_count) for r in L.listing_stage_counts(rows).collect()}
    assert stages == {r.stage: (r.row_count, r.column_count) for r in counts.collect()}
    assert stages["loaded"] == (rows.count(), 10) and stages["deduplicated"] == (n_out, 8)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder):
    from tessera.plans import listings_sql
    from tests.oracle import assert_same_rows

    base = os.path.join(data_dir, folder)
    rows = spark.read.parquet(f"{base}/listing_rows.parquet")
    assert assert_same_rows(L.consolidate_listings(rows), base, listings_sql.CONSOLIDATE_LISTINGS_SQL) > 0
    assert_same_rows(L.listing_stage_counts(rows), base, listings_sql.LISTING_STAGE_COUNTS_SQL)
