"""Weather feed jobs against a plain-Python flattening of the same payloads."""

import datetime as dt
import json
import math
import os

import pandas as pd
import pytest

from tessera.plans import weather as W


def _latest(df):
    return df.sort_values("landed_at").groupby("path").tail(1)


def _doc(text):
    try:
        d = json.loads(text)
    except ValueError:
        return None
    return d if isinstance(d, dict) else None


def _num(x):
    if x is None or isinstance(x, bool) or isinstance(x, (dict, list)):
        return None
    try:
        return float(x)
    except ValueError:
        return None


def _date(s, fmt):
    try:
        return dt.datetime.strptime(s, fmt).date()
    except (TypeError, ValueError):
        return None


def _ts(s):
    try:
        return dt.datetime.strptime(s, "%Y-%m-%dT%H:%M")
    except (TypeError, ValueError):
        return None


def brute_array(feed):
    rows = []
    for r in _latest(feed).itertuples(index=False):
        d = _doc(r.payload)
        if d is None or "daily" not in d:
            continue
        daily = d["daily"] if isinstance(d["daily"], dict) else {}
        times = daily.get("time") if isinstance(daily.get("time"), list) else []
        tz = d.get("timezone_abbreviation")
        for i, t in enumerate(times):
            row = {"city": r.path.split("/")[2], "date": _date(t, "%Y-%m-%d"),
                   "time_zone": None if tz is None else str(tz)}
            for src, dst in W.ARRAY_MEASURES.items():
                arr = daily.get(src)
                row[dst] = _num(arr[i]) if isinstance(arr, list) and i < len(arr) else None
            for src in W.ARRAY_TIMES:
                arr = daily.get(src)
                row[src] = _ts(arr[i]) if isinstance(arr, list) and i < len(arr) else None
            rows.append(row)
    return pd.DataFrame(rows)


def brute_map(feed):
    cells = {}
    for r in _latest(feed).itertuples(index=False):
        d = _doc(r.payload)
        props = d.get("properties") if d else None
        if not isinstance(props, dict) or "parameter" not in props:
            continue
        params = props["parameter"] if isinstance(props["parameter"], dict) else {}
        for src, dst in W.MAP_MEASURES.items():
            series = params.get(src)
            if not isinstance(series, dict):
                continue
            for k, v in series.items():
                row = cells.setdefault((r.path, k), {"city": r.path.split("/")[2], "date": _date(k, "%Y%m%d")})
                row[dst] = _num(v)
    return pd.DataFrame(list(cells.values()))


def _rows(df, cols):
    out = []
    for r in df[cols].itertuples(index=False):
        out.append(tuple(None if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT
                         else (round(v, 9) if isinstance(v, float) else
                               (v.to_pydatetime() if isinstance(v, pd.Timestamp) else v)) for v in r))
    return sorted(out, key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def feeds(request, data_dir):
    base = os.path.join(data_dir, request.param)
    return base, pd.read_parquet(f"{base}/array_feed.parquet"), pd.read_parquet(f"{base}/map_feed.parquet")


def test_normalize_array_feed(spark, feeds):
    base, a, _ = feeds
    got = W.run_normalize_array_feed(spark, base).toPandas()
    want = brute_array(a)
    cols = [c for c in W.ARRAY_COLUMNS if c not in ("year", "month")]
    assert len(got) == len(want) > 0
    assert _rows(got, cols) == _rows(want, cols)
    assert (got["year"] == pd.to_datetime(got["date"]).dt.year).all()


def test_normalize_map_feed(spark, feeds):
    base, _, m = feeds
    got = W.run_normalize_map_feed(spark, base).toPandas()
    want = brute_map(m)
    cols = [c for c in W.MAP_COLUMNS if c not in ("year", "month")]
    for c in cols:
        if c not in want:
            want[c] = None
    assert len(got) == len(want) > 0
    assert _rows(got, cols) == _rows(want, cols)


def test_silver_and_gold(spark, feeds, tmp_out):
    base, a, m = feeds
    pa, pm = brute_array(a), brute_map(m)
    for c in W.MAP_COLUMNS:
        if c not in pm:
            pm[c] = None
    merged = pa.merge(pm, on=["city", "date"], how="outer", suffixes=("_p", "_s"))
    for c in W.SHARED:
        merged[c] = merged[f"{c}_p"].where(merged[f"{c}_p"].notna(), merged[f"{c}_s"])
    silver = W.run_build_silver(spark, base).toPandas()
    cols = ["city", "date"] + W.SHARED + W.PRIMARY_ONLY + W.SECONDARY_ONLY
    assert list(silver.columns) == W.SILVER_COLUMNS
    assert len(silver) == len(merged)
    assert _rows(silver, cols) == _rows(merged, cols)
    merged["year"] = pd.to_datetime(merged["date"]).dt.year
    yearly = merged.groupby(["city", "year"]).agg(
        average_temperature=("temperature_mean", "mean"), total_precipitation=("precipitation", "sum"))
    got = W.run_city_year_summary(spark, base).toPandas().set_index(["city", "year"]).sort_index()
    assert len(got) == len(yearly)
    for k, r in yearly.iterrows():
        assert math.isclose(got.loc[k, "average_temperature"], r.average_temperature, rel_tol=1e-9)
    temps = {(r.city, r.year): r.avg_temperature for r in W.run_city_year_temperature(spark, base).collect()}
    assert all(temps[k] == round(v, 2) or math.isclose(temps[k], round(v, 2)) for k, v in
               yearly["average_temperature"].items())
    overlap = W.run_feed_overlap_counts(spark, base).toPandas()
    assert overlap[["days_both", "days_array_only", "days_map_only"]].to_numpy().sum() == len(merged)


def test_invalid_payloads_and_backfill(spark, feeds):
    base, a, m = feeds
    bad = set()
    for name, feed, key in (("array_feed", a, ("daily",)), ("map_feed", m, ("properties", "parameter"))):
        for r in _latest(feed).itertuples(index=False):
            d = _doc(r.payload)
            ok = d is not None and key[0] in d and (len(key) == 1 or (isinstance(d[key[0]], dict) and key[1] in d[key[0]]))
            if not ok:
                bad.add((name, r.path))
    got = {(r.feed, r.path) for r in W.run_invalid_payloads(spark, base).collect()}
    assert got == bad
    manifest = W.run_backfill_manifest(spark, base).toPandas()
    places = pd.read_parquet(f"{base}/places.parquet")
    landed = set()
    for name, feed, key in (("array_feed", a, ("daily",)), ("map_feed", m, ("properties", "parameter"))):
        for r in _latest(feed).itertuples(index=False):
            if (name, r.path) not in bad:
                parts = r.path.split("/")
                landed.add((parts[2], int(parts[3]), name))
    want = {(c, y, f) for c in places["name"].unique() for y in range(2016, 2025) for f in ("array_feed", "map_feed")} - landed
    assert set(zip(manifest.city, manifest.year, manifest.feed)) == want
    assert set(manifest.loc[manifest.feed == "map_feed", "start_date"].str.len()) <= {8}


def test_extend_place_cache_keeps_cached_rows(spark, feeds):
    base, _, _ = feeds
    got = W.run_extend_place_cache(spark, base).toPandas()
    places = pd.read_parquet(f"{base}/places.parquet")
    assert got["name"].is_unique
    assert set(places["name"]) <= set(got["name"])
    first = places.sort_values(["cached_at", "latitude", "longitude"]).groupby("name").head(1).set_index("name")
    g = got.set_index("name")
    for name, r in first.iterrows():
        assert g.loc[name, "latitude"] == r.latitude and g.loc[name, "cached_at"] == r.cached_at


def test_map_feed_is_laid_out_payload_by_payload(spark):
    # Made-up series whose days differ: one lacks a day, one has a day of its own, one is no object.
    series = {"T2M": {"20200102": 2, "20200101": 1.5}, "PS": {"20200103": "x", "20200101": 7}, "TS": 3}
    rows = [("bronze/map_feed/A/2020/A_2020.json", dt.datetime(2021, 1, 1), json.dumps({"properties": {"parameter": series}}))]
    days = W.normalize_map_feed(spark.createDataFrame(rows, "path string, landed_at timestamp_ntz, payload string"))
    got = sorted((r.date.day, r.temperature_mean, r.surface_pressure, r.surface_temperature) for r in days.collect())
    assert [r[0] for r in got] == [1, 2, 3] and [r[1:] for r in got] == [(1.5, 7.0, None), (2.0, None, None), (None, None, None)]
    plan = days._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1, plan  # the latest landing per path; cells of many payloads are never gathered


def test_a_feed_in_one_file_is_dealt_out_before_payloads_are_compared(spark, tmp_out, capsys):
    """Made-up landings: a task that reads them must not sort the payloads of the whole file."""
    rows = [(f"bronze/array_feed/c{k % 50}/2020/c.json", dt.datetime(2024, 1, 1 + k // 50), f"text {k}") for k in range(150)]
    spark.createDataFrame(rows, "path string, landed_at timestamp_ntz, payload string").coalesce(1).write.parquet(f"{tmp_out}/feed")
    latest = W.latest_landings(spark.read.parquet(f"{tmp_out}/feed"))
    latest.explain()
    plan = capsys.readouterr().out
    scan = plan.rindex("FileScan")
    assert plan.rindex("Exchange hashpartitioning(path", 0, scan) > plan.rindex("partial_max_by", 0, scan)
    assert sorted(r.payload for r in latest.collect()) == sorted(f"text {k}" for k in range(100, 150))


def test_landings_are_dealt_into_a_bounded_number_of_parts(spark, capsys):
    """Made-up landings: with more parts a task would hold all payloads that it reads."""
    rows = [("bronze/array_feed/c/2020/c.json", dt.datetime(2024, 1, k), f"text {k}") for k in (1, 2)]
    feed = spark.createDataFrame(rows, "path string, landed_at timestamp_ntz, payload string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        latest = W.latest_landings(feed)
        latest.explain()
        assert [r.payload for r in latest.collect()] == ["text 2"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    plan = capsys.readouterr().out
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(path" in line and "landed_at" in line.split("ENSURE")[0].split("REPARTITION")[0]]
    assert dealt and all(", 200)" in line for line in dealt), plan
