"""Tables that jobs write beside their result, read back from storage."""

import os

import pandas as pd

from tessera.operators import quality
from tessera.plans import catalog, listings, retail, staff, weather
from tessera.sources.tables import read_table


def _counts(spark, path):
    return {r.measure: r.value for r in spark.read.parquet(f"{path}_counts").collect()}


def test_clean_lines_log_row_counts(spark, sf001, tmp_out):
    path = os.path.join(tmp_out, "lines")
    table, _ = retail.publish_clean_order_lines(retail.raw_order_lines(spark, sf001), path)
    got, raw = _counts(spark, path), len(pd.read_parquet(f"{sf001}/order_lines.parquet"))
    assert got == {"rows_before": raw, "rows_after": table.count(), "repeats_removed": raw - table.count()}


def test_listings_log_stage_counts(spark, sf001, tmp_out):
    path = os.path.join(tmp_out, "listings")
    rows = read_table(spark, sf001, "listing_rows")
    table, _ = listings.publish_listings(rows, path)
    assert _counts(spark, path) == {"loaded": rows.count(), "transformed": rows.count(), "deduplicated": table.count()}


def test_auto_clean_logs_its_report(spark, tmp_out):
    path = os.path.join(tmp_out, "clean")
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (3, None)], "n int, t string")
    quality.publish_auto_clean(df, path)
    assert _counts(spark, path) == {"rows_removed": 1, "cells_filled": 2}


def test_silver_writes_quarantine_and_gaps(spark, data_dir, tmp_out):
    base, path = os.path.join(data_dir, "odd"), os.path.join(tmp_out, "silver")
    feeds = read_table(spark, base, "array_feed"), read_table(spark, base, "map_feed")
    weather.publish_silver(*feeds, path)
    stored = spark.read.parquet(f"{path}_quarantine")
    assert sorted(map(str, stored.collect())) == sorted(map(str, weather.invalid_payloads(*feeds).collect()))
    gaps = spark.read.parquet(f"{path}_missing")
    assert sorted(map(str, gaps.collect())) == sorted(map(str, weather.run_missing_city_years(spark, base).collect()))
    for year in os.listdir(path):
        if year.startswith("year="):
            assert len([f for f in os.listdir(os.path.join(path, year)) if f.endswith(".parquet")]) == 1


def test_new_staff_join_the_stored_table(spark, sf001, tmp_out):
    path = os.path.join(tmp_out, "staff")
    read_table(spark, sf001, "staff").write.parquet(path)
    before = spark.read.parquet(path).count()
    added = staff.append_new_staff(spark, path, read_table(spark, sf001, "staff_changes"))
    assert added.count() > 0 and spark.read.parquet(path).count() == before + added.count()


def test_new_places_join_the_stored_cache_once(spark, sf001, tmp_out):
    path = os.path.join(tmp_out, "places")
    feed = read_table(spark, sf001, "array_feed")
    spark.createDataFrame([], "name string, latitude double, longitude double, elevation double, cached_at timestamp_ntz").write.parquet(path)
    first = weather.extend_place_cache(spark, path, feed).count()
    assert first > 0 and weather.extend_place_cache(spark, path, feed).count() == first


def test_region_totals_never_move_the_lines(spark, sf001):
    lines = retail.clean_lines(spark, sf001)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16KB")
    try:
        plan = retail.region_total_per_line(lines)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_catalog_figures_read_the_stored_catalog(spark, sf001):
    files = catalog.run_top_rated_books(spark, sf001).inputFiles()
    assert files and all("catalog_rows" in f for f in files)


def test_validation_of_any_table(spark):
    # Made-up cells: one column mixes numbers with text, one holds numbers only, one row is repeated.
    rows = [("1", "2", 5), ("x", "3e2", 5), ("x", "3e2", 5), (None, "-.5", None)]
    got = {(r["check"], r.column_name, r.value) for r in quality.validate_table(spark.createDataFrame(rows, "a string, b string, c int")).collect()}
    assert got == {("nulls", "a", "1"), ("nulls", "c", "1"), ("mixed_types", "a", "number:1,text:2"), ("duplicates", None, "1")}


def test_medians_do_not_depend_on_the_sketch(spark):
    df = spark.range(0, 5000, 1, 7).selectExpr("(id * 37) % 4999 AS a", "cast(id % 3 AS double) AS b", "if(id < 10, cast(id AS double), null) AS c")
    want = df.toPandas().median()
    for accuracy in (8, 100, 10000):
        got = {r.column_name: r.median for r in quality.exact_medians(df, accuracy=accuracy).collect()}
        assert got == {c: want[c] for c in "abc"}
