"""Profiling and cleaning operators against pandas brute force and DuckDB."""

import math
import os
import re

import numpy as np
import pandas as pd
import pytest

from tessera.operators import quality
from tessera.plans import retail_sql, table_health
from tests.oracle import assert_same_rows


def test_null_counts_match_sql(spark, sf001):
    assert_same_rows(table_health.run_null_counts(spark, sf001), sf001, retail_sql.NULL_COUNTS_SQL)


def test_profile_table(spark, sf001):
    got = table_health.run_profile_table(spark, sf001).orderBy("position").collect()
    raw = pd.read_parquet(os.path.join(sf001, "order_lines.parquet"))
    assert [r.column_name for r in got] == list(raw.columns)
    assert {r.row_count for r in got} == {len(raw)}
    assert {r.column_count for r in got} == {21}
    types = {r.column_name: r.column_type for r in got}
    assert types["row_id"] == "bigint" and types["order_date"] == "date" and types["quantity"] == "int"


def test_exact_medians_small(spark):
    # Invented rows: even and odd counts, an all-null column, repeated values.
    df = spark.createDataFrame(
        [(1, 1.0, None), (2, 2.0, None), (3, 3.0, None), (10, 3.0, None), (None, 3.0, None)],
        "a int, b double, c double",
    )
    got = {r.column_name: r.median for r in quality.exact_medians(df).collect()}
    assert got["a"] == 2.5 and got["b"] == 3.0 and got["c"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_auto_clean_equals_pandas(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    got = table_health.run_auto_clean_order_lines(spark, base).toPandas()
    raw = pd.read_parquet(os.path.join(base, "order_lines.parquet")).drop_duplicates()
    numeric = ["row_id", "sales", "quantity", "discount", "profit"]
    for c in numeric:
        raw[c] = raw[c].astype("float64").fillna(raw[c].astype("float64").median())
    for c in raw.columns:
        if raw[c].dtype == object and c not in ("order_date", "ship_date"):
            raw[c] = raw[c].fillna("Unknown")
    assert len(got) == len(raw)
    key = list(raw.columns)
    g = got[key].astype(str).sort_values(key).reset_index(drop=True)
    w = raw[key].astype(str).sort_values(key).reset_index(drop=True)
    assert (g.values == w.values).all()


def test_approx_medians_within_rank_bound(spark, sf001):
    got = {r.column_name: r.fill_value for r in table_health.run_approx_impute_medians(spark, sf001).collect()}
    raw = pd.read_parquet(os.path.join(sf001, "order_lines.parquet")).drop_duplicates()
    for c, v in got.items():
        vals = np.sort(raw[c].dropna().astype("float64").values)
        n = len(vals)
        lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
        assert v in set(vals) or math.isclose(v, float(np.median(vals)))
        assert lo - 0.01 * n <= n / 2 <= hi + 0.01 * n, c


def test_profile_table_matches_sql(spark, sf001):
    assert assert_same_rows(table_health.run_profile_table(spark, sf001), sf001, retail_sql.PROFILE_TABLE_SQL) == 21


def text_report_by_hand(rows, columns):
    missing = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
    rows = [tuple(None if v in missing else v for v in r) for r in rows]
    out = {("duplicates", None, str(len(rows) - len(set(rows))))}
    for c, values in zip(columns, zip(*rows)):
        present = [v for v in values if v is not None]
        numbers = sum(bool(re.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", v, re.A)) for v in present)
        if len(present) < len(values):
            out.add(("nulls", c, str(len(values) - len(present))))
        if 0 < numbers < len(present):
            out.add(("mixed_types", c, "number,string"))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_table_report(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    rows = spark.read.parquet(f"{base}/listing_rows.parquet").drop("source_file", "line_no")
    assert set(map(tuple, table_health.run_validate_text_table(spark, base).collect())) == text_report_by_hand(map(tuple, rows.collect()), rows.columns)


def test_text_table_report_of_small_rows(spark):
    """Made-up cells: words for missing values, numbers of all forms, and text that only looks like one."""
    rows = [("1", " 2.5 ", "$5", None), ("x", "-.5e3", "1,000", ""), ("NA", "1e5", "1.2.3", "n/a"), ("x", "-.5e3", "1,000", "NULL"), ("n/A", "7", "5", "nan")]
    table = spark.createDataFrame(rows, "a string, b string, c string, d string")
    assert set(map(tuple, table_health.validate_text_table(table).collect())) == text_report_by_hand(rows, table.columns)
