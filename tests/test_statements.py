"""Workbook reports against a plain-Python reading of the same cells."""

import math
import os
import re
from decimal import Decimal, InvalidOperation

import pandas as pd
import pytest

from tessera.plans import statements as S


def money(text):
    if text is None:
        return Decimal(0)
    t = text.replace("£", "").replace(",", "").strip()
    try:
        return Decimal(t).quantize(Decimal("0.01"))
    except InvalidOperation:
        return Decimal(0)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def cells(request, data_dir):
    base = os.path.join(data_dir, request.param)
    df = pd.read_parquet(f"{base}/sheet_cells.parquet").drop_duplicates(["file", "sheet", "row", "col"])
    return base, df


def brute_statement(df):
    out = {}
    st = df[df.file.str.startswith("statement_")]
    for (f, sheet), g in st.groupby(["file", "sheet"]):
        if sheet not in S.FISCAL_MONTHS:
            continue
        amounts = {r.row: r.value for r in g[g.col == 2].itertuples()}
        found = {}
        for r in g[g.col == 1].sort_values("row").itertuples():
            found[r.value] = amounts.get(r.row)
        rev = money(found.get("Revenue"))
        wf = sum((money(found.get(x)) for x in S.WORKFORCE_LINES), Decimal(0))
        out[(f, S.FISCAL_MONTHS.index(sheet) + 1)] = (
            rev, wf, 0.0 if rev == 0 else float(wf) / float(rev),
            found.get("Revenue %"), found.get("Total salary allocation for project"),
            found.get("Total salary allocation %"), money(found.get("Total salary allocation for project")))
    return out


def test_monthly_cost_statement(spark, cells):
    base, df = cells
    want = brute_statement(df)
    got = {(r.file, r.fiscal_month): r for r in S.run_monthly_cost_statement(spark, base).collect()}
    assert set(got) == set(want) and len(want) > 0
    for k, w in want.items():
        g = got[k]
        assert (g.revenue, g.workforce_cost) == (w[0], w[1]), k
        assert math.isclose(g.workforce_pct, w[2], rel_tol=1e-12), k
        assert (g.revenue_pct, g.allocation, g.allocation_pct) == w[3:6], k
        assert g.month_name == S.FISCAL_MONTHS[k[1] - 1]


def test_statement_year_totals(spark, cells):
    base, df = cells
    want = {}
    for (f, m), w in brute_statement(df).items():
        t = want.setdefault(f, [0, Decimal(0), Decimal(0), Decimal(0)])
        t[0] += 1
        t[1] += w[0]
        t[2] += w[1]
        t[3] += w[6]
    got = {r.file: [r.months, r.revenue_total, r.workforce_total, r.allocation_total]
           for r in S.run_statement_year_totals(spark, base).collect()}
    assert got == want


def norm(s):
    return re.sub(r"^\s+|\s+$", "", str(s)).lower()


def test_project_revenue_matrix(spark, cells):
    base, df = cells
    want = {}
    for f in df.file.unique():
        m = re.fullmatch(r"template_(.+)\.xlsx", f)
        if not m:
            continue
        group = m.group(1)
        t = df[(df.file == f) & (df.sheet_index == 0) & (df.col == 1) & (df.row >= 20)]
        t = t[t.value.str.strip() != ""]
        for x in df.file.unique():
            mm = re.fullmatch(r"projects_(.+)_(\d{4}-\d{2})\.xlsx", x)
            if not mm or mm.group(1) != group:
                continue
            first = df[(df.file == x) & (df.sheet_index == 0)]
            rev_rows = first[(first.col == 1) & first.value.str.lower().str.contains("revenue")].row
            header = {}
            for h in first[(first.row == 2) & (first.col >= 3)].sort_values("col").itertuples():
                header[norm(h.value)] = h.col
            vals = {}
            if len(rev_rows):
                rr = rev_rows.min()
                vals = {r.col: r.value for r in first[first.row == rr].itertuples()}
            for p in t.itertuples():
                col = header.get(norm(p.value))
                cell = vals.get(col) if col is not None else None
                num = None
                if cell is not None:
                    try:
                        num = float(cell.replace("£", "").replace(",", "").strip())
                    except ValueError:
                        num = None
                want[(f, p.row, mm.group(2))] = (p.value, num)
    got = {(r.template_file, r.row, r.month): (r.project, r.revenue)
           for r in S.run_project_revenue_matrix(spark, base).collect()}
    assert set(got) == set(want) and len(want) > 0
    for k, w in want.items():
        g = got[k]
        assert g[0] == w[0]
        assert (g[1] is None and w[1] is None) or math.isclose(g[1], w[1]), k


def test_yearly_sheet(spark, cells):
    """Every line of the sheet against the monthly statement, figures read as numbers by hand."""
    base, _ = cells
    months = [m.lower() for m in S.FISCAL_MONTHS]

    def number(text, signs):
        text = "".join(c for c in text or "" if c not in signs)
        return float(text) if re.fullmatch(r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *", text) else None

    expected = {}
    for r in S.run_monthly_cost_statement(spark, base).collect():
        lines = {
            "revenue": float(r.revenue), "workforce_cost": float(r.workforce_cost), "workforce_pct": r.workforce_pct,
            "allocation": number(r.allocation, "£,"), "revenue_pct": number(r.revenue_pct, "£,%"), "allocation_pct": number(r.allocation_pct, "£,%"),
        }
        for line, value in lines.items():
            expected.setdefault((r.file, line), {})[r.month_name.lower()] = value
    found = S.run_cost_statement_sheet(spark, base).collect()
    assert {(r.file, r.line) for r in found} == expected.keys() and len(found) == len(expected)
    for r in found:
        values = [expected[r.file, r.line].get(m) for m in months]
        assert [r[m] for m in months] == values
        total = None if r.line.endswith("_pct") else sum(v for v in values if v is not None)
        assert r.total == (total if total is None else pytest.approx(total))
    totals = {r.file: r for r in S.run_statement_year_totals(spark, base).collect()}
    assert all(r.total == pytest.approx(float(totals[r.file].allocation_total)) for r in found if r.line == "allocation")


def test_unreconciled_revenue_explains_monthly_totals(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        cells = spark.read.parquet(f"{data_dir}/{folder}/sheet_cells.parquet")
        key = lambda file: tuple(re.fullmatch(r"projects_(.+)_(\d{4}-\d{2})\.xlsx", file).groups())
        expected, found = {}, {}
        for r in S.crosstab_columns(S.distinct_cells(cells)).where("revenue is not null").collect():
            expected[key(r.file)] = expected.get(key(r.file), 0) + r.revenue
        for r in S.reconcile_project_revenue(cells).collect():
            assert r.template_rows != 1 and r.revenue != 0
            expected[key(r.file)] += r.revenue * (r.template_rows - 1)
        for r in S.project_revenue_matrix(cells).collect():
            k = (re.fullmatch(r"template_(.+)\.xlsx", r.template_file)[1], r.month)
            found[k] = found.get(k, 0) + (r.revenue or 0)
        assert found and all(total == pytest.approx(expected.get(k, 0), abs=1e-6) for k, total in found.items())


def test_revenue_left_out_or_counted_twice(spark):
    """Made-up workbooks: a project listed twice, one not listed, a name used twice, no revenue, and a group without a template."""
    head, money = ["Alpha", " beta", "Gamma", "BETA ", "Delta", "Eps"], ["1", "£2,000", "3", "4", "0", "6"]
    rows = [(f"projects_{g}_2024-01.xlsx", r, c + 3, v) for g in "xy" for r, line in ((2, head), (5, money)) for c, v in enumerate(line)]
    rows += [(f"projects_{g}_2024-01.xlsx", 5, 1, "Total Revenue") for g in "xy"]
    rows += [("template_x.xlsx", 20 + k, 1, v) for k, v in enumerate(["alpha", "Alpha ", "Beta", "Delta", "Eps"])]
    cells = spark.createDataFrame([(f, "s", 0, r, c, v) for f, r, c, v in rows + rows[:9]], "file string, sheet string, sheet_index int, row int, col int, value string")
    found = {(r.file[9], r.col): (r.project, r.revenue, r.template_rows) for r in S.reconcile_project_revenue(cells).collect()}
    assert found == {
        ("x", 3): ("Alpha", 1, 2), ("x", 4): (" beta", 2000, 0), ("x", 5): ("Gamma", 3, 0),
        **{("y", c + 3): (h, float(m.strip("£").replace(",", "")), 0) for c, (h, m) in enumerate(zip(head, money)) if m != "0"},
    }
